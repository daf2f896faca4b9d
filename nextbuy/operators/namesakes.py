"""Cold-start neighbours for products missing from the model, inferred by name similarity."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
)

from nextbuy.operators.skew import semi_join, skew_join, tiled_join, top_n_per_group
from nextbuy.rules import Ranking
from nextbuy.sources.scratch import materialize


def infer_cold_start_neighbours(
    products: DataFrame, model: DataFrame, limit: int = Ranking.neighbours
) -> DataFrame:
    """Give each cold-start product its donor's most frequent next products, excluding itself.

    Only model rows with both products in the catalogue are used, and a product with no such rows is
    cold-start. Its donor is the modelled product whose name has the most similar token set. Returns
    `(wareskucode, list_position, nextproductid, donor_id, similarity)`.
    """
    valid_rows = semi_join(model, products, ["wareskucode"])
    catalogue = products.selectExpr("wareskucode as nextproductid")
    valid_rows = semi_join(valid_rows, catalogue, ["nextproductid"])
    # Null frequencies rank first, consistent with the other rankings.
    pairs = valid_rows.groupBy("wareskucode", "nextproductid").agg(
        F.max(struct(isnull("frequency"), "frequency")).alias("standing")
    )
    order_by = [desc("standing"), "nextproductid"]
    neighbours = top_n_per_group(
        pairs, ["wareskucode"], order_by, limit + 1, "place"
    ).drop("standing")
    neighbours = materialize(neighbours.withColumnRenamed("wareskucode", "donor_id"))

    modelled = neighbours.filter("place = 1").selectExpr(
        "donor_id as wareskucode", "true as is_donor"
    )
    matches = match_most_similar_names(
        products.join(modelled, "wareskucode", "left").fillna(False, "is_donor")
    )
    candidates = skew_join(matches, neighbours, ["donor_id"]).filter(
        "nextproductid != wareskucode"
    )
    return top_n_per_group(
        candidates, ["wareskucode"], ["place"], limit, "list_position"
    ).select("wareskucode", "list_position", "nextproductid", "donor_id", "similarity")


def match_most_similar_names(products: DataFrame) -> DataFrame:
    """Match each non-donor product to the `donor_id` with the highest Jaccard `similarity`.

    Ties go to the smaller id. Products that share no token with any donor are omitted.

    With tokens sorted from rarest to most common, the intersection of two names lies entirely in
    the suffixes starting at their rarest shared token. Names with equal suffixes have the same
    overlap there, so only one representative is compared. A common token has few distinct suffixes
    however many names contain it, so the result is exact without cross-joining those names.
    """
    suffixes = materialize(_build_name_suffixes(products))
    donors = suffixes.filter("is_donor").groupBy(
        "word", col("tail").alias("donor_tail")
    )
    donors = donors.agg(F.min(struct("size", "wareskucode")).alias("donor"))
    queries = suffixes.filter("not is_donor")
    query_keys = ["tail", "size"]
    candidates = tiled_join(
        queries.select("word", *query_keys).distinct(), donors, ["word"]
    )

    overlap = size(array_intersect("tail", "donor_tail"))
    similarity = (overlap / (col("size") + col("donor.size") - overlap)).alias(
        "similarity"
    )
    scored = candidates.select(
        *query_keys, col("donor.wareskucode").alias("donor_id"), similarity
    )
    order_by = [desc("similarity"), "donor_id"]
    matches = skew_join(
        queries, top_n_per_group(scored, query_keys, order_by, 1), query_keys
    )
    matches = matches.select("wareskucode", "donor_id", "similarity")
    return top_n_per_group(matches, ["wareskucode"], order_by, 1)


def _build_name_suffixes(products: DataFrame) -> DataFrame:
    """Tokenize each name and return the suffix (`tail`) starting at each token (`word`).

    Only tokens found in both donor and non-donor names are kept; `size` counts all distinct tokens.
    """
    lowercase_name = translate(
        "warename", string.ascii_uppercase, string.ascii_lowercase
    )
    tokens = array_distinct(
        regexp_extract_all(lowercase_name, lit(r"[\p{L}\p{Nd}]+"), 0)
    )
    product_cols = ["wareskucode", "is_donor", "size"]
    tokenized = products.withColumn("words", tokens).withColumn("size", size("words"))
    tokenized = materialize(
        tokenized.select(*product_cols, explode("words").alias("word"))
    )
    is_shared = bool_or("is_donor") & ~bool_and("is_donor")
    token_counts = tokenized.groupBy("word").agg(
        count("*").alias("names"), is_shared.alias("shared")
    )
    sorted_tokens = sort_array(collect_list(struct("names", "word"))).getField("word")
    return (
        skew_join(tokenized, token_counts.filter("shared"), ["word"])
        .groupBy(product_cols)
        .agg(sorted_tokens.alias("words"))
        .select(*product_cols, "words", posexplode("words").alias("at", "word"))
        .select(
            *product_cols,
            "word",
            expr("slice(words, at + 1, size(words))").alias("tail")
        )
    )
