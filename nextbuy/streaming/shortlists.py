"""State for streaming recommendation lists: each customer's top N at their latest timestamp.

The top N of all rows seen so far equals the top N of the previous top N plus the new rows. Storing
N entries per customer therefore gives exact results regardless of arrival order or batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct
from pyspark.sql.types import ArrayType

from nextbuy.functions.id_lists import format_id_list
from nextbuy.operators.ranking import get_max_weights, get_latest_top_n
from nextbuy.schemas import CODE, ID, SCORE, TEXT, TIME, columns

_ENTRY_SCHEMA = columns(list_position=CODE, nextproductid=ID, weight=SCORE)
SHORTLISTS_SCHEMA = columns(
    user_id=ID, recommends=TEXT, as_of=TIME, entries=ArrayType(_ENTRY_SCHEMA)
)


def merge_shortlists(
    shortlists_df: DataFrame,
    scored_df: DataFrame,
    list_size: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Merge `(user_id, as_of, nextproductid, weight)` rows into `SHORTLISTS_SCHEMA` rows.

    The merge is idempotent. If the data is not skewed by customer, pass `num_partitions` to merge
    with a single shuffle.
    """
    existing_df = shortlists_df.select("user_id", "as_of", inline("entries")).drop(
        "list_position"
    )
    combined_df = scored_df.select(existing_df.columns).union(existing_df)
    max_weights_df = get_max_weights(
        (
            combined_df.repartition(num_partitions, "user_id")
            if num_partitions
            else combined_df
        ),
        ["user_id", "as_of"],
    )
    return (
        get_latest_top_n(max_weights_df, ["user_id"], "as_of", list_size)
        .groupBy("user_id", "as_of")
        .agg(sort_array(collect_list(struct(*_ENTRY_SCHEMA.names))).alias("entries"))
        .withColumn("recommends", format_id_list(col("entries.nextproductid")))
    )
