"""Collaborative filtering recommendations from the full purchase history of all customers."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    bool_or,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    sqrt,
)

from nextbuy.functions.times import TimeLike, in_time_range
from nextbuy.functions.vectors import dot
from nextbuy.learning.factors import NonNegativeALS
from nextbuy.learning.nearest import largest_inner_products
from nextbuy.learning.outcome import Outcome, report
from nextbuy.operators.purchases import filter_identified_purchases
from nextbuy.operators.skew import skew_join, top_n_per_group
from nextbuy.rules import Ranking
from nextbuy.sources.scratch import materialize

POPULARITY_BONUS = 0.5
REPEAT_BONUS = 0.5

_PAIR_KEYS = ("cuscode", "product_id")


@dataclass(frozen=True)
class LatentFactorModel:
    """Non-negative latent factors for customers and products.

    Attributes:
        customers: Customer factors as `(cuscode, tastes)`.
        products: Product factors as `(product_id, traits, popularity)`. The best seller has popularity 1.
        bought: The distinct `(cuscode, product_id)` pairs that the model was fitted on.
    """

    customers: DataFrame
    products: DataFrame
    bought: DataFrame

    @classmethod
    def fit(cls, interactions_df: DataFrame, als: NonNegativeALS) -> LatentFactorModel:
        """Fit the model on distinct `(cuscode, product_id)` pairs."""
        customers_df, products_df = als.fit(interactions_df.select(*_PAIR_KEYS))
        buyer_counts_df = interactions_df.groupBy("product_id").count()
        normalised_count = col("count") / buyer_counts_df.agg(F.max("count")).scalar()
        popularity_df = buyer_counts_df.select(
            "product_id", normalised_count.alias("popularity")
        )
        products_df = products_df.toDF("product_id", "traits").join(
            popularity_df, "product_id"
        )
        return cls(
            customers_df.toDF("cuscode", "tastes"),
            products_df,
            interactions_df.select(*_PAIR_KEYS),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LatentFactorModel:
        """Read a saved model."""
        return cls(
            *(spark.read.parquet(f"{location}/{field.name}") for field in fields(cls))
        )

    def save(self, location: str) -> None:
        """Write the model to a new location."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{location}/{field.name}")

    def best_sellers(self, size: int) -> Column:
        """Return an array column with the ids of the `size` products that have the most buyers."""
        top_df = self.products.orderBy(desc("popularity"), "product_id").limit(size)
        return top_df.agg(collect_list("product_id")).scalar()

    def recommend(self, size: int) -> DataFrame:
        """Return each customer's top `size` products, scored by affinity, popularity and prior purchase.

        The ranking is exact. Popularity is an extra dimension of the inner product, and the repeat
        bonus only raises the scores of previously purchased products, which are all scored.
        """
        dimensions = (self.products.agg(F.max(F.size("traits"))).first()[0] or 0) + 1
        popularity_bias = POPULARITY_BONUS * sqrt("popularity")
        customers_df = self.customers.select(
            "cuscode", _append_component("tastes", lit(1.0))
        )
        products_df = self.products.select(
            "product_id", _append_component("traits", popularity_bias)
        )

        vector_dfs = customers_df.toDF("id", "vector"), products_df.toDF("id", "vector")
        candidates_df = largest_inner_products(*vector_dfs, size).toDF(
            *_PAIR_KEYS, "score"
        )
        purchased_df = skew_join(
            skew_join(self.bought, customers_df, ["cuscode"]),
            products_df,
            ["product_id"],
        )
        purchased_df = purchased_df.select(
            *_PAIR_KEYS, dot("tastes", "traits", dimensions) + REPEAT_BONUS
        )
        scored_df = (
            candidates_df.union(purchased_df)
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("score").alias("score"))
        )
        top_df = top_n_per_group(
            scored_df, ["cuscode"], [desc("score"), "product_id"], size, "list_position"
        )
        return top_df.select("cuscode", "list_position", "product_id", "score")


def train_latent_factor_model(
    purchases: DataFrame,
    location: str,
    cutoff: TimeLike,
    size: int = Ranking.list_size,
    factorisation: NonNegativeALS = NonNegativeALS(),
) -> Outcome:
    """Train on purchases before `cutoff` and recommend `size` products to each of those customers.

    The hit rate is the fraction of returning customers who later bought a recommended product.
    """
    is_training = in_time_range("createdate", end=cutoff).alias("is_training")
    interactions_df = filter_identified_purchases(purchases).withColumnRenamed(
        "wareskucode", "product_id"
    )
    interactions_df = materialize(
        interactions_df.select(*_PAIR_KEYS, is_training).distinct()
    )
    LatentFactorModel.fit(interactions_df.filter("is_training"), factorisation).save(
        f"{location}/model"
    )

    model = LatentFactorModel.load(purchases.sparkSession, f"{location}/model")
    recommendations_df = materialize(model.recommend(size))

    holdout_df = skew_join(
        interactions_df.filter("not is_training"),
        model.customers,
        ["cuscode"],
        "left_semi",
    )
    hits_df = (
        holdout_df.join(recommendations_df, list(_PAIR_KEYS), "left")
        .withColumn(
            "popular", array_contains(model.best_sellers(size), col("product_id"))
        )
        .groupBy("cuscode")
        .agg(
            bool_or(isnotnull("score")).alias("listed"),
            bool_or("popular").alias("popular"),
        )
    )
    metrics_df = hits_df.selectExpr(
        "count(*) as customers",
        "avg(double(listed)) as hit_rate",
        "avg(double(popular)) as best_seller_hit_rate",
    )
    return report(recommendations_df, location, **metrics_df.first().asDict())


def _append_component(vector_col: str, component: Column) -> Column:
    return array_append(col(vector_col).cast("array<double>"), component).alias(
        vector_col
    )
