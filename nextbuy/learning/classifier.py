"""Logistic regression over named feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    exp,
    lit,
    try_divide,
)

from nextbuy.operators.ordered import add_running_total


def fit_and_save(
    examples_df: DataFrame, feature_cols: Sequence[str], label_col: str, location: str
) -> None:
    """Fit a logistic regression on the boolean `label_col` and save it to a new `location`."""
    labelled_df = examples_df.select(
        array(*feature_cols).cast("array<double>").alias("values"),
        col(label_col).cast("double").alias("label"),
    )
    # Laplace smoothing: one extra example per class keeps the fit defined on small or single-class data.
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(feature_cols)), col("id").cast("double")
    )
    train_df = labelled_df.union(prior_df).select(
        array_to_vector("values").alias("features"), "label"
    )
    LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df).save(location)


def load_probability_expression(feature_cols: Sequence[str], location: str) -> Column:
    """Load a saved model and return its predicted probability as a native column expression."""
    model = LogisticRegressionModel.load(location)
    terms = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    margin = sum((col(name) * weight for name, weight in terms), lit(model.intercept))
    return 1 / (1 + exp(-margin))


def compute_roc_auc(
    df: DataFrame, label_col: str, **scores: Column
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score: the probability that a positive outranks a negative.

    Ties count as half. The AUC is None unless both classes are present.
    """
    is_positive = col(label_col)
    counts_df = (
        df.withColumns(scores)
        .unpivot(label_col, list(scores), "name", "score")
        .groupBy("name", "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    ranked_df = add_running_total(
        counts_df, ["name"], ["score"], col("negatives"), "not_above"
    )
    concordant_pairs = F.sum(
        col("positives") * (col("not_above") - col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    auc_df = ranked_df.groupBy("name").agg(try_divide(concordant_pairs, total_pairs))
    return dict.fromkeys(scores) | dict(auc_df.collect())
