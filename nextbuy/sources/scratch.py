"""Materialize intermediate results on shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nextbuy.session import session_setting, get_shuffle_partitions
from nextbuy.sources.paths import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, defaulting to `<warehouse>/checkpoints`."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get(_WAREHOUSE_SETTING).rstrip('/')}/checkpoints"
    ).rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    app_id = spark.conf.get("spark.app.id")
    location = f"{shared_folder(spark)}/nextbuy-{app_id}/{label}-{uuid.uuid4().hex}"
    HadoopPath(spark, location).make_temporary_folder()
    return f"{location}/{label}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them back.

    This truncates the lineage and freezes non-deterministic values. Unlike a cache, it survives
    executor loss and gives Spark accurate size statistics for planning downstream joins. Upstream
    shuffle files are cleaned up immediately. Pass `spark` to read the result in a different
    session from the one that `rows` belongs to.
    """
    spark = spark or rows.sparkSession
    scratch_dir, location = _new_intermediate_location(spark)
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so joins on `key` alone shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"nextbuy_step_{uuid.uuid4().hex}"
    scratch_dir, location = _new_intermediate_location(spark)
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")
    try:
        materialized_df = spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog entry. The table is external, so its files remain.
        spark.sql(f"DROP TABLE {table_name}")
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the global aggregates in `totals` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return materialize(observed_df), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards.

    DataFrames that were not materialized by this module are ignored.
    """
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            HadoopPath(df.sparkSession, scratch_dir).remove()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Nothing else is deleted. Without this, a stream would leak directories on every trigger.
    """
    scratch_dirs: list[str] = []
    token = _scope_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scope_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            HadoopPath(spark, scratch_dir).remove()


def _new_intermediate_location(spark: SparkSession) -> tuple[str, str]:
    """Create a scratch directory and return it along with the table path inside it."""
    location = new_scratch_dir(spark, "step")
    scratch_dir = location.rpartition("/")[0]
    if (scratch_dirs := _scope_scratch_dirs.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return scratch_dir, location
