"""Shared dates and working copies for the named queries, based on the 2024-07-01 nightly run."""

from pyspark.sql import SparkSession

from nextbuy.jobs.maintenance import copy_table
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop

RUN_TIME = "2024-07-01 02:00:00"
PUBLISH_TIME = "2024-07-01 03:00:00"
RUN_DAY = "2024-07-01"
LAST_FULL_DAY = "2024-06-30"

PUBLISHED_DAYS = ("2024-06-17", "2024-06-30")
HOLDOUT_START = "2024-06-17"


def create_working_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Copy an input table to a new scratch directory and return its path."""
    path = new_scratch_dir(spark, table_name)
    copy_table(Shop(spark, data_dir), table_name, path)
    return path
