"""Base class for streams: startup, checkpoint recovery and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextbuy.session import runs_in_one_process
from nextbuy.sources.scratch import materialize, temporary_results
from nextbuy.sources.stored import StoredTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class TableStream(ABC):
    """A stream that applies each micro-batch to versioned tables.

    Its checkpoint, state and output are all stored under `location`, so recreating the stream with
    the same location resumes it. On restart, Spark replays the unfinished micro-batch. Each step of
    `apply` must therefore be idempotent or guarded by `is_batch_committed`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or `availableNow` if unset.

        State that never expires outgrows the heap, so on a cluster it is kept in RocksDB unless the
        session configures another state store provider.
        """
        if not (
            runs_in_one_process(self.spark)
            or self.spark.conf.get(_STATE_STORE_SETTING, None)
        ):
            self.spark.conf.set(_STATE_STORE_SETTING, _ON_DISK_STATE_STORE)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*sources)
            .writeStream.foreachBatch(self._process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.location}/progress").start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def land(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch in the main session, which uses adaptive query execution."""
        return materialize(batch, self.spark)

    def open(
        self, name: str, schema: StructType, layout: str | None = None
    ) -> StoredTable:
        """Open the latest version of a table under this stream's location."""
        return StoredTable(self.spark, f"{self.location}/{name}", schema, layout)

    @abstractmethod
    def changes(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_results(self.spark):
            self.apply(self.land(batch), batch_id)
