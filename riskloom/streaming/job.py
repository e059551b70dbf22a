"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskloom.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_defaults,
)
from riskloom.storage.batches import AppendTable, UpsertTable

# Use RocksDB for state that grows with the data and must stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_BATCH_BYTES = 64 << 30


def file_stream(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that processes files oldest first, in micro-batches of about `batch_bytes`."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def _force_evaluation(batch: DataFrame) -> None:
    """Evaluate an already written batch, because Spark commits query state only when the batch is computed."""
    batch.write.format("noop").mode("append").save()


class StreamingJob(ABC):
    """Base class for streaming jobs. `start` returns the job's active queries.

    With a trigger `interval` such as `"1 minute"`, the queries run indefinitely. Without one, they process all
    available data and stop, and the next start resumes from the checkpoint.

    The session's shuffle partition count at the first start permanently fixes the number of state partitions.
    """

    # Default Spark settings for the job's queries. Values set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.interval = interval

    @abstractmethod
    def start(self, stream: DataFrame, /) -> list[StreamingQuery]:
        """Start the job on a stream, resuming from the last checkpoint."""

    def _each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. After a failure, the same rows are replayed with the same batch number."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with temporary_defaults(
            self.spark,
            {
                SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark)),
                **self.settings,
            },
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress/{name}"
            ).start()

    def _append(
        self, name: str, stream: DataFrame, table: AppendTable
    ) -> StreamingQuery:
        """Append a stream to a table with exactly-once semantics."""

        def append_batch(batch: DataFrame, batch_no: int) -> None:
            if table.has(batch_no):
                _force_evaluation(batch)
            table.append(batch_no, batch)

        return self._each_batch(name, stream, append_batch)

    def _upsert(
        self, name: str, aggregates: DataFrame, table: UpsertTable
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the groups updated by each batch."""

        def upsert_batch(batch: DataFrame, batch_no: int) -> None:
            if table.changes.has(batch_no):
                _force_evaluation(batch)
            table.upsert(batch, batch_no)

        return self._each_batch(name, aggregates, upsert_batch, mode="update")
