"""Streaming ingestion jobs that validate and deduplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.deduplication import with_event_key
from riskloom.operators.validation import (
    validate_records,
    select_valid_route,
    select_rejected_route,
    valid_events,
    with_route,
)
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.session import limit_listing_parallelism
from riskloom.sources.csv_files import LINE_END, CsvFiles
from riskloom.sources.folders import FILE_COLUMNS
from riskloom.sources.pieces import LARGE_FILE_BYTES, FileTexts, read_texts
from riskloom.storage.batches import AppendTable
from riskloom.storage.workspace import checkpointed
from riskloom.streaming.job import (
    MAX_BATCH_BYTES,
    ROCKSDB_STATE_SETTINGS,
    StreamingJob,
    file_stream,
)
from riskloom.streaming.replay import await_queries


class ValidationJob(StreamingJob):
    """Routes raw records to an event table or to quarantine, writing both in a single commit per batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.rules = rules
        self.records = AppendTable(spark, f"{base_dir}/records", partition_by=["route"])

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw records."""
        return [
            self._append(
                "validation",
                with_route(validate_records(raw, self.rules)),
                self.records,
            )
        ]

    def events(self) -> DataFrame:
        """Return the cleaned, typed events ingested so far."""
        return select_valid_route(self.records.read())

    def quarantine(self) -> DataFrame:
        """Return the records rejected so far, with their raw values and `reason`."""
        return select_rejected_route(self.records.read())


class DeduplicationJob(ValidationJob):
    """A `ValidationJob` that keeps only the first occurrence of each event. Batches must be in `arrival_no` order.

    Spark's state store retains the minimum `arrival_no` per event indefinitely (40 bytes each), so arbitrarily late
    duplicates are detected without reading earlier batches. `dropDuplicates` is unsuitable: it keeps an arbitrary
    row within a batch and shuffles all duplicates of an event to a single task.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw records."""
        validated = validate_records(raw, self.rules)
        first_arrivals = (
            with_event_key(valid_events(validated))
            .groupBy("event_key")
            .agg(F.min("arrival_no").alias("first_no"))
        )
        combined = with_route(validated).unionByName(
            first_arrivals.select("first_no"), allowMissingColumns=True
        )
        return [
            self._each_batch(
                "deduplication", combined, self._store_batch, mode="update"
            )
        ]

    def copies(self) -> DataFrame:
        """Return the valid records flagged as duplicates of an earlier record."""
        return valid_events(
            self.records.read().filter(F.col("route") == "copy").drop("route")
        )

    def _store_batch(self, batch: DataFrame, batch_no: int) -> None:
        # Checkpointing also commits the state store, which is required even if the batch was already written.
        batch = checkpointed(batch)
        is_first = F.isnotnull("first_no")
        first_arrivals = batch.filter(is_first).select(
            F.col("first_no").alias("arrival_no"), "first_no"
        )
        records = (
            batch.filter(~is_first)
            .drop("first_no")
            .join(first_arrivals, "arrival_no", "left")
        )
        route = F.when(F.isnull("reason") & ~is_first, "copy").otherwise(F.col("route"))
        self.records.append(
            batch_no, records.withColumn("route", route).drop("first_no")
        )


class CsvFolderJob(ValidationJob):
    """A `ValidationJob` that ingests each new CSV file in a landing directory once, with a load report per file."""

    _REPORT = (
        "folder string, file_id bigint, file_name string, "
        "received_records bigint, valid_records bigint, rejected_records bigint, companies bigint"
    )

    def watch(
        self,
        landing_dir: str,
        large_bytes: int = LARGE_FILE_BYTES,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> list[StreamingQuery]:
        """Start the job on a directory. Files must be added atomically, for example by a rename."""
        whole_files, fragments = read_texts(
            file_stream(self.spark, batch_bytes), landing_dir, LINE_END, large_bytes
        )
        texts = whole_files.withColumn("whole", F.lit(True)).union(
            fragments.withColumn("whole", F.lit(False))
        )
        return [self._each_batch("csv_folder", texts, self._store_batch)]

    def run(
        self,
        landing_dir: str,
        large_bytes: int = LARGE_FILE_BYTES,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        """Run `watch` until the job terminates, with `limit_listing_parallelism` applied throughout.

        Spark lists each batch's files using the current session settings, not those in effect at query start.
        """
        with limit_listing_parallelism(self.spark):
            await_queries(self.watch(landing_dir, large_bytes, batch_bytes))

    def load_report(self) -> DataFrame:
        """Return the load counts for each file with at least one record."""
        return (
            self._reports.read()
            if self._reports.batches()
            else self.spark.createDataFrame([], self._REPORT)
        )

    @property
    def _reports(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/load_report")

    def _store_batch(self, texts: DataFrame, batch_no: int) -> None:
        raw = CsvFiles.of_texts(
            FileTexts(texts.filter("whole"), texts.filter("NOT whole"))
        ).records()
        stored = self.records.append(
            batch_no, with_route(validate_records(raw, self.rules))
        )
        is_valid = F.isnull("reason")
        report = stored.groupBy(*FILE_COLUMNS).agg(
            F.count("*").alias("received_records"),
            F.count_if(is_valid).alias("valid_records"),
            F.count("reason").alias("rejected_records"),
            F.count_distinct(F.when(is_valid, F.col("company_name"))).alias(
                "companies"
            ),
        )
        self._reports.append(batch_no, report)
