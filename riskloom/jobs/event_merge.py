"""A deduplicated event table with idempotent merges that tolerate out-of-order and redelivered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.deduplication import with_event_key
from riskloom.operators.skew import MAX_BROADCAST_ROWS, rebalance_partitions
from riskloom.operators.validation import (
    validate_records,
    select_valid_route,
    select_rejected_route,
    with_route,
)
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.storage.batches import AppendTable, UpsertTable
from riskloom.storage.workspace import materialize_as_parquet

# Rebalance an incoming batch only if its largest partition exceeds this multiple of the average rows per core.
MAX_IMBALANCE = 2


class MergedEvents:
    """Tracks each event's earliest record (lowest `arrival_no`), occurrence count and last `arrival_no`.

    An append-only ledger stores every ingested record, so redelivered records are detected by `arrival_no`.
    The ledger's rejected partition serves as the quarantine. The event table references each retained record by
    `arrival_no` instead of copying it, so a merge moves only keys and numbers, not text columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.ledger = AppendTable(spark, f"{folder}/ledger", partition_by=["route"])
        self.table = UpsertTable(spark, f"{folder}/events", ["event_key"])

    def merge(self, incoming_df: DataFrame) -> None:
        """Validate and merge the new records in a batch. `arrival_no` must be unique within the batch."""
        batch_no = self.ledger.next_batch_no()
        if batch_no:
            # The previous merge may have failed between the ledger append and the event table upsert.
            self._apply(batch_no - 1)
        self.ledger.append(
            batch_no,
            with_route(
                validate_records(self._unseen(incoming_df, batch_no), self.rules)
            ),
        )
        self._apply(batch_no)

    def events(self) -> DataFrame:
        """Return the deduplicated records with `times_seen` and `last_arrival_no`."""
        return select_valid_route(self.ledger.read()).join(
            self.table.read().drop("event_key"), "arrival_no"
        )

    def quarantine(self) -> DataFrame:
        """Return each rejected record once, with its `reason`."""
        return select_rejected_route(self.ledger.read())

    def _unseen(self, incoming_df: DataFrame, batch_no: int) -> DataFrame:
        """Return the records not yet in the ledger, evenly partitioned. Text columns are shuffled at most once."""
        arrivals_df = incoming_df.select("arrival_no")
        partition_stats_df = arrivals_df.groupBy(F.spark_partition_id()).agg(
            F.min("arrival_no").alias("low"),
            F.max("arrival_no").alias("high"),
            F.count("*").alias("rows"),
        )
        min_arrival, max_arrival, max_rows, total_rows = partition_stats_df.agg(
            F.min("low"), F.max("high"), F.max("rows"), F.sum("rows")
        ).first()
        if not total_rows:
            return incoming_df
        if batch_no:
            # The range filter is pushed down to Parquet, so min/max statistics skip other batches' ledger files.
            existing_df = (
                self.ledger.read()
                .filter(F.col("arrival_no").between(min_arrival, max_arrival))
                .select("arrival_no")
            )
            if not existing_df.isEmpty():
                if arrivals_df.join(existing_df, "arrival_no", "left_anti").isEmpty():
                    return incoming_df.limit(0)
                return incoming_df.repartition("arrival_no").join(
                    existing_df, "arrival_no", "left_anti"
                )
        is_balanced = (
            max_rows * incoming_df.sparkSession.sparkContext.defaultParallelism
            <= total_rows * MAX_IMBALANCE
        )
        return incoming_df if is_balanced else rebalance_partitions(incoming_df)

    def _apply(self, batch_no: int) -> None:
        """Upsert a ledger batch into the event table, unless it has already been applied."""
        if self.table.changes.has(batch_no):
            return
        valid_df = select_valid_route(self.ledger.batch(batch_no))
        updates_df = (
            with_event_key(valid_df)
            .groupBy("event_key")
            .agg(
                F.min("arrival_no").alias("arrival_no"),
                F.count("*").alias("times_seen"),
                F.max("arrival_no").alias("last_arrival_no"),
            )
        )
        if batch_no:
            # A large batch touches every bucket and cannot be broadcast, so a key lookup would only add shuffles.
            can_broadcast = valid_df.count() <= MAX_BROADCAST_ROWS
            updates_df = (
                materialize_as_parquet(updates_df, "seen-events")
                if can_broadcast
                else updates_df
            )
            existing_df = self.table.read(
                matching=F.broadcast(updates_df) if can_broadcast else None
            )
            updates_df = (
                updates_df.alias("new")
                .join(existing_df.alias("known"), "event_key", "left")
                .select(
                    "event_key",
                    F.least("new.arrival_no", "known.arrival_no").alias("arrival_no"),
                    (F.col("new.times_seen") + F.zeroifnull("known.times_seen")).alias(
                        "times_seen"
                    ),
                    F.greatest("new.last_arrival_no", "known.last_arrival_no").alias(
                        "last_arrival_no"
                    ),
                )
            )
        self.table.upsert(updates_df, batch_no)
