"""Reprocess quarantined records after a validation rule has been relaxed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.deduplication import deduplicate_by_event_key, with_event_key
from riskloom.operators.validation import (
    validate_records,
    rejected_records,
    valid_events,
)
from riskloom.rules import CleaningRules
from riskloom.storage.batches import AppendTable
from riskloom.storage.workspace import materialize_as_parquet


class QuarantinedEvents:
    """An event table and a versioned quarantine table of rejected records.

    A replay appends the recovered events first and then writes a new quarantine version. If it fails between the
    two writes, it is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.event_batches = AppendTable(spark, f"{folder}/events")
        self.quarantine_versions = AppendTable(spark, f"{folder}/quarantine")

    def create(self, validated_df: DataFrame) -> None:
        """Initialize both tables from the output of `validate_records`."""
        validated_df = materialize_as_parquet(validated_df, "checked")
        self.event_batches.append(
            0, deduplicate_by_event_key(with_event_key(valid_events(validated_df)))
        )
        self.quarantine_versions.append(0, rejected_records(validated_df))

    def events(self) -> DataFrame:
        """Return all stored events, including recovered ones."""
        return self.event_batches.read().drop("event_key")

    def quarantine(self) -> DataFrame:
        """Return the records that are still rejected."""
        return self.quarantine_versions.batch(self.quarantine_versions.last_batch_no())

    def replay(self, rules: CleaningRules) -> DataFrame:
        """Revalidate the quarantined records and append the events that are now valid and not yet stored.

        Returns each quarantined record with its `old_reason` and an `outcome` of `recovered`, `duplicate` or
        `rejected`. An existing event is never replaced, even by a record that arrived before it.
        """
        version = self.quarantine_versions.next_batch_no()
        validated_df = materialize_as_parquet(
            validate_records(
                self.quarantine().withColumnRenamed("reason", "old_reason"), rules
            ),
            "checked",
        )
        candidates_df = deduplicate_by_event_key(
            with_event_key(valid_events(validated_df).drop("old_reason"))
        )
        existing_keys_df = self.event_batches.read().select("event_key")
        new_events_df = candidates_df.join(
            existing_keys_df, "event_key", "left_anti"
        ).select(*candidates_df.columns)
        self.event_batches.append(self.event_batches.next_batch_no(), new_events_df)
        self.quarantine_versions.append(
            version, rejected_records(validated_df).drop("old_reason")
        )

        recovered_df = self.event_batches.numbered_rows(
            self.event_batches.batches(after=0)
        )
        outcomes_df = recovered_df.select(
            "arrival_no", F.lit("recovered").alias("outcome")
        )
        fallback_outcome = F.when(F.isnull("reason"), "duplicate").otherwise("rejected")
        return validated_df.join(outcomes_df, "arrival_no", "left").select(
            "arrival_no",
            "old_reason",
            F.coalesce("outcome", fallback_outcome).alias("outcome"),
            F.when(F.isnull("reason"), F.col("published_at")).alias("published_at"),
        )
