"""Streaming company scores and alerts for a fixed as-of date.

With a fixed date, event scores never change, so a company's top five scores are the only state needed. That state
is merged in `foreachBatch`, where each batch can be pre-aggregated; a per-key stateful function would send every
record of a hot company key to a single task.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.risk import mean_array_score, top_event_cents, risk_level
from riskloom.operators.profiles import first_country
from riskloom.operators.ranking import with_running_top_n, top_per_group
from riskloom.operators.scoring import (
    filter_named_records,
    score_events,
    top_event_count,
    with_risk_level,
)
from riskloom.operators.validation import select_valid_route
from riskloom.rules import DEFAULT_RULES, RISK_LEVELS, TOP_EVENTS, CleaningRules
from riskloom.storage.batches import AppendTable, UpsertTable
from riskloom.storage.workspace import checkpointed
from riskloom.streaming.intake import DeduplicationJob
from riskloom.streaming.job import StreamingJob


class LiveScoresJob(DeduplicationJob):
    """A `DeduplicationJob` that also upserts the score of each company with new events in a batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: date,
        rules: CleaningRules = DEFAULT_RULES,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, base_dir, rules, interval)
        self.as_of = as_of
        self.table = UpsertTable(spark, f"{base_dir}/companies", ["company_name"])

    def scores(self) -> DataFrame:
        """Return each company's current score, risk level, first reported country and event count."""
        return self.table.read().select(
            "company_name",
            "company_risk_score",
            "risk_level",
            "origin.country",
            "event_count",
        )

    def _store_batch(self, batch: DataFrame, batch_no: int) -> None:
        super()._store_batch(batch, batch_no)
        events = select_valid_route(self.records.batch(batch_no))
        repeat_count = F.col("places").cast("int")
        partial_aggs = (
            score_events(events, self.as_of)
            .groupBy("company_name", "cents")
            .agg(
                F.count("*").alias("event_count"),
                first_country("arrival_no").alias("origin"),
            )
            .withColumn("places", top_event_count("event_count"))
            .withColumn(
                "top_cents",
                F.when(repeat_count > 0, F.array_repeat("cents", repeat_count)),
            )
            .select("company_name", "top_cents", "origin", "event_count")
        )
        if self.table.exists(before=batch_no):
            previous_state = self.table.read(
                before=batch_no, matching=events.select("company_name").distinct()
            )
            partial_aggs = partial_aggs.union(
                previous_state.select(*partial_aggs.columns)
            )
        companies = partial_aggs.groupBy("company_name").agg(
            top_event_cents(F.flatten(F.collect_list("top_cents"))).alias("top_cents"),
            F.min("origin").alias("origin"),
            F.sum("event_count").alias("event_count"),
        )
        scored = companies.withColumn(
            "company_risk_score", mean_array_score(F.col("top_cents"))
        )
        self.table.upsert(with_risk_level(scored), batch_no)


class LevelAlertsJob(StreamingJob):
    """Emits an alert for each record that changes its company's risk level. Batches must be in `record_no` order."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: date,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.as_of = as_of
        self.raised = AppendTable(spark, f"{base_dir}/alerts")
        self.best = UpsertTable(spark, f"{base_dir}/best_events", ["company_name"])

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of typed records."""
        scored = score_events(filter_named_records(records), self.as_of).select(
            "company_name", "record_no", "cents"
        )
        return [self._each_batch("alerts", scored, self._store_batch)]

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far. A company's risk level defaults to `LOW` before its first record."""
        return self.raised.read()

    def _store_batch(self, scored: DataFrame, batch_no: int) -> None:
        # Only the first five records per score can affect the result, which bounds each company's window partition.
        history = top_per_group(
            scored, ["company_name", "cents"], ["record_no"], TOP_EVENTS
        )
        if self.best.exists(before=batch_no):
            previous_state = self.best.read(
                before=batch_no, matching=scored.select("company_name").distinct()
            )
            previous_scores = previous_state.select(
                "company_name", F.posexplode("top_cents").alias("place", "cents")
            )
            history = history.unionByName(previous_scores, allowMissingColumns=True)
        company_window = Window.partitionBy("company_name").orderBy(
            F.asc_nulls_first("record_no"), "place"
        )
        history = checkpointed(
            with_running_top_n(
                history, company_window, F.col("cents"), TOP_EVENTS, "top_cents"
            )
            .withColumn("company_risk_score", mean_array_score(F.col("top_cents")))
            .withColumn("new_level", risk_level(F.col("company_risk_score")))
            .withColumn(
                "old_level",
                F.lag("new_level", default=RISK_LEVELS[0]).over(company_window),
            )
            .filter(F.isnotnull("record_no"))
        )
        level_changes = history.filter(F.col("old_level") != F.col("new_level"))
        alerts = level_changes.select(
            "record_no", "company_name", "old_level", "new_level", "company_risk_score"
        )
        self.raised.append(batch_no, alerts)
        new_state = history.groupBy("company_name").agg(
            F.max_by("top_cents", "record_no").alias("top_cents")
        )
        self.best.upsert(new_state, batch_no)
