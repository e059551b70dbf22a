"""Remove a discredited source from a run store without rereading the raw records.

The result is a new run, derived from the latest run's tables and published atomically, so readers never see a partial
change. Earlier runs retain the source's records until those runs are expired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import WHITE_SPACE, trim_to_null
from riskloom.jobs.ingest import (
    IngestResult,
    find_duplicate_arrivals,
    count_run_records,
)
from riskloom.operators.profiles import company_summaries
from riskloom.storage.runs import RunStore
from riskloom.storage.workspace import materialize_as_parquet


def find_top_source(valid_df: DataFrame) -> str | None:
    """Return the non-blank source with the most records, breaking ties by name."""
    counts_df = (
        valid_df.groupBy(trim_to_null("source").alias("source")).count().dropna()
    )
    return next(
        (row.source for row in counts_df.orderBy(F.desc("count"), "source").head(1)),
        None,
    )


def _rebuild_run_without_withdrawn(
    store: RunStore,
    before: IngestResult,
    is_withdrawn: Column,
    withdrawn_keys_df: DataFrame,
) -> IngestResult:
    run = store.start()
    after = IngestResult(run)
    as_of = run.settle_as_of(before.run.settle_as_of(None))
    run.settle_sources(f"run {before.run.run_id} without a source")
    run.stage(
        "checked", lambda: before.run.table("checked").filter(~is_withdrawn), ["route"]
    )
    run.stage("deduplicated", lambda: find_duplicate_arrivals(after))

    affected_df = materialize_as_parquet(
        before.valid.join(withdrawn_keys_df, "event_key", "left_semi")
        .select("company_name")
        .distinct(),
        "affected",
    )
    rescored_df = company_summaries(
        after.events.join(affected_df, "company_name", "left_semi"), as_of, "arrival"
    )
    run.stage(
        "companies",
        lambda: before.companies.join(
            affected_df, "company_name", "left_anti"
        ).unionByName(rescored_df),
    )
    run.stage("summary", lambda: count_run_records(run))
    store.publish(run)
    return after


def _select_labelled_scores(result: IngestResult, prefix: str) -> DataFrame:
    scores_df = result.companies.select(
        "company_name", "company_risk_score", "risk_level"
    )
    return scores_df.toDF("company_name", f"{prefix}_score", f"{prefix}_level")


def withdraw_source(store: RunStore, source: str | None) -> DataFrame:
    """Delete a source's records, promote the earliest remaining duplicate of each affected event, and rescore.

    Returns one row per company that had a retained event from the source, with its `replaced_events`, `removed_events`
    and old and new score and level. Source names are trimmed before comparison. A blank or unknown source is a no-op.
    """
    if (latest_run := store.latest()) is None:
        raise FileNotFoundError(f"{store.path} holds no published run")
    before = IngestResult(latest_run)
    is_withdrawn = trim_to_null("source").eqNullSafe((source or "").strip(WHITE_SPACE))
    withdrawn_events_df = before.valid.filter(is_withdrawn).join(
        latest_run.table("deduplicated"), "arrival", "left_anti"
    )
    withdrawn_keys_df = materialize_as_parquet(
        withdrawn_events_df.select("company_name", "event_key"), "lost-events"
    )
    is_source_absent = latest_run.table("checked").filter(is_withdrawn).isEmpty()
    after = (
        before
        if is_source_absent
        else _rebuild_run_without_withdrawn(
            store, before, is_withdrawn, withdrawn_keys_df
        )
    )

    remaining_keys_df = after.valid.select(
        "event_key", F.lit(True).alias("remains")
    ).distinct()
    counts_df = (
        withdrawn_keys_df.join(remaining_keys_df, "event_key", "left")
        .groupBy("company_name")
        .agg(
            F.count("remains").alias("replaced_events"),
            F.count_if(F.isnull("remains")).alias("removed_events"),
        )
    )
    return counts_df.join(_select_labelled_scores(before, "old"), "company_name").join(
        _select_labelled_scores(after, "new"), "company_name", "left"
    )
