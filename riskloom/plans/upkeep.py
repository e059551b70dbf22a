"""Table maintenance plans that build tables from the data folder and then update them. `output` must be empty."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import archive, rating_tables
from riskloom.jobs.quarantine import QuarantinedEvents
from riskloom.jobs.retirement import WorkingRecords
from riskloom.operators.scoring import company_scores, filter_named_records
from riskloom.plans import REPORT_DATE
from riskloom.rules import ISO_DATE_FORMAT
from riskloom.sources.tables import DataFolder
from riskloom.storage.workspace import empty_folder, materialize_as_parquet


def upsert_company_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert current scores into a table of the latest past ratings and return it with each row's merge outcome."""
    data = DataFolder(spark, data_dir)
    table = rating_tables.open_company_table(
        spark, f"{empty_folder(spark, output, 'upkeep')}/ratings"
    )
    rating_tables.seed_ratings(table, data.table("past_ratings"))
    rating_tables.merge_scores(
        table,
        company_scores(filter_named_records(data.table("scoring_records")), as_of),
        as_of,
    )
    return table.read()


def daily_rescore_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the previous day's scores with new records and return each change with its reason."""
    records = DataFolder(spark, data_dir).table("scoring_records")
    table = rating_tables.open_company_table(
        spark, f"{empty_folder(spark, output, 'upkeep')}/scores"
    )
    received_earlier = F.col("received_at").cast("date") < as_of
    previous_day = as_of - timedelta(days=1)
    table.upsert(
        company_scores(
            filter_named_records(records.filter(received_earlier)), previous_day
        )
    )
    return rating_tables.update_scores_incrementally(
        table, records, received_earlier, previous_day, as_of
    )


def retire_spent_records(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Archive obsolete records, then report each company's retained records and scores at `as_of` and two weeks later."""
    records = WorkingRecords(spark, empty_folder(spark, output, "upkeep"))
    records.add(DataFolder(spark, data_dir).table("scoring_records"))
    records.retire(as_of)
    report = records.holdings(as_of)
    retained = filter_named_records(records.working())
    for name, day in (
        ("company_risk_score", as_of),
        ("later_score", as_of + timedelta(weeks=2)),
    ):
        report = report.join(
            company_scores(retained, day).drop("risk_level").toDF("company_name", name),
            "company_name",
        )
    return report


def risk_level_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each company's risk level history (SCD Type 2) from earlier runs, then merge in the latest run."""
    ratings = DataFolder(spark, data_dir).table("past_ratings")
    table = rating_tables.open_history_table(
        spark, f"{empty_folder(spark, output, 'upkeep')}/level_history"
    )
    latest_run = ratings.agg(F.max("rated_on")).first()[0]
    rating_tables.merge_level_history(
        table, ratings.filter(F.col("rated_on") < latest_run)
    )
    rating_tables.merge_level_history(
        table, ratings.filter(F.col("rated_on") == latest_run)
    )
    period_columns = ("company_name", "valid_from", "valid_to")
    return table.read().select(
        *period_columns, "risk_level", "is_current", "runs", "peak_rating"
    )


def replay_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay quarantined records, also accepting date-only values like 2026-07-03, and return each record's outcome."""
    data = DataFolder(spark, data_dir)
    store = QuarantinedEvents(spark, empty_folder(spark, output, "upkeep"))
    store.create(data.checked_events())
    return store.replay(data.rules.also_accepting(ISO_DATE_FORMAT))


def partitioned_event_archive(
    spark: SparkSession,
    data_dir: str,
    month: str = f"{REPORT_DATE:%Y-%m}",
    output: str | None = None,
) -> DataFrame:
    """Write the partitioned event archive, overwrite one month, and return the counts per partition."""
    events = materialize_as_parquet(
        DataFolder(spark, data_dir).unique_events(), "events"
    )
    output = empty_folder(spark, output, "upkeep")
    archive.write_archive(events, output)
    return archive.partition_counts(archive.overwrite_month(events, output, month))
