"""End-to-end ingestion runs and queries on their published snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.deliveries import audit_and_publish
from riskloom.jobs.ingest import IngestResult, Sources, get_latest_or_ingest, run_ingest
from riskloom.jobs.withdrawal import find_top_source, withdraw_source
from riskloom.operators.search import company_directory
from riskloom.plans import REPORT_DATE
from riskloom.sources.folders import restore_files
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_scores
from riskloom.storage.runs import RunStore
from riskloom.storage.workspace import new_folder


def _open_store(spark: SparkSession, output: str | None) -> RunStore:
    return RunStore(spark, output or new_folder(spark, "store"))


def _csv_and_api_sources(data: DataFolder) -> Sources:
    return Sources(
        csv_archive=data.table("csv_files"), api_log=data.table("api_responses")
    )


def _raw_events(data: DataFolder) -> DataFrame:
    return data.table("raw_events").withColumnRenamed("arrival_no", "arrival")


def _read_published_companies(store: RunStore, prefix: str) -> DataFrame:
    latest_run = IngestResult(store.latest())
    scores_df = latest_run.companies.select(
        "company_name", F.col("company_risk_score").alias(f"{prefix}_score")
    )
    event_counts_df = latest_run.events.groupBy("company_name").agg(
        F.count("*").alias(f"{prefix}_events")
    )
    return scores_df.join(event_counts_df, "company_name")


def full_ingest_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Ingest the CSV files and API feeds into the store at `output` and return the run's summary counts."""
    data = DataFolder(spark, data_dir)
    return run_ingest(
        _open_store(spark, output), _csv_and_api_sources(data), as_of, data.rules
    ).summary


def companies_on_first_read(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """List the latest run's companies alphabetically, running ingestion first if the store at `output` is empty."""
    data = DataFolder(spark, data_dir)
    latest_run = get_latest_or_ingest(
        _open_store(spark, output),
        lambda: _csv_and_api_sources(data),
        as_of,
        data.rules,
    )
    return company_directory(latest_run.companies)


def offline_ingest_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Ingest the CSV and JSON files without the API feeds and export the scores to `<output>/company_scores`."""
    data = DataFolder(spark, data_dir)
    store = _open_store(spark, output)
    sources = Sources(
        csv_path=data.restored_files("csv"), json_path=data.restored_files("json")
    )
    return export_scores(
        run_ingest(store, sources, as_of, data.rules).companies, store.path
    )


def replace_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Simulate an API outage, comparing each company's results after a full run and a CSV-only run a day later."""
    data = DataFolder(spark, data_dir)
    store = _open_store(spark, output)
    run_ingest(store, _raw_events(data), as_of - timedelta(days=1), data.rules)
    before_df = _read_published_companies(store, "first")
    run_ingest(
        store, _raw_events(data).filter(F.col("channel") == "csv"), as_of, data.rules
    )
    after_df = _read_published_companies(store, "second")
    return before_df.join(after_df, "company_name", "full").fillna(
        0, ["first_events", "second_events"]
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Stop a run after its deduplicated events are stored, resume it and return its summary counts."""
    data = DataFolder(spark, data_dir)
    store = _open_store(spark, output)
    stopped = run_ingest(
        store, _raw_events(data), as_of, data.rules, stop_after="deduplicated"
    )
    resumed = run_ingest(
        store, _raw_events(data), as_of, data.rules, run_id=stopped.run.run_id
    )
    return resumed.summary.withColumn(
        "stored_events", F.lit(resumed.events.count()).cast("bigint")
    )


def quarantine_bad_deliveries(
    spark: SparkSession,
    data_dir: str,
    tolerated_rejects: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Audit partner CSV files, publish those that pass to the store at `output` and return each file's outcome."""
    data = DataFolder(spark, data_dir)
    # Use one directory per delivery, named by file ID. Partner-supplied file names are not trusted as paths.
    files_df = data.table("partner_csv_files").withColumn(
        "file_id", F.format_string("%d/delivery", "file_id")
    )
    landing_dir = restore_files(files_df, new_folder(spark, "deliveries"), "csv")
    file_id = F.substring_index("file.folder", "/", -1).cast("bigint").alias("file_id")
    audit_df = audit_and_publish(
        _open_store(spark, output),
        f"{landing_dir}/*",
        data.rules,
        tolerated_rejects,
        file_id,
    )
    return audit_df.select(file_id, "*").drop("file")


def retract_source_records(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Withdraw a source from a stored run and return the companies that lose events.

    Defaults to the highest-volume source.
    """
    data = DataFolder(spark, data_dir)
    store = _open_store(spark, output)
    ingest_result = run_ingest(store, _raw_events(data), as_of, data.rules)
    return withdraw_source(store, source or find_top_source(ingest_result.valid))
