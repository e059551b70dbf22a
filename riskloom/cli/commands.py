"""CLI command handlers. Each returns a small DataFrame to print, or None; its docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics.ratings import compute_mean_scores_by_level
from riskloom.jobs.deliveries import audit_and_publish
from riskloom.jobs.ingest import IngestResult, Sources, get_latest_or_ingest, run_ingest
from riskloom.jobs.score_export import score_and_export
from riskloom.jobs.withdrawal import withdraw_source
from riskloom.operators import paging, search
from riskloom.plans.catalog import named_queries
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources.live_api import FeedClient
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_scores
from riskloom.storage.runs import RunStore
from riskloom.streaming.corroboration import CorroborationJob
from riskloom.streaming.feed_pages import FeedPagesJob
from riskloom.streaming.intake import CsvFolderJob, DeduplicationJob, ValidationJob
from riskloom.streaming.job import file_stream
from riskloom.streaming.monitors import SavedSearchesJob, WeeklyWindowsJob
from riskloom.streaming.replay import await_queries
from riskloom.streaming.scores import LevelAlertsJob, LiveScoresJob

# Job name -> (job class, input table, options it accepts in addition to the interval).
STREAMING_JOBS = {
    "validation": (ValidationJob, "raw_events", ["rules"]),
    "deduplication": (DeduplicationJob, "raw_events", ["rules"]),
    "scores": (LiveScoresJob, "raw_events", ["rules", "as_of"]),
    "corroborations": (CorroborationJob, "raw_events", ["rules"]),
    "alerts": (LevelAlertsJob, "scoring_records", ["as_of"]),
    "windows": (WeeklyWindowsJob, "scoring_records", []),
    "searches": (SavedSearchesJob, "scoring_records", []),
    "pages": (FeedPagesJob, "api_responses", []),
}


class CommandError(Exception):
    """A user-facing command failure. The message is printed instead of a traceback."""


def _build_sources(args: Namespace) -> Sources:
    if not (args.csv or args.json or args.json_lines or args.api):
        raise CommandError(
            "there is nothing to read: give --csv, --json, --json-lines or --api"
        )
    client = FeedClient(
        skip_failures=args.skip_failed_pages, failures_in_a_row=args.failures_in_a_row
    )
    return Sources(args.csv, args.json, args.json_lines, args.api, client=client)


def _load_rules(spark: SparkSession, args: Namespace) -> CleaningRules:
    return DataFolder(spark, args.aliases).rules if args.aliases else DEFAULT_RULES


def _latest(spark: SparkSession, args: Namespace) -> IngestResult:
    return get_latest_or_ingest(
        RunStore(spark, args.store),
        lambda: _build_sources(args),
        args.as_of,
        _load_rules(spark, args),
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read, validate, deduplicate and score the sources, and publish the run."""
    result = run_ingest(
        RunStore(spark, args.store),
        _build_sources(args),
        args.as_of,
        _load_rules(spark, args),
        args.run_id,
    )
    if args.export:
        export_scores(result.companies, args.export)
    return result.summary


def companies(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the riskiest companies."""
    summaries = _latest(spark, args).companies
    return search.list_companies(
        summaries, args.risk_level, args.country, args.minimum_score, args.limit
    )


def company(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one company."""
    detail = search.company_detail(_latest(spark, args).companies, args.name)
    if detail.isEmpty():
        raise CommandError(f"no company is named {args.name!r}")
    return detail


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the first matching events."""
    stored_events = _latest(spark, args).events
    return search.list_events(
        stored_events, args.country, args.category, args.limit, "arrival"
    ).drop("arrival")


def page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one page of all events."""
    return paging.get_page(
        _latest(spark, args).events, "arrival", args.page, args.page_size
    )


def levels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the number of companies and their mean score per risk level."""
    return compute_mean_scores_by_level(
        _latest(spark, args).companies, "company_risk_score"
    )


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset a store so that readers see it as empty."""
    RunStore(spark, args.store).reset()


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish the latest run without the given source, and list the companies that lose an event."""
    store = RunStore(spark, args.store)
    if store.latest() is None:
        raise CommandError("the store is empty")
    return withdraw_source(store, args.source)


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the valid CSV files as a run, quarantine the rest, and count the files by verdict."""
    audit_report = audit_and_publish(
        RunStore(spark, args.store),
        args.csv,
        _load_rules(spark, args),
        args.tolerated_rejects,
    )
    return audit_report.groupBy("verdict").count().orderBy("verdict")


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of typed records without cleaning them, and export the scores as CSV."""
    score_and_export(spark.read.parquet(args.records), args.export, args.as_of)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and validate each new CSV file once."""
    job = CsvFolderJob(spark, args.output, _load_rules(spark, args), args.interval)
    job.run(args.inbox, batch_bytes=args.batch_bytes)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    job_class, table, option_names = STREAMING_JOBS[args.job]
    if "as_of" in option_names and not args.as_of:
        raise CommandError(f"the {args.job} job needs --as-of")
    options = {"rules": _load_rules(spark, args), "as_of": args.as_of}
    job = job_class(
        spark,
        args.output,
        interval=args.interval,
        **{name: options[name] for name in option_names},
    )
    await_queries(
        job.start(
            file_stream(spark, args.batch_bytes)
            .schema(TABLE_SCHEMAS[table])
            .parquet(args.inbox)
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query_fn = named_queries()[args.name]
    options = {
        name: value for name in ("as_of", "output") if (value := getattr(args, name))
    }
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise CommandError(
            f"{args.name} has no option {', '.join(sorted(unsupported))}"
        )
    result = query_fn(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
