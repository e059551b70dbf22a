"""The ingest pipeline: read, validate, deduplicate, score, summarize and publish.

Each stage persists its output before the next one reads it, so sources are parsed only once and an interrupted run
resumes from its last completed stage when restarted with the same id. Records are written once, with their
event key. Deduplication uses only `event_key` and `arrival`, so descriptions are never shuffled.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.deduplication import with_event_key, with_first_arrival
from riskloom.operators.profiles import company_summaries
from riskloom.operators.validation import (
    validate_records,
    select_valid_route,
    select_rejected_route,
    with_route,
)
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.sources.api_log import (
    FeedScan,
    read_feeds,
    read_feeds_past_failures,
    read_feeds_until_outage,
)
from riskloom.sources.arrivals import combine_channels
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.json_files import read_json_files, read_json_lines
from riskloom.sources.live_api import FeedClient, feeds_from_urls, fetch_feeds
from riskloom.storage.runs import Run, RunStore


def _fingerprint_input_files(table: DataFrame) -> str:
    return f"table of files {sha256(json.dumps(sorted(table.inputFiles())).encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class Sources:
    """The input sources of a run, in arrival order: CSV files, JSON arrays, JSON Lines, then API feeds.

    To reprocess archived data, pass the `csv_archive` and `api_log` tables instead of `csv_path` and `api_urls`.
    """

    csv_path: str | None = None
    json_path: str | None = None
    json_lines_path: str | None = None
    api_urls: Sequence[str] = ()
    csv_archive: DataFrame | None = None
    api_log: DataFrame | None = None
    client: FeedClient = FeedClient()

    def __post_init__(self) -> None:
        if self.csv_path and self.csv_archive is not None:
            raise ValueError("give csv_path or csv_archive, not both")
        if self.api_urls and self.api_log is not None:
            raise ValueError("give api_urls or api_log, not both")

    def described(self) -> str:
        """Return a JSON string that identifies this source configuration."""
        config = {
            name: value
            for name, value in vars(self).items()
            if value and name != "client"
        }
        return json.dumps(
            config | {"failures_in_a_row": self.client.patience},
            default=_fingerprint_input_files,
        )

    def read(self, run: Run) -> DataFrame:
        """Read all raw records. Corrupt or unreadable input is reported in the run folder without failing the run."""
        channels = {}
        if self.csv_path or self.csv_archive is not None:
            csv = (
                CsvFiles.at(run.spark, self.csv_path)
                if self.csv_path
                else CsvFiles.in_archive(self.csv_archive)
            )
            run.stage("csv_header_drift", csv.drift)
            channels["csv"] = csv.records()
        if self.json_path:
            channels["json"], unreadable_df = read_json_files(run.spark, self.json_path)
            run.stage("unreadable_files", lambda: unreadable_df)
        if self.json_lines_path:
            channels["json_lines"] = read_json_lines(run.spark, self.json_lines_path)
        if self.api_urls or self.api_log is not None:
            channels["api"], pages_df = self._scan_feeds(run)
            run.stage("api_pages", lambda: pages_df)
        return combine_channels(channels)

    def _scan_feeds(self, run: Run) -> FeedScan:
        if self.api_log is None:
            log_df = fetch_feeds(
                feeds_from_urls(run.spark, list(self.api_urls)),
                f"{run.folder}/api_log",
                self.client,
            )
            return read_feeds_until_outage(
                log_df, self.client.patience, self.client.attempts
            )
        read_fn = read_feeds_past_failures if self.client.skip_failures else read_feeds
        return read_fn(self.api_log, self.client.attempts)


@dataclass(frozen=True)
class IngestResult:
    """The persisted output tables of an ingest run."""

    run: Run

    @property
    def rejected(self) -> DataFrame:
        """The invalid records with their raw values and `reason`."""
        return select_rejected_route(self.run.table("checked")).drop("event_key")

    @property
    def valid(self) -> DataFrame:
        """All valid records, with their `event_key`."""
        return select_valid_route(self.run.table("checked"))

    @property
    def events(self) -> DataFrame:
        """The first valid record of each event."""
        return self.valid.drop("event_key").join(
            self.run.table("deduplicated"), "arrival", "left_anti"
        )

    @property
    def duplicates(self) -> DataFrame:
        """The valid records dropped as duplicates, each with the `kept_arrival` of its event."""
        return self.valid.drop("event_key").join(
            self.run.table("deduplicated"), "arrival"
        )

    @property
    def companies(self) -> DataFrame:
        """The company summaries."""
        return self.run.table("companies")

    @property
    def summary(self) -> DataFrame:
        """One row of counts. `valid_records` is counted before deduplication."""
        return self.run.table("summary")


def find_duplicate_arrivals(result: IngestResult) -> DataFrame:
    """Return the `arrival` and `kept_arrival` of every duplicate among a run's valid records."""
    arrivals_df = with_first_arrival(
        result.valid.select("event_key", "arrival"), "arrival"
    )
    return arrivals_df.filter(F.col("arrival") != F.col("kept_arrival"))


def count_run_records(run: Run) -> DataFrame:
    """Count a run's records by partition directory, without reading any data columns."""
    kind = F.col("kind")
    kinds_df = (
        run.table("checked")
        .select(F.col("route").alias("kind"))
        .union(run.table("deduplicated").select(F.lit("copy")))
        .union(run.table("companies").select(F.lit("company")))
    )
    return kinds_df.agg(
        F.lit("completed").alias("status"),
        F.count_if(kind.isin("valid", "rejected")).alias("received_records"),
        F.count_if(kind == "valid").alias("valid_records"),
        F.count_if(kind == "rejected").alias("rejected_records"),
        F.count_if(kind == "copy").alias("duplicate_records"),
        F.count_if(kind == "company").alias("companies_processed"),
    )


def run_ingest(
    store: RunStore,
    sources: Sources | DataFrame,
    as_of: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> IngestResult:
    """Run all stages and publish the result as the store's latest run.

    `sources` may also be a DataFrame of raw records with a unique, sortable `arrival` column. `as_of` defaults to today
    in UTC. Pass the `run_id` of an interrupted run to resume it; this fails if the sources differ or a later run has
    been published. If `stop_after` is set, the run stops after that stage without publishing.
    """
    run = store.start(run_id)
    run.settle_sources(
        sources.described()
        if isinstance(sources, Sources)
        else _fingerprint_input_files(sources)
    )
    result = IngestResult(run)
    as_of = run.settle_as_of(as_of)

    def read_and_validate() -> DataFrame:
        raw_df = sources.read(run) if isinstance(sources, Sources) else sources
        return with_route(with_event_key(validate_records(raw_df, rules)))

    stages = {
        "checked": (read_and_validate, ["route"]),
        "deduplicated": (lambda: find_duplicate_arrivals(result), []),
        "companies": (lambda: company_summaries(result.events, as_of, "arrival"), []),
        "summary": (lambda: count_run_records(run), []),
    }
    if stop_after not in (None, *stages):
        raise ValueError(
            f"stop_after must be one of {list(stages)}, not {stop_after!r}"
        )
    for name, (build, partition_by) in stages.items():
        run.stage(name, build, partition_by)
        if name == stop_after:
            return result
    store.publish(run)
    return result


def get_latest_or_ingest(
    store: RunStore,
    open_sources: Callable[[], Sources | DataFrame],
    as_of: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> IngestResult:
    """Return the store's latest run, opening and ingesting the sources only if no run has been published."""
    latest_run = store.latest()
    return (
        IngestResult(latest_run)
        if latest_run
        else run_ingest(store, open_sources(), as_of, rules)
    )
