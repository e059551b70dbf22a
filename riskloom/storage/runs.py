"""Store and publish the output of ingestion runs.

Each run writes to its own folder and becomes the latest only when a small pointer file references it. Readers
therefore always see one complete run, a failed run leaves the last successful one in place, and data that a reader
may still be using is never deleted.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.rules import today_utc
from riskloom.storage import files, parquet

log = logging.getLogger(__name__)


class RunConflict(ValueError):
    """Raised when a run ID is reused with different inputs or after the run has been superseded."""


@dataclass(frozen=True)
class Run:
    """A single run, stored as a folder with one table per completed stage."""

    spark: SparkSession
    run_id: str
    folder: str

    def settled(self, name: str, value: str) -> str:
        """Persist a run setting on first use and return the stored value, which stays fixed across restarts."""
        marker_path = f"{self.folder}/{name}"
        if not files.exists(self.spark, marker_path):
            files.write_marker(self.spark, marker_path, value)
        return files.read_marker(self.spark, marker_path)

    def settle_as_of(self, requested_date: date | None) -> date:
        """Pin and return the run's as-of date, which defaults to the UTC date of its first attempt."""
        stored_date = date.fromisoformat(
            self.settled("as_of", (requested_date or today_utc()).isoformat())
        )
        if requested_date not in (None, stored_date):
            raise RunConflict(
                f"run {self.run_id} was started as of {stored_date}, not {requested_date}"
            )
        return stored_date

    def settle_sources(self, sources: str) -> None:
        """Pin the run's sources and reject different ones on restart, since stored stages were built from the originals."""
        if (stored_sources := self.settled("sources", sources)) != sources:
            raise RunConflict(
                f"run {self.run_id} was started on {stored_sources}, not {sources}"
            )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stage's table, building and writing it unless an earlier attempt already committed it."""
        if parquet.is_committed(self.spark, f"{self.folder}/{name}"):
            log.info("run %s: reusing stage %s", self.run_id, name)
            return self.table(name)
        log.info("run %s: building stage %s", self.run_id, name)
        return parquet.write_table(build(), f"{self.folder}/{name}", partition_by)

    def table(self, name: str) -> DataFrame:
        """Read the table of a completed stage."""
        return parquet.read_table(self.spark, f"{self.folder}/{name}")


class RunStore:
    """A folder of runs, at most one of which is published as the latest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._pointers = f"{path}/published"

    def run(self, run_id: str) -> Run:
        """Return the run with the given ID, whether or not it has started."""
        if not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
        return Run(self.spark, run_id, f"{self.path}/runs/{run_id}")

    def latest(self) -> Run | None:
        """Return the most recently published run, or None if the store is new or has since been reset."""
        pointer = self._last_pointer()
        run_id = (
            files.read_marker(self.spark, f"{self._pointers}/{pointer}")
            if pointer
            else ""
        )
        return self.run(run_id) if run_id else None

    def start(self, run_id: str | None = None) -> Run:
        """Start a new run, or resume `run_id` provided nothing else has been published since it first started."""
        run = self.run(
            run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        current_pointer = str(self._last_pointer())
        if (
            run.settled("started_after", current_pointer) != current_pointer
            and self.latest() != run
        ):
            raise RunConflict(
                f"run {run.run_id} has been superseded; start a run under a new id"
            )
        return run

    def publish(self, run: Run) -> None:
        """Publish a completed run as the latest. It never replaces anything published after it started."""
        if self.latest() != self.start(run.run_id):
            self._point_at(run.run_id)

    def reset(self) -> None:
        """Publish an empty pointer so the store appears empty to readers."""
        self._point_at("")

    def _last_pointer(self) -> int:
        return max(files.list_entry_numbers(self.spark, self._pointers), default=0)

    def _point_at(self, run_id: str) -> None:
        files.write_marker(
            self.spark, f"{self._pointers}/{self._last_pointer() + 1}", run_id
        )
