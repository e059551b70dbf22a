"""Append and upsert tables written in numbered batches.

Each batch is an atomically committed Parquet folder, and rewriting a committed batch number is a no-op. This gives
exactly-once semantics to any job that retries a failed batch under the same number, as Structured Streaming does.
Each table supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.storage import files, parquet

BATCH_NO = "batch_no"
COMPACT_EVERY = 16
# Do not change: bucket assignments in existing tables depend on this value.
NUM_BUCKETS = 4096
_BUCKET = "_bucket"
_LOOKUP_PAGE_ROWS = 2000


class AppendTable:
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        page_rows: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.page_rows = page_rows

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return parquet.is_committed(self.spark, self._folder(batch_no))

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """List the committed batch numbers between `after` and `before` (both exclusive) in ascending order."""
        return [
            batch_no
            for batch_no in self._started(before)
            if (after is None or batch_no > after) and self.has(batch_no)
        ]

    def last_batch_no(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number (below `before`, if given), or None if there is none."""
        return next(filter(self.has, reversed(self._started(before))), None)

    def next_batch_no(self) -> int:
        """Return the number after the last committed batch, which reuses the number of an interrupted write."""
        last_committed = self.last_batch_no()
        return 0 if last_committed is None else last_committed + 1

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        if self.has(batch_no):
            return self.batch(batch_no)
        return parquet.write_table(
            df, self._folder(batch_no), self.partition_by, self.page_rows
        )

    def batch(self, batch_no: int) -> DataFrame:
        """Read a single batch."""
        return parquet.read_table(self.spark, self._folder(batch_no))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those numbered below `before`."""
        return self.numbered_rows(self.batches(before=before)).drop(BATCH_NO)

    def numbered_rows(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_no` column."""
        if not batch_numbers:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        schema = parquet.read_table_schema(
            self.spark, self._folder(batch_numbers[-1])
        ).add(BATCH_NO, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_numbers)).select(*schema.names)

    def _started(self, before: int | None) -> list[int]:
        batch_numbers = files.list_entry_numbers(self.spark, self.path, f"{BATCH_NO}=")
        return [
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        ]

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_NO}={batch_no}"


def _bucket_predicate(buckets: Collection[int]) -> str:
    """Build a bucket filter that supports Parquet predicate pushdown."""
    return (
        "true"
        if len(buckets) == NUM_BUCKETS
        else f"{_BUCKET} IN ({', '.join(map(str, buckets)) or -1})"
    )


def _collect_buckets(df: DataFrame, bucket_col: Column | str = _BUCKET) -> list[int]:
    return df.select(bucket_col).distinct().toArrow().column(0).to_pylist()


class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows; reads return the latest per key.

    Keys are hashed into buckets and files are sorted by bucket, so a lookup reads only the relevant Parquet pages.
    Every `compact_every` batches, changed buckets are compacted into a snapshot to keep reads fast as history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = compact_every
        self.changes = AppendTable(
            spark, f"{path}/changes", page_rows=_LOOKUP_PAGE_ROWS
        )
        self.snapshots = AppendTable(
            spark, f"{path}/snapshots", page_rows=_LOOKUP_PAGE_ROWS
        )
        self._holders = f"{path}/bucket_holders"

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch (numbered below `before`, if given) is committed."""
        return any(
            table.last_batch_no(before) is not None
            for table in (self.changes, self.snapshots)
        )

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Upsert `df` as a single batch and return the stored rows. `batch_no` defaults to the next batch number."""
        batch_no = self.changes.next_batch_no() if batch_no is None else batch_no
        stored_df = self.changes.append(batch_no, self._by_bucket(df))
        snapshot_no = self.snapshots.last_batch_no()
        if (
            len(
                change_batches := self.changes.batches(
                    after=snapshot_no, before=batch_no + 1
                )
            )
            >= self.compact_every
        ):
            self._compact(snapshot_no, change_batches)
        return stored_df.drop(_BUCKET)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to batch `before`, optionally filtered to the keys in `matching`."""
        buckets = (
            range(NUM_BUCKETS)
            if matching is None
            else _collect_buckets(matching, self._bucket())
        )
        return self._read_buckets(buckets, before, matching)

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)),
            F.lit(NUM_BUCKETS),
        ).cast("int")

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_BUCKET, self._bucket())
            .hint("rebalance", _BUCKET)
            .sortWithinPartitions(_BUCKET)
        )

    def _holders_at(self, snapshot_no: int | None) -> list[int | None]:
        """Load the manifest that maps each bucket to the latest snapshot containing it, as of `snapshot_no`."""
        if snapshot_no is None:
            return [None] * NUM_BUCKETS
        return json.loads(
            files.read_marker(self.spark, f"{self._holders}/{snapshot_no}")
        )

    def _compact(self, snapshot_no: int | None, change_batches: Sequence[int]) -> None:
        batch_no = change_batches[-1]
        changed_buckets = set(
            _collect_buckets(self.changes.numbered_rows(change_batches))
        )
        manifest = [
            batch_no if bucket in changed_buckets else previous
            for bucket, previous in enumerate(self._holders_at(snapshot_no))
        ]
        if not files.exists(self.spark, f"{self._holders}/{batch_no}"):
            files.write_marker(
                self.spark, f"{self._holders}/{batch_no}", json.dumps(manifest)
            )
        self.snapshots.append(
            batch_no,
            self._by_bucket(self._read_buckets(changed_buckets, before=batch_no + 1)),
        )

    def _snapshot_rows(self, snapshot_no: int, buckets: Collection[int]) -> DataFrame:
        manifest = self._holders_at(snapshot_no)
        buckets_by_snapshot = defaultdict(list, {snapshot_no: []})
        for bucket in (bucket for bucket in buckets if manifest[bucket] is not None):
            buckets_by_snapshot[manifest[bucket]].append(bucket)
        predicate = " OR ".join(
            f"({BATCH_NO} = {batch_no} AND {_bucket_predicate(bucket_ids)})"
            for batch_no, bucket_ids in buckets_by_snapshot.items()
        )
        return self.snapshots.numbered_rows(sorted(buckets_by_snapshot)).filter(
            predicate
        )

    def _read_buckets(
        self,
        buckets: Collection[int],
        before: int | None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        snapshot_no = self.snapshots.last_batch_no(before)
        change_batches = self.changes.batches(after=snapshot_no, before=before)
        has_snapshot = snapshot_no is not None
        versions = (
            self._snapshot_rows(snapshot_no, buckets)
            if has_snapshot
            else self.changes.numbered_rows(change_batches)
        )
        if has_snapshot and change_batches:
            versions = versions.unionByName(self.changes.numbered_rows(change_batches))
        versions = versions.filter(_bucket_predicate(buckets)).drop(_BUCKET)
        columns = versions.drop(BATCH_NO).columns
        if matching is not None:
            versions = versions.join(
                matching.select(*self.keys), self.keys, "left_semi"
            )
        if has_snapshot + len(change_batches) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_NO))
            versions = versions.withColumn(
                "_age", F.row_number().over(latest_first)
            ).filter(F.col("_age") == 1)
        return versions.select(*columns)
