"""Match events reported by both the CSV and API channels within a time window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import SECONDS_PER_HOUR, epoch_seconds
from riskloom.functions.text import trim_to_null
from riskloom.operators.deduplication import with_event_key
from riskloom.operators.skew import many_to_many_join
from riskloom.operators.validation import validate_records, valid_events
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.storage.batches import BATCH_NO, AppendTable
from riskloom.streaming.job import StreamingJob

MAX_LAG_HOURS = 48

# `received_at` timestamps are compared as integer microseconds.
_MICROS_PER_SECOND = 1_000_000
_MAX_LAG_MICROS = MAX_LAG_HOURS * SECONDS_PER_HOUR * _MICROS_PER_SECOND


def _time_bucket(epoch_micros: Column) -> Column:
    return F.floor(epoch_micros / (2 * _MAX_LAG_MICROS))


def _find_new_matches(reports: DataFrame, batch_no: int) -> DataFrame:
    """Return each matching CSV/API pair with at least one side in the given batch, without duplicates.

    A report is joined only to reports with the same event key in the two time buckets its lag window overlaps.
    """
    received_micros = F.col("at")
    is_new = F.col(BATCH_NO) == batch_no
    payload = F.struct("arrival_no", "at", "severity", "company_name", "category")
    new_reports = reports.filter(is_new).select(
        "event_key",
        (~F.col("by_csv")).alias("other_by_csv"),
        F.explode(
            F.sequence(
                _time_bucket(received_micros - _MAX_LAG_MICROS),
                _time_bucket(received_micros + _MAX_LAG_MICROS),
            )
        ).alias("period"),
        payload.alias("own"),
    )
    # Match reports within the same batch from the CSV side only, to avoid duplicate pairs.
    candidates = reports.filter(~(is_new & F.col("by_csv"))).select(
        "event_key",
        F.col("by_csv").alias("other_by_csv"),
        _time_bucket(received_micros).alias("period"),
        payload.alias("other"),
    )
    joined = many_to_many_join(
        new_reports, candidates, ["event_key", "other_by_csv", "period"]
    )
    pairs = joined.select(
        F.when(F.col("other_by_csv"), F.col("other"))
        .otherwise(F.col("own"))
        .alias("csv"),
        F.when(F.col("other_by_csv"), F.col("own"))
        .otherwise(F.col("other"))
        .alias("api"),
    )
    lag_micros = F.col("api.at") - F.col("csv.at")
    return pairs.filter(F.abs(lag_micros) <= _MAX_LAG_MICROS).select(
        F.col("csv.arrival_no").alias("csv_arrival_no"),
        F.col("api.arrival_no").alias("api_arrival_no"),
        "csv.company_name",
        "csv.category",
        (lag_micros / _MICROS_PER_SECOND).alias("lag_seconds"),
        (F.col("csv.severity") == F.col("api.severity")).alias("same_severity"),
    )


class CorroborationJob(StreamingJob):
    """Joins CSV and API records that share a deduplication key and were received within `MAX_LAG_HOURS`.

    Each micro-batch is stored as a narrow projection, then joined with itself and with batches close in time.
    Unlike a stream-stream join, this needs no watermark, which would drop late records, and allows salting
    heavily duplicated keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.rules = rules
        self.reports = AppendTable(spark, f"{base_dir}/reports")
        self.table = AppendTable(spark, f"{base_dir}/matches")
        self._time_spans: dict[int, tuple[int, int]] = {}

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        """Start the job on a single stream of raw records, split by `channel`."""
        return self.start_on_channels(
            *(raw.filter(F.col("channel") == channel) for channel in ("csv", "api"))
        )

    def start_on_channels(
        self, csv_records: DataFrame, api_records: DataFrame
    ) -> list[StreamingQuery]:
        """Start the job on separate CSV and API streams of raw records."""
        raw = csv_records.withColumn("by_csv", F.lit(True)).unionByName(
            api_records.withColumn("by_csv", F.lit(False))
        )
        events = valid_events(validate_records(raw, self.rules)).filter(
            trim_to_null("description").isNotNull()
        )
        received_micros = (
            (epoch_seconds(F.col("received_at")) * _MICROS_PER_SECOND)
            .cast("bigint")
            .alias("at")
        )
        columns = (
            "event_key",
            "by_csv",
            "arrival_no",
            received_micros,
            "severity",
            "company_name",
            "category",
        )
        return [
            self._each_batch(
                "matches", with_event_key(events).select(*columns), self._store_batch
            )
        ]

    def matches(self) -> DataFrame:
        """Return the record pairs matched so far."""
        return self.table.read()

    def _store_batch(self, reports: DataFrame, batch_no: int) -> None:
        self.reports.append(batch_no, reports)
        self.table.append(
            batch_no, _find_new_matches(self._reports_near(batch_no), batch_no)
        )

    def _reports_near(self, batch_no: int) -> DataFrame:
        """Read the reports in a batch's lag window, including its own. Batches outside the window are pruned."""
        self._measure_batches(batch_no)
        if batch_no not in self._time_spans:
            return self.reports.numbered_rows([batch_no])
        min_time, max_time = self._time_spans[batch_no]
        earliest = min_time - _MAX_LAG_MICROS
        latest = max_time + _MAX_LAG_MICROS
        overlapping_batches = [
            n
            for n, (start, end) in self._time_spans.items()
            if start <= latest and end >= earliest
        ]
        return self.reports.numbered_rows(overlapping_batches).filter(
            F.col("at").between(earliest, latest)
        )

    def _measure_batches(self, last_batch_no: int) -> None:
        """Cache the min and max timestamp of each batch not yet cached by this process. Empty batches get no entry."""
        uncached_batches = range(
            max(self._time_spans, default=-1) + 1, last_batch_no + 1
        )
        if uncached_batches:
            spans = (
                self.reports.numbered_rows(uncached_batches)
                .groupBy(BATCH_NO)
                .agg(F.min("at"), F.max("at"))
            )
            self._time_spans |= {
                batch_no: (min_time, max_time)
                for batch_no, min_time, max_time in spans.collect()
            }
