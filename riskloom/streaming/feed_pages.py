"""Emit records from paginated feeds in page order, even when API responses arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.documents import AS_RAW_RECORD, allow_duplicate_keys
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_join
from riskloom.rules import MAX_PAGE_ATTEMPTS
from riskloom.sources.api_log import (
    classify_responses,
    pages_until_stop,
    page_outcomes,
    page_records,
    with_expected_pages,
)
from riskloom.storage.batches import BATCH_NO, AppendTable, UpsertTable
from riskloom.storage.workspace import materialize_as_parquet
from riskloom.streaming.job import StreamingJob

# Initial position of an unseen feed. Its state later becomes `open`, `finished` or `failed`.
_INITIAL_FEED_STATE = {"next_page": 1, "state": "new", "records_released": 0}


def _advance_feed_positions(
    attempted_pages: DataFrame, pending: DataFrame
) -> DataFrame:
    """Compute each feed's new position from its previous position and the attempted pages marked `released`."""
    is_released = F.col("released")
    has_failed = F.col("fully_logged") & (F.col("outcome") != "ok")
    state = (
        F.when(F.bool_or(is_released & ~F.col("has_more")), "finished")
        .when(F.bool_or(has_failed), "failed")
        .otherwise("open")
    )
    new_record_count = F.sum(F.when(is_released, F.col("record_count")).otherwise(0))
    previous_counts = pending.select("feed_id", "records_released")
    return (
        attempted_pages.unionByName(previous_counts, allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(
            F.max(F.col("page") + is_released.cast("int")).alias("next_page"),
            state.alias("state"),
            (F.max("records_released") + new_record_count).alias("records_released"),
        )
    )


class FeedPagesJob(StreamingJob):
    """Consumes a stream of API responses and stores each feed's position and released records.

    A page is released once all preceding pages are released and all its earlier attempts have arrived, because an
    in-flight attempt could still change its outcome. Until then, its responses remain pending. `settle` treats any
    attempts still missing as never made.

    Each response is parsed and stored once. The pending table holds only its classification; its records are read
    on release.

    Batch n is stored as step 2n, reserving odd steps for `settle`.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.feeds = UpsertTable(spark, f"{base_dir}/positions", ["feed_id"])
        self.parsed = AppendTable(spark, f"{base_dir}/parsed_answers")
        self.released = AppendTable(spark, f"{base_dir}/records")
        self.pending = AppendTable(spark, f"{base_dir}/pending_answers")

    def start(self, responses: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of `schemas.API_RESPONSE_SCHEMA` rows."""
        return [self._each_batch("answers", responses, self._store_batch)]

    def settle(self) -> None:
        """Treat missing attempts as failed and release the pages they were blocking.

        Call only when the job is stopped and all responses have arrived.
        """
        last_step = self.feeds.changes.last_batch_no()
        if last_step is not None and last_step % 2 == 0:
            self._advance(last_step + 1, self._answers_of(last_step), all_in=True)

    def positions(self) -> DataFrame:
        """Return each feed's `next_page` to resume from, `finished` flag and `records_released` count."""
        finished = (F.col("state") == "finished").alias("finished")
        return self.feeds.read().select(
            "feed_id", "next_page", finished, "records_released"
        )

    def records(self) -> DataFrame:
        """Return each released raw record exactly once."""
        return self.released.numbered_rows(self.feeds.changes.batches()).drop(BATCH_NO)

    def _store_batch(self, response_log: DataFrame, batch_no: int) -> None:
        step = 2 * batch_no
        parsed = classify_responses(response_log, MAX_PAGE_ATTEMPTS, AS_RAW_RECORD)
        parsed = parsed.withColumn(
            "answer_no",
            F.struct(F.lit(batch_no).cast("bigint").alias(BATCH_NO), "answer_no"),
        )
        with allow_duplicate_keys(response_log.sparkSession):
            responses = self.parsed.append(batch_no, parsed).drop("results")
        last_step = self.feeds.changes.last_batch_no(before=step)
        if last_step is not None:
            responses = responses.unionByName(self._answers_of(last_step))
        self._advance(step, responses, all_in=False)

    def _advance(self, step: int, responses: DataFrame, all_in: bool) -> None:
        """Release all eligible pages. Feed positions are written last, and that write commits the step."""
        hot_feeds = find_hot_keys(responses, ["feed_id"])
        pending = self.pending.append(
            step, self._still_needed(responses, step, hot_feeds)
        )
        is_confirmed = (F.col("outcome") == "ok") & (F.col("fully_logged") | all_in)
        outcomes = page_outcomes(with_expected_pages(pending, F.col("next_page")))
        outcomes = outcomes.withColumns(
            {"released": is_confirmed, "has_more": is_confirmed & F.col("has_more")}
        )
        attempted_pages = materialize_as_parquet(
            pages_until_stop(outcomes, hot_feeds), "pages"
        )
        self.released.append(step, self._records_of(attempted_pages.filter("released")))
        self.feeds.upsert(_advance_feed_positions(attempted_pages, pending), step)

    def _records_of(self, pages: DataFrame) -> DataFrame:
        """Read the records of the given pages, scanning only the batches that contain them."""
        batches = [
            batch_no
            for (batch_no,) in pages.select(f"answer_no.{BATCH_NO}")
            .distinct()
            .collect()
        ]
        return page_records(
            self.parsed.numbered_rows(batches or [self.parsed.last_batch_no()]), pages
        )

    def _still_needed(
        self, responses: DataFrame, step: int, hot_feeds: HotKeys
    ) -> DataFrame:
        """Return responses for unreleased pages of new or open feeds, with each feed's position before `step`."""
        if not self.feeds.exists(before=step):
            return responses.withColumns(
                {name: F.lit(value) for name, value in _INITIAL_FEED_STATE.items()}
            )
        positions = self.feeds.read(
            before=step, matching=responses.select("feed_id").distinct()
        )
        joined = salted_join(
            responses, positions, ["feed_id"], ["page"], "left", hot_feeds
        )
        is_pending = (F.col("state") == "open") & (F.col("page") >= F.col("next_page"))
        return joined.filter(F.isnull("state") | is_pending).fillna(_INITIAL_FEED_STATE)

    def _answers_of(self, step: int) -> DataFrame:
        return self.pending.batch(step).drop(*_INITIAL_FEED_STATE)
