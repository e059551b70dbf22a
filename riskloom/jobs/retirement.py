"""Archive records that can no longer affect a score, to keep the rescoring input small.

A record is "settled" once its recency weight has permanently decayed to the minimum. Of a company's settled records,
only the top five can ever rank in its overall top five, regardless of what arrives later.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ranking import top_per_group
from riskloom.operators.scoring import filter_named_records, score_events
from riskloom.rules import RECENT_DAYS, TOP_EVENTS
from riskloom.storage.batches import AppendTable

_STANDING = "_standing"
_WORKING = "working"
_ARCHIVED = "archived"


class WorkingRecords:
    """Typed records with a unique `record_no`, partitioned into a working table and an archive.

    Each batch holds a full snapshot of the working table plus the newly archived records, so archiving is atomic.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.moves = AppendTable(spark, f"{folder}/records", partition_by=[_STANDING])

    def add(self, records_df: DataFrame) -> None:
        """Add new records to the working table."""
        batch_no = self.moves.next_batch_no()
        working_df = self.working().unionByName(records_df) if batch_no else records_df
        self.moves.append(batch_no, working_df.withColumn(_STANDING, F.lit(_WORKING)))

    def retire(self, as_of: date) -> None:
        """Archive the records that cannot affect a score on or after `as_of`, including those without a company."""
        working_df = self.working()
        scored_df = score_events(filter_named_records(working_df), as_of)
        is_settled = F.col("days_old") > RECENT_DAYS
        top_settled_df = top_per_group(
            scored_df.filter(is_settled),
            ["company_name"],
            [F.desc("cents"), "record_no"],
            TOP_EVENTS,
        )
        retained_df = (
            scored_df.filter(~is_settled)
            .union(top_settled_df.drop("place"))
            .withColumn(_STANDING, F.lit(_WORKING))
        )
        batch_df = working_df.join(
            retained_df.select("record_no", _STANDING), "record_no", "left"
        ).fillna({_STANDING: _ARCHIVED})
        self.moves.append(
            self.moves.next_batch_no(), batch_df.select(*working_df.columns, _STANDING)
        )

    def working(self) -> DataFrame:
        """Return the records still needed for scoring."""
        return (
            self.moves.batch(self.moves.last_batch_no())
            .filter(F.col(_STANDING) == _WORKING)
            .drop(_STANDING)
        )

    def archive(self) -> DataFrame:
        """Return the archived records with all their original columns."""
        return self.moves.read().filter(F.col(_STANDING) == _ARCHIVED).drop(_STANDING)

    def holdings(self, as_of: date) -> DataFrame:
        """Count each company's `working_records` and `archived_records`, and list its working `settled_record_nos`."""
        working_df = score_events(filter_named_records(self.working()), as_of).select(
            "company_name", "record_no", "days_old"
        )
        combined_df = working_df.unionByName(
            filter_named_records(self.archive()).select("company_name"),
            allowMissingColumns=True,
        )
        settled_record_no = F.when(F.col("days_old") > RECENT_DAYS, F.col("record_no"))
        return combined_df.groupBy("company_name").agg(
            F.count("days_old").alias("working_records"),
            F.count_if(F.isnull("days_old")).alias("archived_records"),
            F.sort_array(F.collect_list(settled_record_no)).alias("settled_record_nos"),
        )
