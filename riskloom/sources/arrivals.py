"""Union raw records from multiple sources, with the arrival order as a column.

That order determines which duplicate is kept and a company's country, so it must not depend on physical row order.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import with_running_total
from riskloom.schemas import RAW_FIELDS
from riskloom.sources.folders import FILE_COLUMNS

_BLOCK_BITS = 10


def _with_arrival(records: DataFrame, channel: str, channel_no: int) -> DataFrame:
    null_string = F.lit(None).cast("string")
    if "feed_id" in records.columns:
        folder = null_string
        origin_id = F.col("feed_id")
        file_name = null_string
        page = F.col("page")
    else:
        folder, origin_id, file_name, page = *map(F.col, FILE_COLUMNS), F.lit(
            None
        ).cast("int")
    arrival = F.struct(
        F.lit(channel_no).alias("channel_no"),
        folder.alias("folder"),
        origin_id.alias("origin_id"),
        file_name.alias("file_name"),
        page.alias("page"),
        "record_pos",
    )
    return records.select(
        arrival.alias("arrival"), F.lit(channel).alias("channel"), *RAW_FIELDS
    )


def combine_channels(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Union records from file and feed readers in channel order, adding `channel` and an `arrival` sort key.

    `arrival` is a struct of channel, file or feed, page and position, so it requires neither a shuffle nor a count.
    """
    if not channels:
        raise ValueError("at least one source is needed")
    channel_dfs = (
        _with_arrival(records, name, index)
        for index, (name, records) in enumerate(channels.items())
    )
    return reduce(DataFrame.unionByName, channel_dfs)


def channel_counts(records: DataFrame, *channels: str) -> DataFrame:
    """Return one row with a `<channel>_records` count for each given channel and a `combined_records` total."""
    counts = [
        F.count_if(F.col("channel") == name).alias(f"{name}_records")
        for name in channels
    ]
    return records.agg(*counts, F.count("*").alias("combined_records"))


def with_arrival_rank(records: DataFrame) -> DataFrame:
    """Add `arrival_rank`, a consecutive 1-based row number over the combined records. The input is scanned twice.

    Adjacent records are grouped into blocks and numbered within each block, so only block sizes need a global sort.
    """
    block_key = F.col("arrival").withField(
        "record_pos", F.shiftright("arrival.record_pos", _BLOCK_BITS)
    )
    with_block = records.withColumn("_block", block_key)
    block_sizes = with_block.groupBy("_block").agg(F.count("*").alias("_size"))
    offsets = with_running_total(block_sizes, [], ["_block"], F.col("_size"), "_end")
    local_rank = F.row_number().over(
        Window.partitionBy("_block").orderBy("arrival.record_pos")
    )
    ranked = with_block.join(offsets, "_block").withColumn(
        "arrival_rank", F.col("_end") - F.col("_size") + local_rank
    )
    return ranked.drop("_block", "_size", "_end")
