"""Risk rankings and aggregates by country."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_of
from riskloom.functions.risk import CENTS
from riskloom.functions.text import null_to_empty
from riskloom.operators.ranking import median_candidate
from riskloom.operators.scoring import score_events
from riskloom.operators.skew import salted_join
from riskloom.storage.workspace import checkpointed


def compute_peer_ranks(summaries: DataFrame) -> DataFrame:
    """Rank each company by risk score within its country and overall. Equal scores share a rank.

    The windows run over a score histogram (10,001 valid values) rather than over individual companies.
    """
    score = "company_risk_score"
    tie_count = F.col("count")
    cum_count = F.col("up_to")
    peers = F.col("peers")
    peer_group = null_to_empty(F.lower("country")).alias("peer_group")
    companies = checkpointed(
        summaries.select("company_name", "country", score, peer_group)
    )
    histogram = companies.groupBy("peer_group", score).count()

    window = Window.partitionBy("peer_group")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(tie_count).over(window.orderBy(score)),
            "peers": F.sum(tie_count).over(window),
        }
    )
    country_ranks = cumulative.select(
        "peer_group",
        score,
        peers,
        (peers - cum_count + 1).alias("country_rank"),
        ((cum_count - tie_count) / peers).alias("share_below"),
        F.avg(median_candidate(F.col(score), tie_count, cum_count, peers))
        .over(window)
        .alias("peer_median"),
    )
    count_at_or_above = F.sum(tie_count).over(Window.orderBy(F.desc(score)))
    overall_ranks = (
        companies.groupBy(score)
        .count()
        .select(score, (count_at_or_above - tie_count + 1).alias("overall_rank"))
    )
    ranked = salted_join(
        companies,
        country_ranks.join(overall_ranks, score),
        ["peer_group", score],
        ["company_name"],
    )
    return ranked.select(
        "company_name", "country", *country_ranks.columns[1:], "overall_rank"
    )


def build_event_cube(events: DataFrame, as_of: date) -> DataFrame:
    """Build a cube of event counts, distinct companies and scores by country, category and month; `*` marks a total."""
    dimensions = ("country", "category", "published_month")
    # Pre-aggregate to one row per company and cell, because the cube expands its input eightfold.
    cells = (
        score_events(events, as_of)
        .withColumns(
            {
                "country": null_to_empty("country"),
                "published_month": month_of("published_at"),
            }
        )
        .groupBy(*dimensions, "company_name")
        .agg(
            F.count("*").alias("events"),
            F.sum("cents").alias("total"),
            F.max("cents").alias("highest"),
        )
    )
    totals = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("events").alias("event_count"),
        F.count_distinct("company_name").alias("companies"),
        (F.sum("total") / F.sum("events") / CENTS).alias("mean_event_score"),
        (F.max("highest") / CENTS).alias("max_event_score"),
    )
    return totals.fillna("*", dimensions).select(
        "rollup_level", *totals.drop("rollup_level").columns
    )
