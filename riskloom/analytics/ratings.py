"""Reports on stored rating runs. Each run is identified by its `rated_on` date, and duplicate rows count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.risk import normalize_level
from riskloom.functions.text import trim_to_null
from riskloom.operators.scoring import (
    filter_dated_records,
    filter_named_records,
    with_publication_time,
)
from riskloom.operators.skew import salted_join
from riskloom.rules import RISK_LEVELS, SEVERE_THRESHOLD
from riskloom.storage.workspace import checkpointed


def compute_mean_scores_by_level(
    companies: DataFrame, score_col: str, *group_cols: str
) -> DataFrame:
    """Return the company count and mean score per level for the risk distribution chart, overall or per group.

    Every level gets a row; empty levels have mean 0. Unknown levels and null or non-finite scores are skipped.
    """
    level_stats = []
    for order, level in enumerate(RISK_LEVELS, start=1):
        level_score = F.when(
            F.upper("risk_level") == level, finite_or_null(F.col(score_col))
        )
        level_stats.append(
            F.struct(
                F.lit(level).alias("risk_level"),
                F.lit(order).alias("level_order"),
                F.count(level_score).alias("companies"),
                F.coalesce(F.avg(level_score), F.lit(0.0)).alias("avg_score"),
            )
        )
    return (
        companies.groupBy(*group_cols)
        .agg(F.array(*level_stats).alias("levels"))
        .select(*group_cols, F.inline("levels"))
    )


def compute_rating_migration(ratings: DataFrame) -> DataFrame:
    """Return the company count and mean rating change for each level transition between consecutive runs.

    A company is `ABSENT` from a run that has no row for it, and `UNRATED` if its row has no valid level.
    """
    # There is at most one run per calendar day, which bounds both this window and the broadcast.
    run_window = Window.orderBy("rated_on")
    runs = (
        ratings.select("rated_on")
        .distinct()
        .withColumns(
            {
                "previous_run": F.lag("rated_on").over(run_window),
                "next_run": F.lead("rated_on").over(run_window),
            }
        )
    )
    rating_struct = F.struct(
        F.coalesce(normalize_level("risk_level"), F.lit("UNRATED")).alias("level"),
        finite_or_null(F.col("rating")).alias("rating"),
    )
    # Each rating is the "to" side of the transition into its own run and the "from" side of the next transition.
    roles = F.create_map(
        F.lit("to"),
        F.nvl2("previous_run", "rated_on", F.lit(None)),
        F.lit("from"),
        "next_run",
    )
    transitions = (
        ratings.join(F.broadcast(runs), "rated_on")
        .select(
            "company_name",
            rating_struct.alias("standing"),
            F.explode(roles).alias("role", "rated_on"),
        )
        .filter(F.isnotnull("rated_on"))
        .groupBy("company_name", "rated_on")
        .agg(
            *(
                F.max(F.when(F.col("role") == role, F.col("standing"))).alias(role)
                for role in ("from", "to")
            )
        )
    )
    levels = [
        F.coalesce(f"{role}.level", F.lit("ABSENT")).alias(f"{role}_level")
        for role in ("from", "to")
    ]
    return transitions.groupBy("rated_on", *levels).agg(
        F.count("*").alias("companies"),
        F.avg(F.col("to.rating") - F.col("from.rating")).alias("mean_change"),
    )


def with_prior_rating(
    records: DataFrame, ratings: DataFrame, salt_col: str
) -> DataFrame:
    """Add `rated_on`, `prior_rating` and `prior_level` from the company's latest rating before the publication date.

    The as-of join is resolved once per company and day by forward-filling a combined timeline of ratings and
    publication dates. The result is then joined back to the records.
    """
    join_keys = ["rated_company", "published_on"]
    keyed = checkpointed(
        with_publication_time(records).withColumn(
            "rated_company", trim_to_null("company_name")
        )
    )
    rating = F.struct(
        "rated_on",
        F.col("rating").alias("prior_rating"),
        F.col("risk_level").alias("prior_level"),
    )
    effective_ratings = ratings.select(
        "company_name", F.date_add("rated_on", 1), rating
    ).toDF(*join_keys, "prior")
    company_window = Window.partitionBy("rated_company").orderBy("published_on")
    timeline = (
        effective_ratings.unionByName(
            keyed.select(*join_keys).dropna(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max("prior").alias("prior"))
        .withColumn("prior", F.last("prior", ignorenulls=True).over(company_window))
        .filter(F.isnotnull("prior"))
    )
    return salted_join(keyed, timeline, join_keys, [salt_col], "left").select(
        *records.columns, "prior.*"
    )


def compute_hit_rates(
    ratings: DataFrame, records: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """For each run and level, count the companies with a severe event within `horizon_days` after the run.

    Ratings are predictive if `hit_rate` increases with the level. Ratings without a valid level are skipped.
    """
    rated = ratings.select(
        "company_name", "rated_on", normalize_level("risk_level").alias("risk_level")
    ).dropna()
    severe = filter_dated_records(filter_named_records(records)).filter(
        F.col("severity") >= SEVERE_THRESHOLD
    )
    # The timeline has at most one rating row and one severe-event row per company and date.
    timeline = rated.unionByName(
        severe.select("company_name", "published_on"), allowMissingColumns=True
    ).distinct()
    window = Window.partitionBy("company_name").orderBy(
        F.unix_date(F.coalesce("rated_on", "published_on"))
    )
    return (
        timeline.withColumn(
            "was_hit",
            F.count("published_on").over(window.rangeBetween(1, horizon_days)) > 0,
        )
        .filter(F.isnotnull("rated_on"))
        .groupBy("rated_on", "risk_level")
        .agg(
            F.count("*").alias("companies"),
            F.count_if("was_hit").alias("companies_hit"),
        )
        .withColumn("hit_rate", F.col("companies_hit") / F.col("companies"))
    )
