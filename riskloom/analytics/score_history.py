"""Historical and projected company scores by as-of date.

Events from the same day always share a recency weight, so only each day's top five can affect a score. Records are
pruned to those before grouping by company, and every as-of date is computed from the pruned set.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import rules
from riskloom.functions.risk import (
    mean_array_score,
    by_recency,
    event_cents,
    top_event_cents,
    level_order,
    risk_level,
)
from riskloom.operators.columns import evaluate_once
from riskloom.operators.ranking import with_running_top_n, top_per_group
from riskloom.operators.scoring import (
    filter_dated_records,
    filter_named_records,
    full_and_filtered_scores,
    with_publication_time,
    with_risk_level,
)
from riskloom.session import get_shuffle_partitions

_WEIGHTS = {
    "fresh": rules.FRESH_WEIGHT,
    "recent": rules.RECENT_WEIGHT,
    "stale": rules.STALE_WEIGHT,
}
# Ages in days at which an event becomes recent and stale, respectively.
_DECAY_BOUNDARY_DAYS = (rules.FRESH_DAYS + 1, rules.RECENT_DAYS + 1)


def _with_effective_day(records: DataFrame, first_as_of: date) -> DataFrame:
    """Add the `day` that age is measured from. Undated records and those stale by `first_as_of` share one value."""
    return records.withColumn(
        "day",
        F.greatest(
            "published_on", F.lit(first_as_of - timedelta(_DECAY_BOUNDARY_DAYS[-1]))
        ),
    )


def _get_daily_top_events(records: DataFrame) -> DataFrame:
    """Return the top events per company and `day`, with their `fresh`, `recent` and `stale` scores in cents."""
    cents = (event_cents(weight).alias(band) for band, weight in _WEIGHTS.items())
    scored = records.select("company_name", "day", *cents)
    return top_per_group(
        scored,
        ["company_name", "day"],
        [F.desc(band) for band in _WEIGHTS],
        rules.TOP_EVENTS,
    )


def _repartition_by_company(df: DataFrame) -> DataFrame:
    """Repartition by company across all shuffle partitions, since AQE cannot anticipate the later row explosion."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "company_name")


def _explode_constant_score_intervals(
    companies: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Emit one row per company and interval (`since` to `until`) in which no `entries` appear or change weight."""
    boundaries = F.flatten(
        F.transform(
            "entries.day",
            lambda day: F.array(day, *(day + age for age in _DECAY_BOUNDARY_DAYS)),
        )
    )
    boundaries = F.transform(
        F.filter(boundaries, lambda day: day <= last_day),
        lambda day: F.greatest(day, F.lit(first_day)),
    )
    with_boundaries = evaluate_once(
        companies, turns=F.sort_array(F.array_distinct(boundaries))
    )
    interval_end = F.coalesce(F.get("turns", F.col("turn") + 1) - 1, F.lit(last_day))
    return with_boundaries.select(
        "*", F.posexplode("turns").alias("turn", "since")
    ).withColumn("until", interval_end)


def compute_daily_scores(
    records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each company's score, level and event count per `as_of_date`, using records published by that date."""
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, lies after the last, {last_day}")

    def get_interval_cents(entry: Column) -> Column:
        return by_recency(
            F.datediff("since", entry["day"]),
            entry["fresh"],
            entry["recent"],
            entry["stale"],
        )

    published = _with_effective_day(
        filter_dated_records(filter_named_records(records)).filter(
            F.col("published_on") <= last_day
        ),
        first_day,
    )
    # Each company collects one count and at most five events per day, over the as-of range and the preceding month.
    counts = published.groupBy("company_name", "day").count()
    entries = (
        _get_daily_top_events(published)
        .withColumn("count", F.lit(0))
        .unionByName(counts, allowMissingColumns=True)
    )
    entries_agg = F.collect_list(F.struct("day", "count", *_WEIGHTS)).alias("entries")
    intervals = (
        _explode_constant_score_intervals(
            _repartition_by_company(entries).groupBy("company_name").agg(entries_agg),
            first_day,
            last_day,
        )
        .withColumn(
            "known", F.filter("entries", lambda entry: entry["day"] <= F.col("since"))
        )
        .withColumn(
            "company_risk_score",
            mean_array_score(top_event_cents(F.transform("known", get_interval_cents))),
        )
        .withColumn(
            "event_count",
            F.aggregate(
                "known.count", F.lit(0).cast("bigint"), lambda total, n: total + n
            ),
        )
    )
    as_of_date = F.explode(F.sequence("since", "until")).alias("as_of_date")
    return with_risk_level(intervals).select(
        as_of_date, "company_name", "company_risk_score", "risk_level", "event_count"
    )


def _build_decay_timeline(top_events: DataFrame, as_of: date) -> DataFrame:
    """Build a timeline of transitions to recent and stale, in days from `as_of`, with `probe` rows to score at."""

    def build_entry(condition: Column | bool, offset: Column, *bands: str) -> Column:
        cents = (
            (F.col(band) if band in bands else F.lit(None).cast("double")).alias(band)
            for band in _WEIGHTS
        )
        return F.when(
            F.lit(condition),
            F.struct(offset.alias("offset"), F.lit(not bands).alias("probe"), *cents),
        )

    recent_offset, stale_offset = (
        F.datediff("day", F.lit(as_of)) + age for age in _DECAY_BOUNDARY_DAYS
    )
    is_top_ranked = F.col("place") == 1
    entries = F.array(
        build_entry(stale_offset > 0, recent_offset, "fresh", "recent"),
        build_entry(True, stale_offset, "stale"),
        build_entry(is_top_ranked, F.lit(0)),
        *(
            build_entry(is_top_ranked & (offset > 0), offset)
            for offset in (recent_offset, stale_offset)
        ),
    )
    return top_events.select("company_name", F.inline(entries)).filter(
        F.isnotnull("offset")
    )


def project_score_decay(records: DataFrame, as_of: date) -> DataFrame:
    """Project each company's floor score and the first date on which time decay alone lowers its risk level.

    A score can change only on a day when an event's weight drops. A single sweep over those days finds the top
    fresh, recent and stale events, regardless of how far the timeline extends into the future.
    """
    top_events = _get_daily_top_events(
        _with_effective_day(with_publication_time(filter_named_records(records)), as_of)
    )
    timeline = _build_decay_timeline(_repartition_by_company(top_events), as_of)
    window = Window.partitionBy("company_name")
    desc_window = window.orderBy(F.desc("offset"), F.desc("probe"))
    asc_window = window.orderBy("offset", "probe")
    recent_window = window.orderBy("offset").rangeBetween(
        rules.FRESH_DAYS + 1 - rules.RECENT_DAYS, 0
    )
    timeline = with_running_top_n(
        timeline, desc_window, F.col("fresh"), rules.TOP_EVENTS, "still_fresh"
    )
    timeline = with_running_top_n(
        timeline, asc_window, F.col("stale"), rules.TOP_EVENTS, "now_stale"
    )
    probes = timeline.withColumn(
        "now_recent", F.collect_list("recent").over(recent_window)
    ).filter("probe")
    scores = evaluate_once(
        probes,
        score=mean_array_score(
            top_event_cents(F.concat("still_fresh", "now_recent", "now_stale"))
        ),
    )

    is_lower = level_order(F.col("score")) < level_order(F.col("company_risk_score"))
    first_drop = F.min(F.when(is_lower, F.struct("offset", "score")))
    forecast = (
        scores.withColumn("company_risk_score", F.first("score").over(asc_window))
        .groupBy("company_name", "company_risk_score")
        .agg(first_drop.alias("drop"), F.max_by("score", "offset").alias("floor_score"))
    )
    return with_risk_level(forecast).select(
        "company_name",
        "company_risk_score",
        "risk_level",
        F.date_add(F.lit(as_of), F.col("drop.offset")).alias("drop_date"),
        risk_level(F.col("drop.score")).alias("level_after"),
        "floor_score",
    )


def compute_restated_scores(records: DataFrame, as_of: date) -> DataFrame:
    """Compute each company's score as known at the end of `as_of`, and restated to include late-arriving records."""
    published = filter_dated_records(filter_named_records(records)).filter(
        F.col("published_on") <= as_of
    )
    scores = full_and_filtered_scores(
        published, as_of, F.col("received_at").cast("date") <= as_of
    )
    return scores.select(
        "company_name",
        F.col("kept_score").alias("known_score"),
        risk_level(F.col("kept_score")).alias("known_level"),
        F.col("full_score").alias("restated_score"),
        risk_level(F.col("full_score")).alias("restated_level"),
        F.col("dropped_events").alias("late_records"),
    )
