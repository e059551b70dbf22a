"""Risk scoring expressions.

Scores are computed in decimals and represented as whole cents (hundredths of a point), so results do not depend
on floating-point rounding or summation order. Cents are stored as doubles, which are exact for whole numbers and
cannot overflow on unvalidated input.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import rules
from riskloom.functions.numbers import finite_or_null

CENTS = 100


def days_old(published_on: Column, as_of: date | Column) -> Column:
    """Return calendar days from publication to `as_of`: negative for future dates, `UNDATED_AGE_DAYS` if undated."""
    return F.coalesce(
        F.datediff(F.lit(as_of), published_on), F.lit(rules.UNDATED_AGE_DAYS)
    )


def by_recency(
    age_days: Column,
    fresh: Column | float,
    recent: Column | float,
    stale: Column | float,
) -> Column:
    """Select `fresh`, `recent` or `stale` according to the recency bucket of `age_days`."""
    return (
        F.when(age_days <= rules.FRESH_DAYS, fresh)
        .when(age_days <= rules.RECENT_DAYS, recent)
        .otherwise(stale)
    )


def recency_weight(age_days: Column) -> Column:
    """Return the scoring weight for an event of the given age."""
    return by_recency(
        age_days, rules.FRESH_WEIGHT, rules.RECENT_WEIGHT, rules.STALE_WEIGHT
    )


def event_cents(weight: Column | float) -> Column:
    """Compute the capped event score, in cents, from `severity` and `confidence`. Nulls are treated as zero."""
    confidence = finite_or_null(F.col("confidence"))
    cents_per_severity = F.rint(
        F.lit(weight) * (rules.POINTS_PER_SEVERITY * CENTS)
    ).cast("bigint")
    base_cents = cents_per_severity * F.col("severity")
    decimal_cents = F.round(
        base_cents.cast("decimal(15,0)") * confidence.try_cast("decimal(18,9)")
    )
    # The double fallback applies only when a confidence of a billion or more overflows the decimal cast.
    cents = F.coalesce(
        decimal_cents.cast("double"), F.rint(base_cents * confidence), F.lit(0.0)
    )
    return F.least(cents, F.lit(float(rules.MAX_SCORE * CENTS)))


def mean_score(total_cents: Column, event_count: Column) -> Column:
    """Return the mean score in points, rounded to the cent (half away from zero), or null if there are no events."""
    return F.round(F.try_divide(total_cents, event_count)) / CENTS


def mean_array_score(cents: Column) -> Column:
    """Return the mean, in points, of an array of event scores in cents."""
    return mean_score(
        F.aggregate(cents, F.lit(0.0), lambda acc, x: acc + x), F.size(cents)
    )


def top_event_cents(cents: Column) -> Column:
    """Return the `TOP_EVENTS` highest non-null scores in descending order. These determine the company score."""
    return F.slice(F.sort_array(F.array_compact(cents), asc=False), 1, rules.TOP_EVENTS)


def level_order(score: Column) -> Column:
    """Map a score to its risk level ordinal: 1 (low), 2 (medium) or 3 (high). A null score returns null."""
    return (
        1
        + (score >= rules.MEDIUM_RISK_THRESHOLD).cast("int")
        + (score >= rules.HIGH_RISK_THRESHOLD).cast("int")
    )


def risk_level(score: Column) -> Column:
    """Map a score to `LOW`, `MEDIUM` or `HIGH`. A null score returns null."""
    return F.elt(level_order(score), *map(F.lit, rules.RISK_LEVELS))


def normalize_level(level: Column | str) -> Column:
    """Uppercase a stored risk level, or return null if it is not a valid level."""
    return F.when(F.upper(level).isin(*rules.RISK_LEVELS), F.upper(level))
