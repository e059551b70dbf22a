"""UTC timestamp parsing and comparison. Values are `timestamp_ntz`, so the session time zone has no effect."""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import SPACE
from riskloom.rules import ISO_TIMESTAMP_FORMAT

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_ABBREVIATIONS = [month[:3] for month in _MONTHS]

# Regex fragment for each date format placeholder.
_PLACEHOLDERS = {
    "year": "(?<year>(?!0000)[0-9]{4})",
    "month": "(?<month>[0-9]{1,2})",
    "padded_month": "(?<month>[0-9]{2})",
    "month_name": f"(?:{'|'.join(_MONTHS)})",
    "month_abbreviation": f"(?:{'|'.join(_MONTH_ABBREVIATIONS)})",
    "day": "(?<day>[0-9]{1,2})",
    "padded_day": "(?<day>[0-9]{2})",
    "hour": "(?<hour>[0-9]{1,2})",
    "minute": "(?<minute>[0-9]{1,2})",
    "second": "(?<second>[0-9]{1,2})",
}

# Fast path: most timestamps are already in ISO format, with a month and day that are valid in every year.
_ISO_FAST_PATH_PATTERN = (
    r"^[1-9][0-9]{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)


def _build_format_regex(date_format: str, margin: str = "") -> str:
    """Build an anchored, case-insensitive regex for a date format. A space matches any run of whitespace."""
    parts = [
        re.escape(literal).replace(r"\ ", f"{SPACE}++")
        + (_PLACEHOLDERS[name] if name else "")
        for literal, name, _, _ in Formatter().parse(date_format)
    ]
    return rf"(?i)^{margin}{''.join(parts)}{margin}\z"


def _to_castable_timestamp(text: Column, date_format: str) -> Column:
    """Rewrite a string as `year-month-day hour:minute:second`, or return null if it does not match the format."""
    pattern = _build_format_regex(date_format, margin=f"{SPACE}*+")
    time_template = ":".join(
        f"${{{unit}}}" if f"<{unit}>" in pattern else "0"
        for unit in ("hour", "minute", "second")
    )
    replacement: Column | str = "${year}-${month}-${day} " + time_template
    if "<month>" not in pattern:
        abbreviation = F.regexp_extract(
            F.lower(text), "|".join(_MONTH_ABBREVIATIONS), 0
        )
        month = F.find_in_set(abbreviation, F.lit(",".join(_MONTH_ABBREVIATIONS))).cast(
            "string"
        )
        replacement = F.concat(
            F.lit("${year}-"), month, F.lit("-${day} " + time_template)
        )
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def normalize_timestamp(text: Column, date_formats: Sequence[str]) -> Column:
    """The time rewritten like `2026-07-20T10:30:00Z`; null if no format fits or the date does not exist.

    Spark's own patterns take surplus digits and year zero, and pay for an exception on every format that fails.
    """
    timestamp = F.coalesce(
        *(_to_castable_timestamp(text, date_format) for date_format in date_formats)
    ).try_cast("timestamp_ntz")
    normalized = F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
    return (
        F.when(text.rlike(_ISO_FAST_PATH_PATTERN), text).otherwise(normalized)
        if ISO_TIMESTAMP_FORMAT in date_formats
        else normalized
    )


def parse_iso_time(text: Column | str) -> Column:
    """The time of a text like `2026-07-20T10:30:00Z` with nothing around it, else null."""
    is_iso = F.rlike(text, F.lit(_build_format_regex(ISO_TIMESTAMP_FORMAT)))
    return F.when(is_iso, F.rtrim(F.upper(text), F.lit("Z"))).try_cast("timestamp_ntz")


def month_of(iso_timestamp: Column | str) -> Column:
    """Extract the month, e.g. `2026-07`, from the output of `normalize_timestamp`."""
    return F.substring_index(iso_timestamp, "-", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch, as a decimal."""
    return seconds_between(F.expr("timestamp_ntz '1970-01-01 00:00:00'"), timestamp)
