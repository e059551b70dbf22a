"""Numeric parsing. Invalid values return null instead of failing the job, regardless of ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import SPACE
from riskloom.rules import MAX_SEVERITY, MIN_SEVERITY

_PLAIN_NUMBER = (
    rf"^{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
)


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal number. A direct cast would also accept `4d`, `0x1p2`, `inf` and `NaN`."""
    return F.regexp_extract(text, _PLAIN_NUMBER, 1).try_cast("double")


def clean_severity(text: Column | str) -> Column:
    """Parse a severity and truncate it to an integer, or return null if out of range: `5.9` is 5 and `0.9` is null."""
    number = parse_number(text)
    return F.when(
        (number >= MIN_SEVERITY) & (number < MAX_SEVERITY + 1), number.try_cast("int")
    )


def clean_confidence(text: Column | str) -> Column:
    """Parse a confidence, or return null if it is outside [0, 1]. Values are not clamped or rescaled."""
    number = parse_number(text)
    return F.when((number >= 0) & (number <= 1), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide a count and round up, using integer arithmetic to avoid converting to double."""
    return F.call_function("div", dividend + divisor - 1, divisor)
