"""Cleaning and validation of raw records, for both batch and streaming DataFrames."""

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import normalize_timestamp
from riskloom.functions.numbers import clean_confidence, clean_severity
from riskloom.functions.text import (
    clean_company_name,
    trim_and_lower,
    trim_to_null,
    title_case,
)
from riskloom.operators.columns import evaluate_once
from riskloom.rules import DEFAULT_RULES, Aliases, CleaningRules
from riskloom.schemas import RAW_FIELDS

# Required fields in validation order, each with the rejection reason used when it is null after cleaning.
REJECTION_REASONS = {
    "company_name": "missing company name",
    "category": "invalid category",
    "severity": "invalid severity",
    "confidence": "invalid confidence",
    "published_at": "invalid published date",
}
CLEANED_FIELDS = (*REJECTION_REASONS, "country")


def _resolve_alias(
    records: DataFrame, field: str, aliases: Aliases, otherwise: Column
) -> DataFrame:
    if isinstance(aliases, DataFrame):
        joined = records.join(
            aliases.toDF("_spelling", "_canonical"),
            trim_and_lower(field) == F.col("_spelling"),
            "left",
        )
        return joined.withColumn(field, F.coalesce("_canonical", otherwise)).drop(
            "_spelling", "_canonical"
        )
    lookup = F.from_json(F.lit(json.dumps(dict(aliases))), "map<string, string>")
    return records.withColumn(
        field, F.coalesce(F.try_element_at(lookup, trim_and_lower(field)), otherwise)
    )


def clean_categories(
    records: DataFrame, aliases: Aliases = DEFAULT_RULES.category_aliases
) -> DataFrame:
    """Normalize `category` to its canonical value, or null if no alias matches."""
    return _resolve_alias(records, "category", aliases, otherwise=F.lit(None))


def clean_countries(
    records: DataFrame, aliases: Aliases = DEFAULT_RULES.country_aliases
) -> DataFrame:
    """Normalize `country` to its canonical name. Unmapped values are title-cased and blank values become null."""
    return _resolve_alias(
        records,
        "country",
        aliases,
        otherwise=title_case(F.lower(trim_to_null("country"))),
    )


def filter_by_category(
    raw: DataFrame, category: str, aliases: Aliases = DEFAULT_RULES.category_aliases
) -> DataFrame:
    """Return the unmodified raw records whose normalized category matches `category`, ignoring case."""
    cleaned = clean_categories(raw.withColumn("_written", F.col("category")), aliases)
    matches = cleaned.filter(F.lower("category") == F.lower(F.lit(category)))
    return matches.withColumn("category", F.col("_written")).drop("_written")


@cache
def _parsed_fields(date_formats: tuple[str, ...]) -> dict[str, Column]:
    """Build cleaning expressions for required fields that need no lookup. Cached because jobs validate every batch."""
    return {
        "company_name": clean_company_name("company_name"),
        "severity": clean_severity("severity"),
        "confidence": clean_confidence("confidence"),
        "published_at": normalize_timestamp(F.col("published_at"), date_formats),
    }


def validate_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean and validate every record in one pass without a shuffle.

    Cleaned fields replace the originals, which are preserved in the `raw` struct. `reason` identifies the first failed
    rule and is null for valid records. Missing fields are treated as null, and other columns pass through.
    """
    input_cols = raw.columns
    fields = {
        name: (F.col(name) if name in input_cols else F.lit(None)).cast("string")
        for name in RAW_FIELDS
    }
    records = raw.withColumns(fields).withColumn("raw", F.struct(*CLEANED_FIELDS))
    output_cols = [f"`{name}`" for name in records.columns]
    records = clean_categories(records, rules.category_aliases)
    records = evaluate_once(
        records, category=F.col("category"), **_parsed_fields(tuple(rules.date_formats))
    )
    reason = F.coalesce(
        *(
            F.when(F.isnull(name), message)
            for name, message in REJECTION_REASONS.items()
        )
    )
    return clean_countries(records, rules.country_aliases).select(
        *output_cols, reason.alias("reason")
    )


def valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid records from `validate_records`, cleaned and typed."""
    return validated.filter(F.isnull("reason")).drop("raw", "reason")


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records rejected by `validate_records`, with their original values and `reason`."""
    originals = {name: F.col(f"raw.{name}") for name in CLEANED_FIELDS}
    return validated.filter(F.isnotnull("reason")).withColumns(originals).drop("raw")


def with_route(validated: DataFrame) -> DataFrame:
    """Add the `route` partition column (`valid` or `rejected`) so that a single write produces both partitions.

    The `raw` struct is retained only for rejected records.
    """
    is_rejected = F.isnotnull("reason")
    return validated.withColumns(
        {
            "raw": F.when(is_rejected, F.col("raw")),
            "route": F.when(is_rejected, "rejected").otherwise("valid"),
        }
    )


def select_valid_route(routed: DataFrame) -> DataFrame:
    """Return the valid events from stored `with_route` output, reading only the `valid` partition."""
    return valid_events(routed.filter(F.col("route") == "valid").drop("route"))


def select_rejected_route(routed: DataFrame) -> DataFrame:
    """Return the rejected records from stored `with_route` output, reading only the `rejected` partition."""
    return rejected_records(routed.filter(F.col("route") == "rejected").drop("route"))
