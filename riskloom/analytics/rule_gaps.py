"""Coverage gaps in the cleaning rules, used to prioritize new aliases and date formats."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import trim_and_lower, trim_to_null
from riskloom.operators.validation import REJECTION_REASONS


def find_unmapped_spellings(
    raw: DataFrame, alias_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the spellings of each `field` that are missing from its alias table, with record and source counts."""
    spellings = [trim_and_lower(field).alias(field) for field in alias_tables]
    spelling_counts = (
        raw.select("arrival_no", trim_to_null("source").alias("source"), *spellings)
        .unpivot(["arrival_no", "source"], list(alias_tables), "field", "spelling")
        .filter(F.col("spelling") != "")
        .groupBy("field", "spelling")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source").alias("sources"),
            F.min("arrival_no").alias("first_arrival_no"),
        )
    )
    known_aliases = (
        table.select(F.lit(field).alias("field"), "spelling")
        for field, table in alias_tables.items()
    )
    return spelling_counts.join(
        reduce(DataFrame.union, known_aliases), ["field", "spelling"], "left_anti"
    )


def find_unparsed_date_patterns(validation_results: DataFrame) -> DataFrame:
    """Group unparseable publication timestamps by `shape`, which masks each digit as `9` and each word as `a`.

    `recoverable` counts records with no other validation error, which would be valid if their timestamp parsed.
    """
    unparsed = validation_results.filter(F.isnull("published_at")).withColumn(
        "text", trim_to_null("raw.published_at")
    )
    pattern = F.regexp_replace(
        F.regexp_replace("text", r"\p{L}+", "a"), "[0-9]", "9"
    ).alias("shape")
    return (
        unparsed.filter(F.isnotnull("text"))
        .groupBy(pattern)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("reason") == REJECTION_REASONS["published_at"]).alias(
                "recoverable"
            ),
            F.min_by("text", "arrival_no").alias("example"),
        )
    )
