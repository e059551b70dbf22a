"""Column-level utilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from re-evaluating the expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would repeat every regex
    and parse. A generator blocks this predicate pushdown, and this one emits exactly one row per input row.
    """
    staged = df.withColumns(
        {f"_staged_{name}": column for name, column in columns.items()}
    )
    values = F.struct(*(F.col(f"_staged_{name}").alias(name) for name in columns))
    generated = staged.drop(*columns).select("*", F.inline(F.array(values)))
    return generated.drop(*(f"_staged_{name}" for name in columns))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as the canonical categories."""
    return sorted(value for (value,) in df.select(column).dropna().distinct().collect())
