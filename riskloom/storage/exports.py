"""Export results for users and downstream systems.

Each export overwrites its own subfolder and leaves the rest of the output folder untouched. Each function returns
the exported data, read back from storage.
"""

from pyspark.sql import DataFrame

from riskloom.functions.text import null_to_empty

SCORE_COLUMNS = ("company_name", "company_risk_score", "risk_level")

# Standard CSV: escape quotes by doubling them, and preserve whitespace and line breaks in names.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write `<output>/<name>` as Parquet, which distinguishes nulls from empty strings."""
    path = f"{output}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_scores(scores: DataFrame, output: str) -> DataFrame:
    """Write `<output>/company_scores` as CSV files with a header, globally sorted by company name."""
    path = f"{output}/company_scores"
    sorted_df = scores.select(*SCORE_COLUMNS).orderBy("company_name")
    sorted_df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    stored_df = (
        scores.sparkSession.read.schema(sorted_df.schema)
        .options(**_CSV_DIALECT, multiLine=True)
        .csv(path)
    )
    return stored_df.withColumn("company_name", null_to_empty("company_name"))


def export_pages(pages: DataFrame, output: str) -> DataFrame:
    """Write `<output>/event_pages` as JSON Lines, one page envelope per line."""
    path = f"{output}/event_pages"
    pages.write.mode("overwrite").json(path, ignoreNullFields=False)
    return pages.sparkSession.read.schema(pages.schema).json(path)
