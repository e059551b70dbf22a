"""Score typed records as is, for callers that do their own cleaning."""

from datetime import date

from pyspark.sql import DataFrame

from riskloom.operators.scoring import company_scores, cast_to_scoring_schema
from riskloom.rules import today_utc
from riskloom.storage.exports import export_scores


def score_and_export(
    records_df: DataFrame, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Score every company, by default as of today in UTC, and return the CSV export `<output_dir>/company_scores`."""
    return export_scores(
        company_scores(cast_to_scoring_schema(records_df), as_of or today_utc()),
        output_dir,
    )
