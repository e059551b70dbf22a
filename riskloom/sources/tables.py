"""Read the Parquet tables in a data folder and apply the preprocessing shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import collect_distinct_values
from riskloom.operators.deduplication import keep_first_arrivals
from riskloom.operators.validation import validate_records, valid_events
from riskloom.rules import Aliases, CleaningRules, load_aliases
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources.folders import restore_files
from riskloom.storage.workspace import new_folder


class DataFolder:
    """A folder containing `<name>.parquet` for the tables in `riskloom.schemas.TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def restored_files(self, extension: str) -> str:
        """Restore the files archived in `csv_files` or `json_files` to a new landing folder and return its path."""
        return restore_files(
            self.table(f"{extension}_files"),
            new_folder(self.spark, extension),
            extension,
        )

    def aliases(self, field: str) -> Aliases:
        """Load the alias mapping for `category` or `country`."""
        return load_aliases(self.table(f"{field}_aliases"))

    @cached_property
    def rules(self) -> CleaningRules:
        """Cleaning rules built from this folder's alias tables."""
        return CleaningRules.from_tables(
            self.table("category_aliases"), self.table("country_aliases")
        )

    def categories(self) -> list[str]:
        """Return the sorted canonical categories from the alias table."""
        return collect_distinct_values(self.table("category_aliases"), "category")

    def checked_events(self) -> DataFrame:
        """Return all `raw_events` records, cleaned and annotated with validation results."""
        return validate_records(self.table("raw_events"), self.rules)

    def valid_events(self) -> DataFrame:
        """Return the valid `raw_events` records, including duplicates."""
        return valid_events(self.checked_events())

    def unique_events(self) -> DataFrame:
        """Deduplicate `raw_events`, keeping the first valid record for each event."""
        return keep_first_arrivals(self.valid_events())
