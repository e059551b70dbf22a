"""Content-based event deduplication.

Source ids are too often blank, reused or regenerated to identify an event, so two records are duplicates when
their company, category and description match, ignoring case and surrounding whitespace. The first record to arrive
is kept, even if later duplicates differ in other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import trim_and_lower, null_to_empty
from riskloom.operators.ranking import top_per_group
from riskloom.operators.skew import with_group_aggregates
from riskloom.storage.workspace import materialize_as_parquet

KEY_FIELDS = ("company_name", "category", "description")


def event_key_columns() -> dict[str, Column]:
    """Return the three normalized columns that form the deduplication key."""
    return {
        "key_company": null_to_empty(trim_and_lower("company_name")),
        "key_category": null_to_empty(trim_and_lower("category")),
        "key_description": null_to_empty(trim_and_lower("description")),
    }


def with_event_key(events: DataFrame) -> DataFrame:
    """Add `event_key`, the SHA-256 of the composite key, so shuffles and state hold 32 bytes instead of long text."""
    company, category, description = event_key_columns().values()
    encoded_key = F.concat_ws(":", F.hex(company), F.hex(category), description)
    return events.withColumn(
        "event_key", F.coalesce(F.unhex(F.sha2(encoded_key, 256)), F.lit(b""))
    )


def deduplicate_by_event_key(
    keyed_events: DataFrame, order_col: str = "arrival_no"
) -> DataFrame:
    """Keep the earliest record per `event_key`. Each input partition shuffles at most one record per key."""
    return top_per_group(keyed_events, ["event_key"], [order_col], 1).drop("place")


def keep_first_arrivals(events: DataFrame, order_col: str = "arrival_no") -> DataFrame:
    """Keep the earliest record of each event by the unique column `order_col`, preserving all columns."""
    return deduplicate_by_event_key(with_event_key(events), order_col).drop("event_key")


def with_first_arrival(
    keyed_events: DataFrame, order_col: str = "arrival_no"
) -> DataFrame:
    """Replace `event_key` with `kept_<order_col>`, the event's earliest `order_col` value. Reads the input twice."""
    return with_group_aggregates(
        keyed_events,
        ["event_key"],
        [order_col],
        {f"kept_{order_col}": F.min(order_col)},
    ).drop("event_key")


def find_duplicate_records(
    events: DataFrame, order_col: str = "arrival_no"
) -> DataFrame:
    """Return the records that `keep_first_arrivals` drops, with `kept_<order_col>` and the `event_key_columns`."""
    annotated = with_first_arrival(
        materialize_as_parquet(with_event_key(events), "keyed-events"), order_col
    )
    return annotated.filter(F.col(order_col) != F.col(f"kept_{order_col}")).withColumns(
        event_key_columns()
    )
