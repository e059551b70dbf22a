"""Strict parsing of JSON documents whose values may have any type."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import RAW_FIELDS, RAW_RECORD_SCHEMA
from riskloom.session import temporary_defaults

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
# Randomized so that it cannot collide with input data.
_SENTINEL = f"seal_{uuid4().hex}"
# Matches a raw field whose numeric value exceeds the precision of a variant.
_LONG_NUMBER = rf'("(?:{"|".join(RAW_FIELDS)})"\s*:\s*)(?=[-0-9.]{{39}})(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)(?=\s*[,}}])'
# Spark variant type name prefix -> JSON type. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Allow duplicate JSON keys in queries executed within this context, keeping the last value.

    By default, Spark rejects the whole document.
    """
    return temporary_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_document(text: Column, data_type: str) -> Column:
    """Parse a JSON string as a `variant` or an `array<variant>`, for `is_valid_document` and `get_document_value`.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an array
    with a sentinel, which is parsed as the second element only if the input is exactly one value.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}": ['), text, F.lit(f', ["{_SENTINEL}"]]}}')
    )
    return F.from_json(
        wrapped, f"{_SENTINEL} array<{data_type}>", _STRICT_JSON_OPTIONS
    )[_SENTINEL]


def is_valid_document(document: Column) -> Column:
    """Return whether the input was exactly one JSON value of the expected type."""
    return F.to_json(F.get(document, 1)).eqNullSafe(f'["{_SENTINEL}"]')


def get_document_value(document: Column) -> Column:
    """Return the parsed value, or null if the document is invalid."""
    return F.when(is_valid_document(document), F.get(document, 0))


def is_truthy(value: Column) -> Column:
    """Return false for a variant that is missing, null, false, zero or empty, and true otherwise."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY_VALUES), F.lit(False))


def variant_to_long(value: Column) -> Column:
    """Cast a variant to a long if it was written as a JSON integer of at most 64 bits; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


class ItemReader(NamedTuple):
    """Defines what to extract from each JSON item: `read` maps an object to a struct and any other variant to null."""

    read: Callable[[Column], Column]
    prepare_text: Callable[[Column], Column] = lambda text: text


def _json_type(key: Column, value: Column) -> Column:
    variant_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.coalesce(
        *(
            F.when(variant_type.startswith(prefix), json_type)
            for prefix, json_type in _JSON_TYPES.items()
        ),
        F.lit("number"),
    )


def _field_types(item: Column) -> Column:
    fields = F.try_variant_get(item, "$", "map<string, variant>")
    return F.when(
        fields.isNotNull(),
        F.struct(F.transform_values(fields, _json_type).alias("types")),
    )


AS_RAW_RECORD = ItemReader(
    read=lambda item: F.try_variant_get(item, "$", f"struct<{RAW_RECORD_SCHEMA}>"),
    prepare_text=lambda text: F.regexp_replace(text, _LONG_NUMBER, '$1"$2"'),
)
"""Extracts the raw fields.

Strings are decoded, numbers and booleans become their JSON text, and null or missing fields become null.
"""

AS_FIELD_TYPES = ItemReader(_field_types)
"""Extracts `types`, a map from each top-level key of an object to the JSON type of its value."""
