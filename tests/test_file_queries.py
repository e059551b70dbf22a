"""Tests for queries over archived files. Expected results come from Python's CSV reader and the reference SQL."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.validation import REJECTION_REASONS
from riskloom.plans import audits, runs, scans, scores
from riskloom.schemas import RAW_FIELDS
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples


@pytest.fixture(scope="module")
def arrivals(awkward_dir):
    """Return each channel's records in arrival order as (channel, origin, page, position, raw fields...)."""
    _, files = run_duckdb_query(awkward_dir, "SELECT file_id, content FROM csv_files")
    csv_records = [
        (
            "csv",
            file_id,
            None,
            position,
            *(record.get(name) or None for name in RAW_FIELDS),
        )
        for file_id, content in sorted(files)
        for position, record in enumerate(
            csv.DictReader(io.StringIO(content, newline="")), start=1
        )
    ]
    _, json_records = run_duckdb_query(
        awkward_dir,
        "SELECT 'json', file_id, 0, * EXCLUDE (file_id) FROM scan_json_files",
    )
    _, api_records = run_duckdb_query(
        awkward_dir, "SELECT 'api', * FROM scan_api_feeds"
    )
    return {
        "csv": csv_records,
        "json": sorted(json_records),
        "api": sorted(api_records),
    }


def query_expected_rows(records, data_dir, query):
    """Return a SQL query's rows with `raw_events` replaced by the given records, using their origin as `event_id`."""
    rows = [
        {
            **dict(zip(RAW_FIELDS, fields)),
            "arrival_no": arrival_no,
            "channel": channel,
            "event_id": str(origin),
        }
        | {"received_at": datetime(2026, 7, 1)}
        for arrival_no, (channel, origin, _, _, *fields) in enumerate(records)
    ]
    table = pa.Table.from_pylist(rows, pq.read_schema(f"{data_dir}/raw_events.parquet"))
    return run_duckdb_query(data_dir, query, raw_events=table)[1]


def parse_csv_strict(content):
    """Parse CSV text field by field and return (header, records). Records is None if the quoting is malformed."""
    rows, fields, position = [], [], 0
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*?))(,|\r?\n|\Z)')
    while position < len(content) or fields:
        if not (match := field_pattern.match(content, position)):
            return rows[0] if rows else [], None
        quoted, unquoted, terminator = match.groups()
        fields = [*fields, unquoted if quoted is None else quoted.replace('""', '"')]
        position = match.end()
        if terminator != ",":
            rows, fields = [
                *rows,
                fields if len(fields) > 1 or unquoted != "" else [],
            ], []
    return rows[0] if rows else [], [row for row in rows[1:] if row]


def test_header_drift(spark, medium_dir):
    expected = []
    for source_table in ("csv_files", "partner_csv_files"):
        for file_id, content in run_duckdb_query(
            medium_dir, f"SELECT file_id, content FROM {source_table}"
        )[1]:
            header, records = parse_csv_strict(content)
            distinct_columns, missing_columns = list(dict.fromkeys(header)), [
                name for name in RAW_FIELDS if name not in header
            ]
            findings = (
                missing_columns,
                [name for name in distinct_columns if name not in RAW_FIELDS],
                [name for name in distinct_columns if header.count(name) > 1],
                [name for name in distinct_columns if name in RAW_FIELDS]
                != [name for name in RAW_FIELDS if name in header],
                any(name in missing_columns for name in REJECTION_REASONS),
                records is None,
            )
            if any(findings):
                expected.append(
                    (
                        source_table,
                        file_id,
                        *findings,
                        None if records is None else len(records),
                    )
                )
    assert_same_rows(scans.csv_header_drift(spark, medium_dir), expected)


def test_delivery_audit(spark, medium_dir):
    expected_audit, records = {}, []
    for file_id, content in sorted(
        run_duckdb_query(medium_dir, "SELECT file_id, content FROM partner_csv_files")[
            1
        ]
    ):
        header, csv_rows = parse_csv_strict(content)
        is_valid_file = (
            csv_rows is not None
            and len(set(header)) == len(header)
            and REJECTION_REASONS.keys() <= set(header)
        )
        expected_audit[file_id] = (
            ("loaded", 0, 0, 0, 0)
            if is_valid_file
            else ("damaged", None, None, None, None)
        )
        for csv_row in csv_rows if is_valid_file else []:
            row_dict = dict(zip(header, csv_row))
            records.append(
                (
                    "csv",
                    file_id,
                    None,
                    None,
                    *(row_dict.get(name) or None for name in RAW_FIELDS),
                )
            )
    validation_query = "SELECT event_id::BIGINT, count(*), count(reason) FROM checked_records GROUP BY ALL"
    for file_id, received_count, rejected_count in query_expected_rows(
        records, medium_dir, validation_query
    ):
        expected_audit[file_id] = (
            "mostly_invalid" if 2 * rejected_count > received_count else "loaded",
            received_count,
            rejected_count,
            0,
            0,
        )
    loaded_records = [
        record for record in records if expected_audit[record[1]][0] == "loaded"
    ]
    dedup_query = "SELECT event_id::BIGINT, count(*), countif(arrival_no = kept_arrival_no) FROM keyed_records GROUP BY 1"
    for file_id, valid_count, unique_count in query_expected_rows(
        loaded_records, medium_dir, dedup_query
    ):
        expected_audit[file_id] = (
            *expected_audit[file_id][:3],
            valid_count - unique_count,
            unique_count,
        )
    assert_same_rows(
        runs.quarantine_bad_deliveries(spark, medium_dir),
        [(key, *row) for key, row in expected_audit.items()],
    )


def test_typo_merged_scores_match_scores_with_canonical_names(spark, small_dir):
    canonical_names = dict(
        collect_sorted_tuples(
            audits.company_name_clusters(spark, small_dir),
            "company_name",
            "leading_name",
        )
    )
    name_by_arrival_no = dict(
        run_duckdb_query(
            small_dir, "SELECT arrival_no, company_name FROM validate_events"
        )[1]
    )
    raw_table = pq.read_table(f"{small_dir}/raw_events.parquet")
    canonical_rows = [
        row
        | {
            "company_name": canonical_names.get(
                name_by_arrival_no.get(row["arrival_no"])
            )
        }
        for row in raw_table.to_pylist()
    ]
    query = "SELECT * EXCLUDE (country) FROM event_company_scores"
    _, expected = run_duckdb_query(
        small_dir,
        query,
        raw_events=pa.Table.from_pylist(canonical_rows, raw_table.schema),
    )
    variant_counts = Counter(
        canonical_names[name] for name in set(name_by_arrival_no.values())
    )
    assert max(variant_counts.values()) > 1
    assert_same_rows(
        scores.typo_merged_scores(spark, small_dir),
        [(*row, variant_counts[row[0]]) for row in expected],
    )
