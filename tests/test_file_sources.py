"""Tests for the CSV and JSON file readers. All malformed files are synthetic."""

import csv
import io
import json
import random

import pytest

from riskloom.schemas import ARCHIVED_FILE_SCHEMA, RAW_FIELDS
from riskloom.sources.arrivals import (
    channel_counts,
    combine_channels,
    with_arrival_rank,
)
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.folders import restore_files
from riskloom.sources.json_files import read_json_files, read_json_lines
from riskloom.sources.pieces import LARGE_FILE_BYTES
from tests.support import assert_same_rows, column, create_df, collect_sorted_tuples

parametrize_read_modes = pytest.mark.parametrize(
    "large_bytes", [LARGE_FILE_BYTES, 0], ids=["whole", "split"]
)


def write_files(directory, extension, *contents):
    for file_id, content in enumerate(contents, start=1):
        (directory / f"{file_id}.{extension}").write_bytes(content.encode())
    return str(directory)


def read_csv_files(spark, path, large_bytes=LARGE_FILE_BYTES):
    return CsvFiles.at(spark, path, large_bytes).records()


@pytest.mark.parametrize(
    "large_bytes", [LARGE_FILE_BYTES, 1500], ids=["whole", "mixed"]
)
def test_csv_writer_output_round_trips(spark, configure, tmp_path, large_bytes):
    configure("spark.sql.files.maxPartitionBytes", "700")
    rng, contents, expected = random.Random(1), [], []
    for file_id in range(1, 13):
        header = rng.sample(
            [*RAW_FIELDS, *(f"extra {n}" for n in range(3))], rng.randint(2, 12)
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 1]),
        )
        writer.writerow(header)
        for position in range(1, rng.randint(1, 90)):
            fragments = ["a", "é🚨", " ", ",", '"', "\\", "\n", "\r\n", "\n\n", "#"]
            cells = [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(rng.randint(1, 13))
            ]
            writer.writerows([cells, *[[]] * rng.choice([0, 0, 2])])
            record = dict(zip(header, cells))
            expected.append(
                (file_id, position, *(record.get(name) or None for name in RAW_FIELDS))
            )
        contents.append(buffer.getvalue())
    records_df = read_csv_files(
        spark, write_files(tmp_path, "csv", *contents), large_bytes
    )
    assert_same_rows(records_df.drop("folder", "file_name"), expected)
    archive_df = create_df(
        spark,
        [(file_id, "same.csv", text) for file_id, text in enumerate(contents, 1)],
        ARCHIVED_FILE_SCHEMA,
    )
    assert_same_rows(
        CsvFiles.in_archive(archive_df, large_bytes)
        .records()
        .drop("folder", "file_name"),
        expected,
    )


@parametrize_read_modes
def test_csv_handles_header_and_end_of_file_edge_cases(spark, tmp_path, large_bytes):
    contents = [
        "",
        "source\r\n",
        "\N{BYTE ORDER MARK}source\nlast line open",
        "Source, source\na,b\n",
        "source\n \n",
    ]
    records_df = read_csv_files(
        spark, write_files(tmp_path, "csv", *contents), large_bytes
    )
    assert collect_sorted_tuples(records_df, "file_id", "record_pos", "source") == [
        (3, 1, "last line open"),
        (4, 1, None),
        (5, 1, " "),
    ]


@parametrize_read_modes
def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path, large_bytes):
    input_dir = write_files(
        tmp_path,
        "csv",
        'source\n"never closed\nx\n',
        'source,source\n"a"b,"\n',
        "source\nsound\n",
    )
    assert (3, "sound") in collect_sorted_tuples(
        read_csv_files(spark, input_dir, large_bytes), "file_id", "source"
    )


@parametrize_read_modes
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, large_bytes):
    input_dir = write_files(
        tmp_path, "csv", 'source,country\na 5" disk,"x\n"",y"\nnext,z\n'
    )
    records_df = read_csv_files(spark, input_dir, large_bytes)
    assert collect_sorted_tuples(records_df, "record_pos", "source", "country") == [
        (1, 'a 5" disk', 'x\n",y'),
        (2, "next", "z"),
    ]


@parametrize_read_modes
def test_unclosed_quote_does_not_drop_records(spark, configure, tmp_path, large_bytes):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"line {i}" for i in range(400)]
    contents = [
        "\n".join(["source", '"open', *lines, *trailing_lines])
        for trailing_lines in ([], ['"quoted, later"'])
    ]
    csv_files = CsvFiles.at(spark, write_files(tmp_path, "csv", *contents), large_bytes)
    expected = [
        (file_id, *entry)
        for file_id in (1, 2)
        for entry in enumerate(['"open', *lines], start=1)
    ]
    assert collect_sorted_tuples(
        csv_files.records(), "file_id", "record_pos", "source"
    ) == [*expected, (2, 402, "quoted, later")]
    assert collect_sorted_tuples(
        csv_files.drift(), "file_id", "broken_quoting", "records"
    ) == [(1, True, None), (2, True, None)]
    assert large_bytes or max(map(len, column(csv_files.split, "text"))) < 800


def test_whole_and_split_reads_of_malformed_csv_match(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "24")
    rng = random.Random(2)
    fragments = ["é", "ab", ",", '"', '"', ',"', '",', "\n", "\n", "\r\n", '"\n']
    headers = [
        "source,country\n",
        '\N{BYTE ORDER MARK}"source",country\n',
        '"sou\nrce",country',
    ]
    headers.append("\n" * 40 + "country\n")
    contents = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    input_dir = write_files(
        tmp_path, "csv", *contents, 'source\n"' + "long\n" * 40 + '"\nafter', "\n"
    )
    whole_scan, split_scan = (
        CsvFiles.at(spark, input_dir, large_bytes)
        for large_bytes in (LARGE_FILE_BYTES, 0)
    )
    assert collect_sorted_tuples(split_scan.records()) == collect_sorted_tuples(
        whole_scan.records()
    )
    assert collect_sorted_tuples(split_scan.drift()) == collect_sorted_tuples(
        whole_scan.drift()
    )


def test_reports_header_drift_and_malformed_quoting(spark, tmp_path):
    header = ",".join(RAW_FIELDS)
    fields = list(RAW_FIELDS)
    bom = "\N{BYTE ORDER MARK}"
    drift_by_content = {
        f'{header}\r\n"a ""b""\n",c\r\n': None,
        "": (fields, [], [], False, True, False, 0),
        f"\n{header}\nx": (fields, [], [], False, True, False, 2),
        f'x"{header}\nx': (fields, [], [], False, True, True, None),
        f'{header}\n"a"b': ([], [], [], False, False, True, None),
        f"{bom}{header}\nx\n\ny\n": (
            ["event_id"],
            [f"{bom}event_id"],
            [],
            False,
            False,
            False,
            2,
        ),
        f'"source",,{header},"",Notes': (
            [],
            ["", "Notes"],
            ["source", ""],
            True,
            False,
            False,
            0,
        ),
        header.replace("severity", " Severity"): (
            ["severity"],
            [" Severity"],
            [],
            False,
            True,
            False,
            0,
        ),
    }
    expected = [
        (file_id, *drift)
        for file_id, drift in enumerate(drift_by_content.values(), start=1)
        if drift
    ]
    drift_df = CsvFiles.at(
        spark, write_files(tmp_path, "csv", *drift_by_content)
    ).drift()
    assert_same_rows(drift_df.drop("folder", "file_name"), expected)


def test_large_json_array_is_parsed_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    rng = random.Random(3)
    fragments = ["é", "}", "{", "]", "[", '"', "\\", ",", "\n", "},{"]

    def generate_element():
        text = "".join(rng.choices(fragments, k=rng.choice([0, 5, 5, 400])))
        return rng.choice(
            [
                {"source": text},
                {"a": {"b": [{}, text]}, "source": text},
                text,
                [{"source": 1}],
                None,
            ]
        )

    arrays = [
        [generate_element() for _ in range(size)] for size in (0, 1, 40, *range(30))
    ]
    arrays.append(
        [{"source": "}" * 1000}, {"source": "after an item that spans several pieces"}]
    )
    contents = [
        json.dumps(array, indent=i % 2 or None, ensure_ascii=False)
        for i, array in enumerate(arrays)
    ]
    scan = read_json_files(
        spark,
        write_files(tmp_path, "json", *contents, contents[2].replace("null", "nul", 1)),
        0,
    )
    elements = [
        (file_id, *entry)
        for file_id, array in enumerate(arrays, 1)
        for entry in enumerate(array, 1)
    ]
    expected = [
        (file_id, position, element["source"])
        for file_id, position, element in elements
        if isinstance(element, dict)
    ]
    assert (
        collect_sorted_tuples(scan.records, "file_id", "record_pos", "source")
        == expected
    )
    assert collect_sorted_tuples(scan.unreadable, "file_id", "problem") == [
        (len(arrays) + 1, "malformed")
    ]


def test_json_values_are_cast_to_strings_and_positions_count_non_objects(
    spark, tmp_path
):
    mixed_array = '[{"severity": 4}, 1, [{}], "{}", {"severity": "4"}, {"severity": 0.0000001}, {"severity": true}, {}]'
    duplicate_key = '[{"severity": 1, "severity": 2}]'
    long_number = f'[{{"severity" : -{"1234567" * 6}}}]'
    records_df = read_json_files(
        spark, write_files(tmp_path, "json", mixed_array, duplicate_key, long_number)
    ).records
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
    expected = [
        (1, 1, "4"),
        (1, 5, "4"),
        (1, 6, "0.0000001"),
        (1, 7, "true"),
        (1, 8, None),
        (2, 1, "2"),
    ]
    assert collect_sorted_tuples(records_df, "file_id", "record_pos", "severity") == [
        *expected,
        (3, 1, f"-{'1234567' * 6}"),
    ]


@parametrize_read_modes
def test_unreadable_json_files_are_reported_and_yield_no_rows(
    spark, tmp_path, large_bytes
):
    malformed = [
        "[{}",
        "[{}]]",
        "[{}]}",
        "[{}] x",
        "[{}],[{}]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        " ",
        "",
    ]
    malformed += ['[{"event_id":"a"}]], "x": [1']
    scan = read_json_files(
        spark,
        write_files(tmp_path, "json", "[]", "{}", "null", *malformed),
        large_bytes,
    )
    expected = [
        (2, "not_array"),
        (3, "not_array"),
        *((4 + n, "malformed") for n in range(len(malformed))),
    ]
    assert collect_sorted_tuples(scan.unreadable, "file_id", "problem") == expected
    assert scan.records.isEmpty()


def test_json_lines_preserve_line_numbers_across_splits(
    spark, configure, many_partitions, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    long_file = "\r\n".join(
        json.dumps({"severity": line_no}) for line_no in range(1, 301)
    )
    records_df = read_json_lines(
        spark,
        write_files(tmp_path, "jsonl", long_file, '{"sev\n\n[]\n{"severity": "4"}\n'),
    )
    expected = [
        *((1, line_no, str(line_no)) for line_no in range(1, 301)),
        (2, 1, None),
        (2, 3, None),
        (2, 4, "4"),
    ]
    assert (
        collect_sorted_tuples(records_df, "file_id", "record_pos", "severity")
        == expected
    )


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path):
    contents = {-1: "", 10: "é🚨\r\n", 2: "no line end"}
    archive_df = create_df(
        spark,
        [(file_id, "same", text) for file_id, text in contents.items()],
        ARCHIVED_FILE_SCHEMA,
    )
    restore_files(archive_df, str(tmp_path / "new folder"), "csv")
    assert {
        int(file.stem): file.read_bytes().decode()
        for file in (tmp_path / "new folder").iterdir()
    } == contents


def test_arrival_rank_orders_by_channel_then_file_id_then_position(
    spark, many_partitions, tmp_path
):
    csv_df = read_csv_files(
        spark,
        write_files(tmp_path, "csv", *(f"source\n{n}a\n{n}b" for n in range(1, 12))),
    )
    combined_df = combine_channels(
        {"late": csv_df.filter("file_id > 8"), "early": csv_df.filter("file_id = 1")}
    )
    ranked_df = with_arrival_rank(combined_df)
    assert collect_sorted_tuples(ranked_df, "arrival_rank", "source") == list(
        enumerate("9a 9b 10a 10b 11a 11b 1a 1b".split(), start=1)
    )
    assert collect_sorted_tuples(
        channel_counts(combined_df, "late", "early", "absent")
    ) == [(6, 2, 0, 8)]
    assert column(channel_counts(combined_df.limit(0), "late"), "combined_records") == [
        0
    ]
