"""Tests for batch tables, exports and the shared working directory."""

import csv
import json
from types import SimpleNamespace

import pytest

from riskloom.operators.paging import paginate
from riskloom.storage import files
from riskloom.storage.batches import AppendTable, UpsertTable
from riskloom.storage.exports import export_pages, export_scores
from riskloom.storage.workspace import empty_folder, new_folder, shared_folder
from tests.support import create_df, collect_sorted_tuples


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, spark.range(0, 2))
    table.append(0, spark.range(10, 12))
    # Simulate a crashed job by writing rows without a commit marker.
    spark.range(20, 22).write.parquet(f"{tmp_path}/batch_no=1")
    assert (collect_sorted_tuples(table.read()), table.next_batch_no()) == (
        [(0,), (1,)],
        1,
    )
    table.append(1, spark.range(2, 3))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    history = []
    for batch_no, keys in enumerate(["ab", "bc", "", "a", "d"]):
        expected |= dict.fromkeys(keys, batch_no)
        history.append(sorted(expected.items()))
        table.upsert(
            create_df(spark, [(key, batch_no) for key in keys], "key string, value int")
        )
    assert table.snapshots.batches() == [1, 3]
    assert [
        collect_sorted_tuples(table.read(before=batch_no + 1)) for batch_no in range(5)
    ] == history
    assert collect_sorted_tuples(
        table.read(matching=create_df(spark, [("b",), ("z",)], "key string"))
    ) == [("b", 1)]


def count_scanned_rows(spark, df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, configure, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    row_count = 600_000
    table.upsert(spark.range(row_count).selectExpr("id", "0 AS value"))
    for value in (1, 2, 3):
        table.upsert(spark.range(2).selectExpr("id", f"{value} AS value"))
    assert table.snapshots.batch(3).count() < row_count / 1000
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, row_count - 2),
        (3, 2),
    ]

    configure("spark.sql.adaptive.enabled", "false")
    matched_df = table.read(matching=create_df(spark, [(1,), (77,)], "id int"))
    assert 0 < count_scanned_rows(spark, matched_df) < row_count / 10
    assert collect_sorted_tuples(matched_df) == [(1, 3), (77, 0)]


def test_write_marker_does_not_overwrite(spark, tmp_path):
    files.write_marker(spark, f"{tmp_path}/marker", "first")
    with pytest.raises(FileExistsError):
        files.write_marker(spark, f"{tmp_path}/marker", "second")
    assert files.read_marker(spark, f"{tmp_path}/marker") == "first"


def test_export_scores_writes_sorted_standard_csv_and_overwrites_only_its_output(
    spark, many_partitions, tmp_path
):
    names = sorted(
        [
            "",
            " padded ",
            'a "quote", a comma',
            "back\\slash",
            "two\nlines",
            "cr\r\nlf",
            "#1",
            "Žluť 霧",
            '"',
        ]
    )
    rows = [(name, 12.5, "LOW") for name in names]
    scores_df = create_df(
        spark,
        rows[::-1],
        "company_name string, company_risk_score double, risk_level string",
    )
    output_dir = tmp_path / "not" / "yet"
    export_scores(scores_df.limit(1), str(output_dir))
    (output_dir / "notes.txt").write_text("keep me")

    assert collect_sorted_tuples(export_scores(scores_df, str(output_dir))) == rows
    exported_names = []
    for part_file in sorted((output_dir / "company_scores").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            exported_names += [
                record["company_name"] for record in csv.DictReader(file)
            ]
    assert exported_names == names
    assert (output_dir / "notes.txt").exists()


def test_export_pages_includes_null_fields(spark, tmp_path):
    export_pages(
        paginate(create_df(spark, [(1, None)], "id int, note string"), "id"),
        str(tmp_path),
    )
    [line] = [
        line
        for part_file in (tmp_path / "event_pages").glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    envelope = {
        "page": 1,
        "page_size": 50,
        "total": 1,
        "total_pages": 1,
        "has_more": False,
    }
    assert json.loads(line) == {**envelope, "results": [{"id": 1, "note": None}]}


def test_new_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "test")


def test_empty_folder_rejects_non_empty_directory(spark, tmp_path):
    assert empty_folder(spark, str(tmp_path), "test") == str(tmp_path)
    (tmp_path / "earlier").write_text("result")
    with pytest.raises(FileExistsError):
        empty_folder(spark, str(tmp_path), "test")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
