"""End-to-end CLI tests, from input files to printed output."""

import csv
import json

import pytest

from riskloom.cli import main
from riskloom.cli.commands import STREAMING_JOBS
from riskloom.plans.catalog import named_queries
from riskloom.streaming.intake import CsvFolderJob
from riskloom.streaming.scores import LevelAlertsJob
from tests.support import (
    AS_OF,
    GOOD_RECORD,
    create_df,
    collect_sorted_tuples,
    create_typed_events,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the exit code on failure, or the parsed output rows on success."""

    def run_command(*args):
        exit_code = main(list(map(str, args)), spark)
        return exit_code or [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def write_csv(path, record):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([record.keys(), record.values()])
    return path


def test_ingest_and_query_store(run, tmp_path):
    def run_with_store(*args):
        return run(*args, "--store", tmp_path / "store")

    json_file = tmp_path / "events.json"
    json_file.write_text(
        json.dumps(
            [GOOD_RECORD, {**GOOD_RECORD, "company_name": "b", "severity": 1}, {}]
        )
    )
    source_args = [
        "--csv",
        write_csv(tmp_path / "events.csv", GOOD_RECORD),
        "--json",
        json_file,
    ]

    [summary] = run_with_store(
        "ingest", *source_args, "--as-of", AS_OF, "--export", tmp_path
    )
    assert list(summary.values()) == ["completed", 4, 3, 1, 1, 2]
    assert list((tmp_path / "company_scores").glob("*.csv"))
    assert [
        company["company_name"]
        for company in run_with_store("companies", "--minimum-score", 20)
    ] == ["Orva Mills"]
    assert run_with_store("company", "ORVA MILLS")[0]["top_categories"] == [
        {"category": "financial", "count": 1}
    ]
    assert [
        event["channel"] for event in run_with_store("events", "--country", "india")
    ] == ["csv", "json"]
    assert (
        run_with_store("page", 2, "--page-size", 1)[0]["results"][0]["company_name"]
        == "B"
    )
    assert [level["avg_score"] for level in run_with_store("levels")] == [
        10.0,
        40.0,
        0.0,
    ]
    assert run_with_store("company", "nobody") == 1
    assert run_with_store("reset") == []
    assert run_with_store("levels") == 1


def test_audit_deliveries_and_withdraw_source(run, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    assert run("withdraw", GOOD_RECORD["source"], *store_args) == 1
    write_csv(tmp_path / "inbox" / "sound.csv", GOOD_RECORD)
    write_csv(tmp_path / "inbox" / "renamed.csv", {"company": "Orva Mills"})
    verdicts = run("audit", "--csv", tmp_path / "inbox", *store_args)
    assert verdicts == [
        {"verdict": "damaged", "count": 1},
        {"verdict": "loaded", "count": 1},
    ]
    assert [
        company["removed_events"]
        for company in run("withdraw", GOOD_RECORD["source"], *store_args)
    ] == [1]
    assert run("companies", *store_args) == []


def test_score_exports_company_scores(run, small_dir, tmp_path):
    assert (
        run("score", f"{small_dir}/scoring_records.parquet", "--export", tmp_path) == []
    )
    assert list((tmp_path / "company_scores").glob("*.csv"))


def test_runs_named_query(spark, run, small_dir, tmp_path):
    assert (
        run("query", "event_bursts", "--data", small_dir, "--save", tmp_path / "bursts")
        == []
    )
    assert "burst_date" in spark.read.parquet(f"{tmp_path}/bursts").columns
    assert run("query", "event_bursts", "--data", small_dir, "--as-of", AS_OF) == 1


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert named_queries().keys() <= set(capsys.readouterr().out.split())


def test_watch_applies_custom_aliases(spark, run, tmp_path):
    for field, alias in {
        "category": ("money", "financial"),
        "country": ("bharat", "India"),
    }.items():
        create_df(spark, [alias], f"spelling string, {field} string").write.parquet(
            f"{tmp_path}/{field}_aliases.parquet"
        )
    write_csv(
        tmp_path / "inbox" / "1.csv",
        {**GOOD_RECORD, "category": "Money", "country": "Bharat"},
    )
    assert (
        run(
            "watch",
            "--inbox",
            tmp_path / "inbox",
            "--output",
            tmp_path / "job",
            "--aliases",
            tmp_path,
        )
        == []
    )
    assert collect_sorted_tuples(
        CsvFolderJob(spark, f"{tmp_path}/job").events(), "category", "country"
    ) == [("financial", "India")]


def test_stream_emits_alerts_from_input_directory(spark, run, tmp_path):
    create_typed_events(spark, {}).write.parquet(f"{tmp_path}/inbox")
    command = [
        "stream",
        "alerts",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "job",
    ]
    assert run(*command) == 1
    assert run(*command, "--as-of", AS_OF) == []
    assert collect_sorted_tuples(
        LevelAlertsJob(spark, f"{tmp_path}/job", AS_OF).alerts(), "new_level"
    ) == [("HIGH",)]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_every_streaming_job_starts_on_an_empty_inbox(run, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert (
        run(
            "stream",
            job,
            "--inbox",
            tmp_path / "inbox",
            "--output",
            tmp_path / "job",
            "--as-of",
            AS_OF,
        )
        == []
    )
