"""Audit delivered CSV files before publishing their records. A file that fails is quarantined in full."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.jobs.ingest import IngestResult, run_ingest
from riskloom.operators.skew import broadcast_or_salted_join
from riskloom.operators.validation import validate_records
from riskloom.rules import DEFAULT_RULES, CleaningRules
from riskloom.schemas import RAW_FIELDS
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.folders import FILE_COLUMNS, copy_files
from riskloom.storage.runs import Run, RunStore

LOADED = "loaded"
DAMAGED = "damaged"
MOSTLY_INVALID = "mostly_invalid"


def _audit_files(
    csv: CsvFiles, records: DataFrame, rules: CleaningRules, tolerated_rejects: float
) -> DataFrame:
    """Return each `file` with its `verdict` and its received and rejected record counts (null for damaged files)."""
    damaged_files = csv.drift().filter(
        F.col("broken_quoting")
        | F.col("lacks_required")
        | (F.size("repeated_names") > 0)
    )
    findings = (
        validate_records(records, rules)
        .select("file", "record_pos", "reason")
        .unionByName(
            damaged_files.select(
                F.struct(*FILE_COLUMNS).alias("file"), F.lit(DAMAGED).alias("fault")
            ),
            True,
        )
        .unionByName(csv.listing, allowMissingColumns=True)
    )
    received_count = F.count("record_pos")
    rejected_count = F.count("reason")
    is_readable = F.count("fault") == 0
    verdict = F.when(~is_readable, DAMAGED).when(
        rejected_count > received_count * tolerated_rejects, MOSTLY_INVALID
    )
    return findings.groupBy("file").agg(
        verdict.otherwise(LOADED).alias("verdict"),
        F.when(is_readable, received_count).alias("received_records"),
        F.when(is_readable, rejected_count).alias("rejected_records"),
    )


def _quarantine_files(run: Run, verdicts: DataFrame) -> DataFrame:
    """Copy files that failed the audit to `<run>/held_back/<verdict>/<MD5 of the source folder path>/`."""
    target = F.concat_ws(
        "/",
        F.lit(f"{run.folder}/held_back"),
        "verdict",
        F.md5("file.folder"),
        "file.file_name",
    )
    paths = {
        "origin": F.concat_ws("/", "file.folder", "file.file_name"),
        "target": target,
    }
    quarantined_files = (
        verdicts.filter(F.col("verdict") != LOADED)
        .select("file", "verdict")
        .withColumns(paths)
    )
    copy_files(quarantined_files)
    return quarantined_files


def _build_audit_report(result: IngestResult, verdicts: DataFrame) -> DataFrame:
    duplicates_by_file = (
        result.run.table("deduplicated")
        .groupBy("arrival.file")
        .agg(F.count("*").alias("copies"))
    )
    valid_count = F.when(
        F.col("verdict") == LOADED,
        F.col("received_records") - F.col("rejected_records"),
    ).otherwise(0)
    duplicate_count = F.when(F.col("verdict") != DAMAGED, F.zeroifnull("copies"))
    counts = {
        "duplicate_records": duplicate_count,
        "stored_events": valid_count - duplicate_count,
    }
    return (
        verdicts.join(duplicates_by_file, "file", "left")
        .withColumns(counts)
        .drop("copies")
    )


def audit_and_publish(
    store: RunStore,
    path: str,
    rules: CleaningRules = DEFAULT_RULES,
    tolerated_rejects: float = 0.5,
    delivery_order: Column | str = "file",
) -> DataFrame:
    """Publish the valid CSV files under `path` as the store's latest run, and return a per-file audit report.

    A file is `damaged` if it has malformed quoting or its header has a duplicate column or lacks a required one, and
    `mostly_invalid` if its fraction of rejected records exceeds `tolerated_rejects`. Such files are quarantined
    unchanged in the run's folder, and their records are excluded from publishing and deduplication. `delivery_order`
    is an expression over the `file` struct that determines which duplicate of an event is kept.
    """
    run = store.start()
    csv = CsvFiles.at(store.spark, path, read_once=True)
    records = csv.records(skip_byte_order_mark=False).withColumn(
        "file", F.struct(*FILE_COLUMNS)
    )
    verdicts = run.stage(
        "verdicts", lambda: _audit_files(csv, records, rules, tolerated_rejects)
    )
    run.stage("quarantine", lambda: _quarantine_files(run, verdicts))

    accepted_files = (
        verdicts.filter(F.col("verdict") == LOADED)
        .select("file")
        .withColumn("delivery", F.struct(delivery_order))
    )
    accepted_records = broadcast_or_salted_join(
        records, accepted_files, ["file"], ["record_pos"], accepted_files.count()
    )
    raw_records = accepted_records.select(
        F.struct("delivery", "file", "record_pos").alias("arrival"), *RAW_FIELDS
    )
    result = run_ingest(
        store, raw_records, rules=rules, run_id=run.run_id, stop_after="summary"
    )
    audit_report = run.stage("ledger", lambda: _build_audit_report(result, verdicts))
    store.publish(run)
    return audit_report
