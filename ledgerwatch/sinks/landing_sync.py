"""Landing directory to lake: settled files in, withheld files reported, each file once.

A run takes the top-level ``*.jsonl`` files idle for at least the idle time,
skips those a ledger says were converted before, withholds whole every file
holding a broken line, writes the rows of the rest to the lake under the
run's ingestion hour, and records the converted files (empty ones
included) in the ledger. Withheld files stay where they are and are
reported by every run that sees them, so resubmitting a fixed file
retries it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ledgerwatch import fs
from ledgerwatch.operators import landing as ld
from ledgerwatch.operators.reports import instant
from ledgerwatch.schemas import LAKE_PARTITIONS, TRANSACTION_FIELDS
from ledgerwatch.sinks import commit
from ledgerwatch.sources.landing import scan_landing
from ledgerwatch.session import empty_frame

LEDGER_SCHEMA = "path string, size_bytes bigint, modified_at timestamp, rows bigint, ingested_at timestamp"
WITHHELD_SCHEMA = "path string, lines bigint, bad_lines bigint"


@dataclass
class SyncReport:
    """What one run did: rows per converted file, withheld files, rows written."""

    converted: DataFrame
    withheld: DataFrame
    rows_written: int


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Converted files of committed runs (see :mod:`ledgerwatch.sinks.commit`)."""
    if not fs.exists(spark, path):
        return empty_frame(spark, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


#: A file written again under its old name counts as a new one.
FILE = ["path", "size_bytes", "modified_at"]
#: Files converted by one commit: their paths are values in its plan.
FILES_PER_COMMIT = 5000


def sync_landing(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    ledger: str,
    as_of=None,
    ingested_at=None,
    idle_seconds: int = ld.DEFAULT_IDLE_SECONDS,
    pattern: str = "*.jsonl",
    run: str | None = None,
) -> SyncReport:
    """One sync run; ``as_of`` and ``ingested_at`` default to the query's clock.

    New files are converted in batches of ``FILES_PER_COMMIT``. The lake rows and the
    ledger entries of a batch are staged, then one commit marker (in the ledger
    folder) makes both count, then both are published. Batches left committed but
    unpublished by an earlier failure are published first, so no file is converted
    twice or lost.
    """
    run = run or f"run-{uuid.uuid4().hex[:16]}"
    for root in (lake_root, ledger):
        commit.publish_committed(spark, root, ledger)
    listing, lines = scan_landing(spark, landing, pattern)
    folder = landing.rstrip("/").rpartition("/")[2]
    candidates = ld.settled(listing, as_of, folder, idle_seconds, pattern.lstrip("*"))
    candidates = candidates.join(read_ledger(spark, ledger).select(*FILE), FILE, "left_anti").select(*FILE).cache()
    try:
        new, written, withheld = candidates.toLocalIterator(), 0, empty_frame(spark, WITHHELD_SCHEMA)
        for number in count():
            files = list(islice(new, FILES_PER_COMMIT))
            if not files and number:
                break
            rows, bad = _convert(spark, files, lines, lake_root, ledger, ingested_at, run if not number else f"{run}-{number}")
            written, withheld = written + rows, withheld.unionByName(bad)
        done = read_ledger(spark, ledger).join(candidates, FILE, "left_semi")
        return SyncReport(converted=done.select("path", "rows"), withheld=withheld, rows_written=written)
    finally:
        candidates.unpersist()


def _convert(spark: SparkSession, files: list, lines: DataFrame, lake_root: str, ledger: str, ingested_at, run: str) -> tuple[int, DataFrame]:
    """Convert one batch of files under one commit; returns the rows written and the files withheld."""
    batch = spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp")
    # With the paths as values, Spark opens no other file.
    good, withheld, per_file = ld.split_files(batch, lines.where(F.col("path").isin([f.path for f in files])))
    withheld = withheld.cache()
    rows = ld.with_ingest_partition(ld.parse_landed(good).drop("path"), ingested_at)
    metrics = Observation("sync_rows")
    commit.stage(rows.select(*TRANSACTION_FIELDS, *LAKE_PARTITIONS).observe(
        metrics, F.count(F.lit(1)).alias("rows")), lake_root, run, list(LAKE_PARTITIONS))
    converted = batch.join(withheld.select("path"), "path", "left_anti").join(per_file, "path", "left").select(
        *FILE, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), instant(ingested_at).alias("ingested_at"),
    )
    commit.stage(converted, ledger, run)
    commit.commit(spark, ledger, run)
    commit.publish(spark, lake_root, run, created_here=True)
    commit.publish(spark, ledger, run, created_here=True)
    return int(metrics.get.get("rows", 0)), withheld
