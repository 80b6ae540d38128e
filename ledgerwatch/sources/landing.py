"""Scanning a landing directory into a listing and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerwatch import fs
from ledgerwatch.session import empty_frame


#: Where Spark's file sink records the files of each finished micro-batch.
SINK_LOG = "_spark_metadata"


def _relative(path_col, base: str):
    return F.substring(path_col, len(base) + 2, 1 << 30)


def read_path(base: str):
    """The path of the file a row was read from, relative to ``base``, with its name as listed.

    Spark gives the path as a URI, in which a space is ``%20`` and a plus sign is itself.
    """
    return _relative(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), base)


def scan_landing(spark: SparkSession, folder: str, pattern: str = "*.jsonl") -> tuple[DataFrame, DataFrame]:
    """The files of ``folder`` matching ``pattern`` (at any depth) and their lines.

    Returns ``(listing, lines)`` with paths relative to the folder's parent,
    so they start with the folder's own name. The listing reads file
    metadata only (no content) and includes empty files; lines are split on
    ``\\n`` alone, so a trailing carriage return stays on its line.

    Where a stream lands the files, its commit log says which are complete: files of
    an unfinished or repeated micro-batch are in neither result.
    """
    qualified = fs.qualify(spark, folder)
    parent = qualified.rstrip("/").rpartition("/")[0]
    if not fs.exists(spark, folder):
        empty_listing = empty_frame(spark, "path string, size_bytes bigint, modified_at timestamp")
        return empty_listing, empty_frame(spark, "path string, line string")
    if fs.exists(spark, f"{folder}/{SINK_LOG}"):
        files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        files = files.select("path", F.col("length").alias("size_bytes"), F.unix_millis("modificationTime").alias("millis"))
    else:
        # File metadata comes from the file system listing: a scan would skip
        # empty files, and reading contents is not needed to list them.
        files = spark.createDataFrame(fs.list_files(spark, folder, pattern), "path string, size_bytes bigint, millis bigint")
    listing = files.select(
        _relative(F.col("path"), parent).alias("path"),
        "size_bytes",
        F.timestamp_millis("millis").alias("modified_at"),
    )
    lines = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(read_path(parent).alias("path"), F.col("value").alias("line"))
    )
    return listing, lines
