"""Landing files to the lake as a restartable file stream, each file once.

The file source remembers in its checkpoint which files it has read, so a
restart reads no file twice. Each micro-batch holds whole files; inside
``foreachBatch`` (batch code, where aggregates are allowed) files with a
broken line are withheld whole and recorded in a report table, and the
rows of the other files go to the lake under the batch's ingestion hour.
Files are taken as found: the idle rule does not apply to a stream, since
a file skipped once would be marked as seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import fs
from ledgerwatch.operators import landing as ld
from ledgerwatch.schemas import LAKE_PARTITIONS, TRANSACTION_FIELDS
from ledgerwatch.sinks import commit
from ledgerwatch.sources.landing import read_path
from ledgerwatch.streaming.runner import batch_name


def landing_stream(spark: SparkSession, folder: str, pattern: str = "*.jsonl",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files appearing in ``folder``, with paths relative to its parent."""
    qualified = fs.qualify(spark, folder).rstrip("/")
    parent = qualified.rpartition("/")[0]
    reader = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder)
    return lines.select(
        read_path(parent).alias("path"),
        F.col("value").alias("line"),
    )


def landing_lake_query(spark: SparkSession, folder: str, lake_root: str, withheld_path: str, checkpoint: str,
                       pattern: str = "*.jsonl", max_files_per_trigger: int | None = None,
                       name: str = "landing-lake", trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; top-level files only, bad files reported, good rows to the lake.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: a deployment polls
    with ``{"processingTime": "30 seconds"}``; ``{"availableNow": True}``
    processes what is present and stops.
    """
    name_of_folder = folder.rstrip("/").rpartition("/")[2]
    lines = landing_stream(spark, folder, pattern, max_files_per_trigger).where(
        ld.top_level(F.col("path"), name_of_folder, pattern.lstrip("*"))
    )

    def convert(batch: DataFrame, batch_id: int) -> None:
        # foreachBatch may run a batch again after a failure; the commit
        # marker of the batch makes its lake files and its report appear once.
        run = batch_name(spark, checkpoint, batch_id)
        if commit.is_committed(spark, lake_root, run):
            commit.publish(spark, lake_root, run)
            commit.publish(spark, withheld_path, run)
            return
        batch = batch.persist()
        try:
            files = batch.select("path").distinct()
            good, withheld, _ = ld.split_files(files, batch)
            rows = ld.with_ingest_partition(ld.parse_landed(good).drop("path"), F.current_timestamp())
            commit.stage(rows.select(*TRANSACTION_FIELDS, *LAKE_PARTITIONS), lake_root, run, list(LAKE_PARTITIONS))
            commit.stage(withheld.withColumn("batch_id", F.lit(batch_id)), withheld_path, run)
            commit.commit(spark, lake_root, run)
            commit.publish(spark, lake_root, run, created_here=True)
            commit.publish(spark, withheld_path, run, created_here=True)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(convert).option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
