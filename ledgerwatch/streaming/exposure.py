"""A running at-risk summary per account over the alert stream.

The alert store is append-only Parquet, so it doubles as the alert stream:
a file source over it sees each appended file once. An update-mode
aggregate keeps one state row per account. The summary table is cut into
buckets by account, and each micro-batch replaces the buckets of the
accounts that changed, in one snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerwatch import fs
from ledgerwatch.schemas import MONEY_SUM, STORED_ALERT
from ledgerwatch.session import empty_frame
from ledgerwatch.sinks import snapshots

BUCKETS = 64
SUMMARY = "account_id string, alert_count bigint, at_risk_volume decimal(22,2), total_transactions bigint, last_detected timestamp"
SUMMARY_COLUMNS = ("account_id", "alert_count", "at_risk_volume", "total_transactions", "last_detected")


def _schema(spark: SparkSession) -> StructType:
    return StructType([*empty_frame(spark, SUMMARY).schema.fields, StructField("bucket", IntegerType())])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per account with an alert so far."""
    if not snapshots.current(spark, path).number:
        return empty_frame(spark, SUMMARY)
    return snapshots.read(spark, path, _schema(spark)).select(*SUMMARY_COLUMNS)


def update_summary(changed: DataFrame, path: str) -> None:
    """Put the changed accounts' rows in the place of their old ones; other buckets stay untouched."""
    spark = changed.sparkSession
    changed = changed.select(*SUMMARY_COLUMNS, F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    touched = {f"bucket={r.bucket}" for r in changed.select("bucket").distinct().collect()}
    if not touched:
        return
    before = snapshots.current(spark, path)
    old = {f: listed for f, listed in snapshots.live_folders(spark, path, before).items() if f.rpartition("/")[2] in touched}
    kept = snapshots.read_folders(spark, path, _schema(spark), old).join(changed.select("account_id"), "account_id", "left_anti")
    merged = kept.unionByName(changed).repartition("bucket")
    snapshots.replace(merged, path, ["bucket"], before, old, f"batch-{uuid.uuid4().hex[:12]}")


def exposure_query(spark: SparkSession, store_path: str, summary_path: str, checkpoint: str,
                   name: str = "exposure") -> StreamingQuery:
    """Start the running summary over alerts appended to ``store_path``, which may still be empty."""
    fs.mkdirs(spark, store_path)
    alerts = spark.readStream.schema(STORED_ALERT).parquet(store_path)
    running = alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("at_risk_volume"),
        F.sum("transaction_count").cast("bigint").alias("total_transactions"),
        F.max("detected_at").alias("last_detected"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            update_summary(batch, summary_path)
        finally:
            batch.unpersist()

    return (
        running.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )
