"""Copying a table into the lake as one atomic replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerwatch.schemas import STORED_ALERT
from ledgerwatch.sinks import snapshots

EXPORT = StructType([*STORED_ALERT.fields, StructField("detected_date", DateType())])


def replace_table(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write ``df`` as Parquet at ``target``, replacing what was there as a whole.

    One new snapshot takes all earlier files out and the new ones in, so a reader
    finds the old table or the new one at every moment.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    before = snapshots.current(spark, target)
    everything = snapshots.live_folders(spark, target, before)
    snapshots.replace(df, target, partition_by, before, everything, f"export-{uuid.uuid4().hex[:12]}")


def export_alerts(alerts: DataFrame, target: str) -> None:
    """Every stored alert, repeats kept, partitioned by UTC date of detection."""
    replace_table(alerts.withColumn("detected_date", F.to_date("detected_at")), target, ["detected_date"])


def read_export(spark: SparkSession, target: str) -> DataFrame:
    return snapshots.read(spark, target, EXPORT)
