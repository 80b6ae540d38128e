"""Jobs over a partitioned lake folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerwatch.session import configure
from ledgerwatch.sinks.lake import read_lake


def ingest_day(spark: SparkSession, lake_root: str, day: str) -> DataFrame:
    """Rows ingested on one UTC day; the filter is on partition columns, so only that day's folders are read."""
    configure(spark)
    d = dt.date.fromisoformat(day)
    return read_lake(spark, lake_root).where(
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    )
