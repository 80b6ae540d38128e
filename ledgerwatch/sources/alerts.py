"""Reading the stored alert table, from Parquet or over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schemas import STORED_ALERT


def read_alerts_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_ALERT).parquet(path)


def read_alerts_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "fraud_alerts",
    properties: dict | None = None,
    lower: str | None = None,
    upper: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """The alert table over JDBC, split into ``partitions`` ranges of ``detected_at``.

    Spark's range split gives each row to exactly one task: inner ranges are
    half-open, the first also takes rows below ``lower`` and nulls, the last
    rows at or above ``upper``. A ``WHERE`` on ``detected_at`` applied to the
    result is pushed into each range query, where the database's index on
    the column serves it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitions > 1 and lower and upper:
        reader = (
            reader.option("partitionColumn", "detected_at").option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", str(partitions))
        )
    return reader.load()
