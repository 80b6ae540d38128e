"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import table_path


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Table ``name`` of folder ``root`` (``<root>/<name>.parquet``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
