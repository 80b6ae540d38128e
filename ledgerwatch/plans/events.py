"""Jobs over the shared event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.events import normalize_events as shape
from ledgerwatch.session import configure
from ledgerwatch.sources.tables import read_table


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table as six-field transactions."""
    configure(spark)
    return shape(read_table(spark, root, "events"))
