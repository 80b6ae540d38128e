"""Batch jobs over the Parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import lake as lk, velocity
from ledgerwatch.schemas import ALERT_COLUMNS, LAKE_ROW, STORED_ALERT
from ledgerwatch.session import configure, work_dir
from ledgerwatch.sinks.alert_store import AlertStore
from ledgerwatch.sources.tables import read_table

LAKE_TABLE = "lake_transactions"


def lake_rows(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, LAKE_TABLE, LAKE_ROW)


def daily_account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions and volume per account, repeats counted once."""
    return lk.daily_account_totals(lake_rows(spark, root))


def lake_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct transactions and volume per ingestion partition."""
    return lk.hourly_volume(lake_rows(spark, root))


def lake_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion partition, rows that arrived over an hour after their time."""
    return lk.ingest_lag(lake_rows(spark, root))


def lake_alert_backfill(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    """Threshold alerts rebuilt from the lake on transaction time and added to ``store``.

    Windows that the store holds already are not stored again. Without a store the
    alerts start a new one. All rebuilt alerts are returned, stored now or before.
    """
    alerts = lk.backfill_alerts(lake_rows(spark, root))
    if store is not None:
        store.append(alerts)
        return alerts
    store = AlertStore(spark, work_dir(spark, "backfill"))
    store.append(alerts)
    return store.read().select(*ALERT_COLUMNS)


def keyed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows as keyed JSON messages ready to publish."""
    return lk.to_messages(lake_rows(spark, root))


def topic_lake_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival, how many accepted topic transactions reached the lake."""
    from ledgerwatch.plans.topic import accepted_transactions

    return lk.topic_lake_coverage(accepted_transactions(spark, root), lake_rows(spark, root))


def account_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its account's activity in the 24 hours before, to tell a burst from usual spending."""
    return velocity.account_velocity(lake_rows(spark, root))


def landing_to_alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the time from a landed transaction until the alert on its window was stored."""
    configure(spark)
    landed = read_table(spark, root, "landed_transactions", LAKE_ROW)
    return velocity.alert_latency(landed, read_table(spark, root, "landed_alerts", STORED_ALERT))
