"""Batch jobs over the stored alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import alerts as al
from ledgerwatch.operators import reports as rp
from ledgerwatch.schemas import STORED_ALERT
from ledgerwatch.session import configure, work_dir
from ledgerwatch.sources.tables import read_table

ALERT_TABLE = "alert_rows"
REPORT_AS_OF = "2026-03-08 12:30:00"


def stored_alerts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, ALERT_TABLE, STORED_ALERT)


def conform_alerts(spark: SparkSession, root: str, on_error: str = "fail", rejects: str | None = None) -> DataFrame:
    """Stored alerts that meet the table contract, with a stable ``alert_id``.

    The first violation stops the job. With ``on_error="quarantine"`` violating rows are
    appended to the folder ``rejects`` instead, each with the rule it breaks.
    """
    if on_error == "quarantine" and rejects is None:
        raise ValueError("quarantine needs a folder for the rejected alerts")
    accepted, rejected = al.conform_alerts(stored_alerts(spark, root), on_error=on_error)
    if rejected is not None:
        rejected.write.mode("append").parquet(rejects)
    return accepted


def alert_store_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per account and window: its first stored copy and the number of copies."""
    return al.first_copies(stored_alerts(spark, root))


def alerts_detected_between(
    spark: SparkSession, root: str, start: str = "2026-03-05 00:00:00", end: str = "2026-03-06 00:00:00"
) -> DataFrame:
    """Stored alerts with ``start <= detected_at < end``."""
    return rp.detected_between(stored_alerts(spark, root), start, end)


def top_exposure_accounts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The accounts with the highest all-time at-risk volume."""
    return rp.top_exposure(stored_alerts(spark, root), n)


def alert_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts, accounts, volume and transactions per hour of detection."""
    return rp.alert_volume_by_hour(stored_alerts(spark, root))


def alert_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Delay from window close to storage, per hour of window end."""
    return rp.alert_latency_by_hour(stored_alerts(spark, root))


def approx_accounts_flagged_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flagged accounts per hour of detection."""
    return rp.approx_accounts_by_hour(stored_alerts(spark, root))


def hourly_dashboard_job(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Dashboard rows for the reporting hour, in order of exposure, with display text.

    The report is kept under a new work folder: ``accounts`` holds these rows and
    ``headline`` the one row of totals above them.
    """
    report = work_dir(spark, "dashboard")
    rows, totals = rp.hourly_dashboard(stored_alerts(spark, root), as_of)
    rows.write.parquet(f"{report}/accounts")
    totals.write.parquet(f"{report}/headline")
    return rp.by_exposure(spark.read.schema(rows.schema).parquet(f"{report}/accounts"))


def headline_totals(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The dashboard's headline row for the reporting hour."""
    _, totals = rp.hourly_dashboard(stored_alerts(spark, root), as_of)
    return totals


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time alerts per account."""
    return rp.alert_counts(stored_alerts(spark, root))


def alert_store_export(spark: SparkSession, root: str) -> DataFrame:
    """Copy the alert table into a Parquet table partitioned by detection date; return it read back."""
    from ledgerwatch.sinks.export import export_alerts, read_export

    target = f"{work_dir(spark, 'alert-export')}/alerts"
    export_alerts(stored_alerts(spark, root), target)
    return read_export(spark, target).select(
        "id", "account_id", "total_amount", "transaction_count", "window_start", "window_end",
        "detected_at", "detected_date",
    )


def alert_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts against alerts recomputed from the topic: every missing, extra or changed one."""
    from ledgerwatch.plans.topic import fraud_alerts

    return al.reconcile(stored_alerts(spark, root), fraud_alerts(spark, root))
