"""Reports over stored alerts: the hourly dashboard and its companions.

All of them aggregate with ``groupBy`` (partial aggregation before the
shuffle) and read only the columns they use, so a date filter on
``detected_at`` reaches the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerwatch.functions.display import hour_label, money_text, seconds_text
from ledgerwatch.schemas import MONEY_SUM


def instant(value: str | datetime | Column | None) -> Column:
    """A reporting instant as a timestamp column; ``None`` means the query's clock."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def current_hour(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts detected at or after the start of ``as_of``'s hour; there is no upper bound."""
    return alerts.where(F.col("detected_at") >= F.date_trunc("hour", instant(as_of)))


def detected_between(alerts: DataFrame, start, end) -> DataFrame:
    """Alerts with ``start <= detected_at < end``; back-to-back ranges never overlap."""
    return alerts.where(
        (F.col("detected_at") >= instant(start)) & (F.col("detected_at") < instant(end))
    )


def account_summary(alerts: DataFrame) -> DataFrame:
    """Per account: alerts, summed window totals, summed transactions, latest detection."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("at_risk_volume"),
        F.sum("transaction_count").cast("bigint").alias("total_transactions"),
        F.max("detected_at").alias("last_detected"),
    )


def by_exposure(summary: DataFrame) -> DataFrame:
    """Highest at-risk volume first; ties by account id."""
    return summary.orderBy(F.desc("at_risk_volume"), F.asc("account_id"))


def headline_totals(alerts: DataFrame) -> DataFrame:
    """One row: total at-risk volume (0.00 when empty), alerts and distinct accounts."""
    return alerts.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_at_risk"),
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_distinct("account_id").alias("accounts_flagged"),
    )


def with_display_columns(summary: DataFrame, as_of=None, currency: str = "MYR") -> DataFrame:
    """Dashboard text: money with a currency label, last seen to the second, the hour label."""
    return summary.select(
        "*",
        money_text(F.col("at_risk_volume"), currency).alias("at_risk_text"),
        seconds_text(F.col("last_detected")).alias("last_seen_text"),
        hour_label(F.date_trunc("hour", instant(as_of))).alias("report_hour"),
    )


def hourly_dashboard(alerts: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """The hourly report: display rows in order of exposure, and the headline row."""
    recent = current_hour(alerts, as_of)
    rows = by_exposure(with_display_columns(account_summary(recent), as_of))
    return rows, headline_totals(recent)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """All-time number of alerts per account (repeats count)."""
    return alerts.groupBy("account_id").agg(F.count(F.lit(1)).alias("alert_count"))


def top_exposure(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest all-time at-risk volume, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps
    its best ``n``), so only ``n`` rows per task reach the final ranking.
    """
    top = (
        alerts.groupBy("account_id")
        .agg(
            F.sum("total_amount").cast(MONEY_SUM).alias("at_risk_volume"),
            F.count(F.lit(1)).alias("alert_count"),
        )
        .orderBy(F.desc("at_risk_volume"), F.asc("account_id"))
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("at_risk_volume"), F.asc("account_id")))
    return top.select(rank.cast("int").alias("rank"), "account_id", "at_risk_volume", "alert_count")


def alert_volume_by_hour(alerts: DataFrame) -> DataFrame:
    """Per UTC hour of detection: alerts, distinct accounts, at-risk volume, transactions."""
    return alerts.groupBy(F.date_trunc("hour", "detected_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("total_amount").cast(MONEY_SUM).alias("at_risk_volume"),
        F.sum("transaction_count").cast("bigint").alias("transactions"),
    )


def alert_latency_by_hour(alerts: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per UTC hour of window end: how long alerts took from window close to storage."""
    delay = (F.unix_micros("detected_at") - F.unix_micros("window_end")) / F.lit(1e6)
    return (
        alerts.select(F.date_trunc("hour", "window_end").alias("hour_start"), delay.alias("d"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.avg("d").alias("mean_delay_seconds"),
            F.max("d").alias("max_delay_seconds"),
            F.count_if(F.col("d") > F.lit(late_seconds)).alias("late_alerts"),
        )
    )


def approx_accounts_by_hour(alerts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of detection, a HyperLogLog++ estimate of distinct accounts.

    Sketches merge across tasks, so the cost is one small sketch per hour and
    task whatever the number of accounts.
    """
    return alerts.groupBy(F.date_trunc("hour", "detected_at").alias("hour_start")).agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts_approx")
    )
