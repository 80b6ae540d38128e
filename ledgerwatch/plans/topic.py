"""Batch jobs over the transaction topic (a replay table of its messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerwatch.operators import decode as dec
from ledgerwatch.operators import topic_quality as q
from ledgerwatch.operators import window_analysis as wa
from ledgerwatch.operators.detect import DEFAULT_THRESHOLD, detect_alerts, window_totals as totals_of
from ledgerwatch.operators.reports import account_summary, by_exposure, current_hour
from ledgerwatch.schemas import MESSAGE
from ledgerwatch.session import configure, work_dir
from ledgerwatch.sources.tables import read_table

TOPIC_TABLE = "tx_messages"
REPORT_AS_OF = "2026-03-08 12:30:00"


def messages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, TOPIC_TABLE, MESSAGE)


def accepted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions; rejected messages are set aside, not fatal."""
    return dec.decode_transactions(messages(spark, root), on_error="quarantine")


def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per accepted message (partition, offset, arrival and payload fields)."""
    return accepted_transactions(spark, root).select(*dec.DECODED_COLUMNS)


def quarantine_messages(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every rejected message with its reason and raw bytes, written to the quarantine table ``table``.

    Without a name the table gets a new work folder. Jobs that don't ask for a
    quarantine stop at the first rejected message (see ``operators.decode``).
    """
    rejected = dec.rejected(dec.classify_messages(messages(spark, root)))
    table = table or work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(table)
    return spark.read.schema(rejected.schema).parquet(table)


def payload_rejects_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages per hour of arrival and outcome."""
    return q.outcomes_by_hour(dec.classify_messages(messages(spark, root)))


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every account's one-minute arrival windows with their sum and count."""
    return totals_of(accepted_transactions(spark, root))


def fraud_alerts(spark: SparkSession, root: str, size: str = "1 minute", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The detector's alerts computed in batch over the whole topic."""
    return detect_alerts(accepted_transactions(spark, root), size=size, threshold=threshold)


def daily_window_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Threshold alerts on one-day arrival windows."""
    return fraud_alerts(spark, root, size="1 day")


def event_time_alerts(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Threshold alerts on one-minute windows of the payload's own time."""
    tx = accepted_transactions(spark, root).where(F.col("event_time").isNotNull())
    return detect_alerts(tx, time_col="event_time", threshold=threshold)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, accounts and volume at each candidate threshold."""
    return wa.threshold_sweep(window_totals(spark, root))


def approx_window_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of one-minute window totals."""
    return wa.window_total_quantiles(window_totals(spark, root))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of back-to-back alert windows per account."""
    return wa.alert_episodes(fraud_alerts(spark, root))


def alert_transactions_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """The accepted transactions behind every alert."""
    return wa.alert_drilldown(accepted_transactions(spark, root))


def mixed_currency_alert_windows(spark: SparkSession, root: str) -> DataFrame:
    """Alerts whose window mixes currency values."""
    return wa.mixed_currency_alerts(accepted_transactions(spark, root))


def straddling_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts over the threshold within 60 s that no window alert covers."""
    return wa.straddling_bursts(accepted_transactions(spark, root))


def detect_and_report(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Alerts detected from the topic, summarised per account for the reporting hour."""
    return by_exposure(account_summary(current_hour(fraud_alerts(spark, root), as_of)))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by more than one accepted message."""
    return q.duplicate_transactions(accepted_transactions(spark, root))


def late_arrivals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: accepted messages that reached the topic over a minute after their payload time."""
    return q.late_arrivals_by_hour(accepted_transactions(spark, root))


def message_key_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages whose key is not their payload's account."""
    return q.key_mismatches(accepted_transactions(spark, root))


def approx_active_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per day of arrival."""
    return q.approx_active_accounts_by_day(accepted_transactions(spark, root))


def watermark_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Messages an event-time stream with zero allowed lateness would drop, and how late each was."""
    return wa.late_under_watermark(accepted_transactions(spark, root))
