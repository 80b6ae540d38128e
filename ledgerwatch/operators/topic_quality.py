"""Input-quality measures over decoded topic messages.

Each is one aggregate keyed by an hour, a day or a transaction id; none
collects rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerwatch.operators.decode import ACCEPTED, REASONS


def outcomes_by_hour(classified: DataFrame) -> DataFrame:
    """Messages per UTC hour of arrival and outcome (accepted, skipped or a reject reason)."""
    return classified.groupBy(
        F.date_trunc("hour", "arrival").alias("hour_start"), "outcome"
    ).agg(F.count(F.lit(1)).alias("messages"))


def late_arrivals_by_hour(tx: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per UTC hour of arrival: messages, timed ones, late ones and the largest lag."""
    lag = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        tx.select(F.date_trunc("hour", "arrival").alias("hour_start"), "event_time", lag.alias("lag"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("event_time").alias("timed"),
            F.count_if(F.col("lag") > F.lit(late_seconds)).alias("late"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def key_mismatches(tx: DataFrame) -> DataFrame:
    """Accepted messages whose key, as UTF-8 text, is null or differs from the account."""
    key_text = F.col("key").cast("string")
    return tx.where(key_text.isNull() | (key_text != F.col("account_id"))).select(
        "partition", "offset", "arrival", key_text.alias("key_text"), "account_id"
    )


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one accepted message.

    ``distinct_payloads`` counts distinct value byte strings through their
    SHA-256 digests, so the distinct aggregate shuffles 32 bytes per message
    instead of whole payloads.
    """
    return (
        tx.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_payloads"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
    )


def approx_active_accounts_by_day(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of arrival, a HyperLogLog++ estimate of distinct accounts."""
    return tx.groupBy(F.to_date("arrival").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts_approx")
    )


__all__ = [
    "ACCEPTED", "REASONS", "outcomes_by_hour", "late_arrivals_by_hour", "key_mismatches",
    "duplicate_transactions", "approx_active_accounts_by_day",
]
