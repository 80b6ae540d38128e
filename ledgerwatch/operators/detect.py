"""Windowed totals per account and threshold alerts.

Windows are tumbling, epoch-aligned and half-open, as ``F.window`` makes
them. The aggregate is a plain ``groupBy`` on (account, window), so Spark
runs a partial aggregate before the shuffle: a hot account is combined in
every map task and costs one row per window and task across the exchange.
The threshold filter runs after the aggregate and never before it, since a
refund or a small amount can move a total either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DecimalType

from ledgerwatch.functions.money import round_cents, to_money
from ledgerwatch.schemas import MONEY

DEFAULT_WINDOW = "1 minute"
DEFAULT_THRESHOLD = 10_000.0


def window_totals(
    tx: DataFrame,
    time_col: str = "arrival",
    size: str = DEFAULT_WINDOW,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Sum and count of each account's transactions per window of ``time_col``.

    One row per account and window that holds at least one row, with
    ``window_start``, ``window_end``, ``amount_sum`` (double) and
    ``transaction_count``. A null amount adds nothing and still counts.
    ``extra`` adds named aggregates over the same groups.
    """
    extra = extra or {}
    aggs = [
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount_sum"),
        F.count(F.lit(1)).alias("transaction_count"),
    ] + [agg.alias(name) for name, agg in extra.items()]
    return (
        tx.groupBy("account_id", F.window(time_col, size).alias("w"))
        .agg(*aggs)
        .select(
            "account_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "amount_sum",
            "transaction_count",
            *extra.keys(),
        )
    )


def to_alerts(totals: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep: list[str] | None = None, money: DecimalType = MONEY) -> DataFrame:
    """Alerts from window totals: rounded total strictly above ``threshold``.

    ``total_amount`` is the total rounded to cents (see
    :func:`ledgerwatch.functions.round_cents`) as ``money``, null when it does not fit;
    ``detected_at`` is the window end, so a replay gives the same alerts.
    """
    rounded = round_cents(F.col("amount_sum"))
    return totals.where(rounded > F.lit(float(threshold))).select(
        "account_id",
        to_money(rounded, money).alias("total_amount"),
        F.col("transaction_count").cast("int").alias("transaction_count"),
        "window_start",
        "window_end",
        F.col("window_end").alias("detected_at"),
        *(keep or []),
    )


def detect_alerts(
    tx: DataFrame,
    time_col: str = "arrival",
    size: str = DEFAULT_WINDOW,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Window totals followed by the threshold: the detector's batch form."""
    return to_alerts(window_totals(tx, time_col, size), threshold)
