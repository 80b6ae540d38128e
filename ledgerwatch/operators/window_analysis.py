"""Analyses built on window totals and alerts.

The per-message analyses (bursts, watermark lateness) need an ordered scan
per account or per time; they split the work by time buckets so that a hot
account or a busy minute is spread over many tasks, and every small helper
table they build is bounded by the length of the time span, not by the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerwatch.functions.money import round_cents, to_money
from ledgerwatch.operators.detect import DEFAULT_THRESHOLD, to_alerts, window_totals
from ledgerwatch.schemas import MONEY_SUM

SWEEP_THRESHOLDS = (5000, 10000, 20000, 50000, 100000)
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _seconds(interval: str) -> int:
    n, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * scale


def threshold_sweep(totals: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Alerts, accounts and at-risk volume each candidate threshold would flag.

    Two aggregates: per account (counts, volumes and the largest total), then
    global; an account is flagged at ``t`` exactly when its largest total is
    above ``t``. One row per threshold, zeros included.
    """
    r = round_cents(F.col("amount_sum"))
    money = r.cast("decimal(22,2)")  # totals beyond an alert row's width count too
    per_account = totals.groupBy("account_id").agg(
        F.max(r).alias("top"),
        *[F.count_if(r > F.lit(float(t))).alias(f"n{i}") for i, t in enumerate(thresholds)],
        *[F.sum(F.when(r > F.lit(float(t)), money)).alias(f"v{i}") for i, t in enumerate(thresholds)],
    )
    overall = per_account.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(thresholds))],
        *[F.count_if(F.col("top") > F.lit(float(t))).alias(f"a{i}") for i, t in enumerate(thresholds)],
        *[F.coalesce(F.sum(f"v{i}"), F.lit(0)).cast(MONEY_SUM).alias(f"v{i}") for i in range(len(thresholds))],
    )
    rows = F.array(*[
        F.struct(
            F.lit(int(t)).cast("bigint").alias("threshold"),
            F.col(f"n{i}").cast("bigint").alias("alerts"),
            F.col(f"a{i}").cast("bigint").alias("accounts"),
            F.col(f"v{i}").alias("at_risk_volume"),
        )
        for i, t in enumerate(thresholds)
    ])
    return overall.select(F.inline(rows))


def window_total_quantiles(totals: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of window totals (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = totals.agg(F.percentile_approx("amount_sum", qs, accuracy).alias("est"))
    return est.select(
        F.inline(F.arrays_zip(qs.alias("quantile"), F.col("est").alias("amount_sum_approx")))
    ).select(
        F.col("quantile").cast("double"), F.col("amount_sum_approx").cast("double")
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of an account's alerts in back-to-back windows, one row per run.

    A run breaks where a window does not start at the previous one's end.
    The ordered scan is per account over alerts, of which an account has at
    most one per window, so a partition holds at most the number of windows
    in the span whatever the traffic.
    """
    w = Window.partitionBy("account_id").orderBy("window_start")
    starts = F.when(F.lag("window_end").over(w) == F.col("window_start"), 0).otherwise(1)
    marked = alerts.withColumn("_new", starts).withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy("account_id", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
    ).drop("_episode")


def window_of(col: str, size: str) -> F.Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``col``."""
    return F.window(col, size).start


def alert_drilldown(tx: DataFrame, threshold: float = DEFAULT_THRESHOLD, size: str = "1 minute",
                    time_col: str = "arrival") -> DataFrame:
    """The transactions behind every alert, one row per transaction.

    Windows are totalled first, which combines an account's traffic before the
    shuffle, and the few alerts are joined back to the transactions. Where they are
    small enough to broadcast, no transaction is shuffled; otherwise an account's busy
    minute is split like any skewed join key.
    """
    alerts = to_alerts(window_totals(tx, time_col, size), threshold).select("account_id", "window_start", "total_amount")
    keyed = tx.withColumn("window_start", window_of(time_col, size))
    return keyed.join(alerts, ["account_id", "window_start"]).select(
        "account_id", "window_start", "total_amount", "partition", "offset",
        "arrival", "transaction_id", "amount", "currency", "merchant_category",
    )


def mixed_currency_alerts(tx: DataFrame, threshold: float = DEFAULT_THRESHOLD, size: str = "1 minute") -> DataFrame:
    """Alerts whose window adds amounts in more than one currency value.

    Currencies are exact text; a null currency is a value of its own. The set
    of currencies per window is bounded by the distinct currency values,
    not by the window's traffic.
    """
    totals = window_totals(tx, size=size, extra={
        "currencies": F.array_sort(F.collect_set("currency")),
        "null_currency": F.max(F.col("currency").isNull()),
    })
    alerts = to_alerts(totals, threshold, keep=["currencies", "null_currency"])
    kinds = F.size("currencies") + F.col("null_currency").cast("int")
    return alerts.where(kinds > 1).select(
        "account_id", "window_start", "total_amount", "currencies", "null_currency"
    )


def straddling_bursts(
    tx: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    span: str = "60 seconds",
    size: str = "1 minute",
    bucket: str = "10 minutes",
) -> DataFrame:
    """Messages opening a burst over the threshold that no window alert covers.

    For a message ``m`` the burst is the same account's messages arriving in
    ``[arrival(m), arrival(m) + span)``; it escapes when neither the window
    holding ``m`` nor the next one raised an alert. Everything runs in one
    shuffle, partitioned by account and time bucket: rows of a bucket's first
    ``span`` are copied into the previous bucket as look-ahead context, so a
    hot account is split into one task per bucket at a cost of
    ``span / bucket`` extra rows. The window totals that decide the alerts are
    window aggregates over the same partitions (the next window of a bucket's
    last window is exactly its look-ahead), so the input is decoded once.
    """
    span_us = _seconds(span) * 1_000_000
    size_us = _seconds(size) * 1_000_000
    bucket_us = _seconds(bucket) * 1_000_000
    if span_us > size_us or bucket_us % size_us:
        raise ValueError("span must not exceed the window size, and buckets must hold whole windows")
    t = F.unix_micros("arrival")
    b = F.floor(t / F.lit(bucket_us))
    # Each row goes to its own bucket and, when it falls in its bucket's first
    # window, also to the previous bucket as look-ahead: one generator, so
    # the input is read once.
    copies = F.when(
        t - b * F.lit(bucket_us) < F.lit(size_us),
        F.array(F.struct(b.alias("_b"), F.lit(True).alias("_own")),
                F.struct((b - 1).alias("_b"), F.lit(False).alias("_own"))),
    ).otherwise(F.array(F.struct(b.alias("_b"), F.lit(True).alias("_own"))))
    rows_in = tx.select(
        "account_id", "partition", "offset", "arrival", F.coalesce("amount", F.lit(0.0)).alias("amount"),
        t.alias("_t"), F.floor(t / F.lit(size_us)).alias("_m"), F.inline(copies),
    )
    part = ["account_id", "_b"]
    # A sliding frame adds its rows anew for every message. Frames that only grow
    # are added to once per row, and two of them differ by what slid between.
    def between(of: Column, order: str, last: int) -> Column:
        frames = Window.partitionBy(*part).orderBy(order)
        before = F.coalesce(of.over(frames.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return of.over(frames.rangeBetween(Window.unboundedPreceding, last)) - before

    # Decimals, so that differences are exact. The bound is far beyond any total that is reported.
    exact = F.greatest(F.least("amount", F.lit(1e20)), F.lit(-1e20)).cast("decimal(31,10)")
    minute = Window.partitionBy(*part, "_m")
    alerted = round_cents(F.sum("amount").over(minute)) > F.lit(float(threshold))
    rows = (
        rows_in
        .select("*", exact.alias("_exact"), alerted.cast("int").alias("_alert"))
        .select("*", between(F.sum("_exact"), "_t", span_us - 1).cast("double").alias("_sum"),
                between(F.count(F.lit(1)), "_t", span_us - 1).alias("burst_count"),
                between(F.sum("_alert"), "_m", 1).alias("_covered"))
    )
    total = round_cents(F.col("_sum"))
    return rows.where(F.col("_own") & (total > F.lit(float(threshold))) & (F.col("_covered") == 0)).select(
        "account_id", "partition", "offset", "arrival",
        to_money(total).alias("burst_total"), F.col("burst_count").cast("bigint"),
    )


def late_under_watermark(tx: DataFrame, time_col: str = "event_time", delay: str = "0 seconds", bucket: str = "1 second") -> DataFrame:
    """Messages a stream reading in arrival order would drop as late.

    A message is late when its event time is more than ``delay`` before the
    greatest event time among messages that arrived before it (ordered by
    arrival, partition, offset). The running maximum is built from the
    maximum of every earlier arrival bucket (a table with one row per
    bucket) and an ordered scan within the message's own bucket.
    """
    bucket_us = _seconds(bucket) * 1_000_000
    delay_us = _seconds(delay) * 1_000_000 if delay.split()[0] != "0" else 0
    timed = tx.where(F.col(time_col).isNotNull()).select(
        "partition", "offset", "arrival", "account_id", F.col(time_col).alias("event_time"),
        F.floor(F.unix_micros("arrival") / F.lit(bucket_us)).alias("_b"),
    )
    # Both the per-bucket maxima and the ordered scan read this one shuffle,
    # which Spark reuses, so the input is decoded once. The maximum is taken
    # over a struct of every column the scan reads, so both branches read the
    # same columns and the two exchanges are identical.
    timed = timed.repartition("_b")
    latest = F.max(F.struct("event_time", "partition", "offset", "arrival", "account_id"))
    per_bucket = timed.groupBy("_b").agg(latest.event_time.alias("_bmax"))
    # Maxima of whole stretches first, so that no task orders every bucket of the span.
    per_bucket = per_bucket.withColumn("_s", F.floor(F.col("_b") / F.lit(86_400)))
    so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    stretches = per_bucket.groupBy("_s").agg(F.max("_bmax").alias("_smax")).select(
        "_s", F.max("_smax").over(so_far(Window.orderBy("_s"))).alias("_sbefore")
    )
    earlier = per_bucket.withColumn("_in", F.max("_bmax").over(so_far(Window.partitionBy("_s").orderBy("_b")))).join(
        stretches, "_s").select("_b", F.greatest("_sbefore", "_in").alias("_before"))
    order = Window.partitionBy("_b").orderBy("arrival", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = timed.withColumn("_inside", F.max("event_time").over(order)).join(earlier, "_b", "left")
    high = F.greatest(F.col("_before"), F.col("_inside"))
    lateness = (F.unix_micros(high) - F.unix_micros("event_time")) / F.lit(1e6)
    return seen.where(F.unix_micros("event_time") < F.unix_micros(high) - F.lit(delay_us)).select(
        "partition", "offset", "arrival", "account_id", "event_time",
        high.alias("max_event_time_before"), lateness.alias("lateness_seconds"),
    )
