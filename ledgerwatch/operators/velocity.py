"""How active an account was in the time before each of its transactions.

The look-back is cut into buckets of time. What a transaction at instant t sees is the
end of the bucket that holds the start of its look-back, the whole buckets in
between, and the beginning of its own bucket. The first and the last come from
running sums within one account's bucket, the middle from one total per account and
bucket. So a hot account spreads over as many tasks as it has buckets, and sums never
reach beyond the look-back, which keeps them exact to the last digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerwatch.operators.lake import distinct_transactions

BUCKET_SECONDS = 600
DAY_SECONDS = 86_400


def _bucket(micros: str | Column) -> Column:
    return F.floor(micros / F.lit(BUCKET_SECONDS * 1_000_000)).cast("bigint")


def _total(name: str, over) -> Column:
    return F.coalesce(F.sum(name).over(over), F.lit(0))


def earlier_activity(rows: DataFrame, look_back_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per account and instant: rows, amount and time since the latest of its earlier instants.

    ``rows`` has ``account_id``, ``timestamp`` and ``amount``, the first two never
    null. Returns ``account_id``, ``timestamp``, ``prior_count`` and ``prior_amount``
    (rows of strictly earlier instants, at most ``look_back_seconds`` before, a null
    amount adding nothing) and ``seconds_since_previous`` (null for the first
    instant). The look-back must be a multiple of the bucket length.
    """
    if look_back_seconds % BUCKET_SECONDS:
        raise ValueError(f"the look-back must be a multiple of {BUCKET_SECONDS} seconds")
    buckets = look_back_seconds // BUCKET_SECONDS
    instants = rows.groupBy("account_id", F.unix_micros("timestamp").alias("t")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )
    # Each instant also asks, at the start of its look-back, for what follows there.
    ends = F.array(
        F.struct(F.col("t").alias("at"), F.lit(1).alias("real"), F.col("n").alias("n"), F.col("amount").alias("amount")),
        F.struct((F.col("t") - look_back_seconds * 1_000_000).alias("at"), F.lit(0).alias("real"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("amount")),
    )
    points = instants.select("account_id", "t", F.inline(ends)).withColumn("bucket", _bucket(F.col("at")))
    within = Window.partitionBy("account_id", "bucket")
    before = within.orderBy("at", "real").rowsBetween(Window.unboundedPreceding, -1)
    # From the bucket's end back to the asking instant, rows at that very instant included.
    after = within.orderBy(F.desc("at"), F.desc("real")).rowsBetween(Window.unboundedPreceding, -1)
    real = F.col("real") == 1
    seen = points.select(
        "account_id", "t", "bucket", "real",
        F.when(real, _total("n", before)).otherwise(_total("n", after)).alias("n"),
        F.when(real, _total("amount", before)).otherwise(_total("amount", after)).alias("amount"),
        F.when(real, F.max(F.when(real, F.col("at"))).over(before)).alias("previous"),
    )
    totals = instants.groupBy("account_id", _bucket(F.col("t")).alias("bucket")).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("t").alias("last")
    )
    by_bucket = Window.partitionBy("account_id").orderBy("bucket")
    between = by_bucket.rangeBetween(-buckets + 1, -1)
    carried = totals.select(
        "account_id", "bucket",
        _total("n", between).alias("carried_n"), _total("amount", between).alias("carried_amount"),
        F.lag("last").over(by_bucket).alias("carried_last"),
    )
    parts = seen.join(carried.withColumn("real", F.lit(1)), ["account_id", "bucket", "real"], "left")
    micros = F.col("t") - F.max(F.coalesce("previous", "carried_last"))
    return parts.groupBy("account_id", "t").agg(
        F.sum(F.col("n") + F.coalesce("carried_n", F.lit(0))).alias("prior_count"),
        F.sum(F.col("amount") + F.coalesce("carried_amount", F.lit(0.0))).alias("prior_amount"),
        (micros / 1_000_000).alias("seconds_since_previous"),
    ).withColumn("timestamp", F.timestamp_micros("t")).drop("t")


def account_velocity(lake: DataFrame, look_back_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every distinct transaction of the lake with its account's activity before it.

    Rows without an account or a time are left out. Adds the columns of
    :func:`earlier_activity`; transactions at one instant don't count for each other.
    """
    rows = distinct_transactions(lake).where(F.col("account_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.join(earlier_activity(rows, look_back_seconds), ["account_id", "timestamp"]).select(
        *rows.columns, "prior_count", "prior_amount", "seconds_since_previous"
    )


def alert_latency(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per hour of transaction time: how long until the alert on a transaction's window was stored.

    A distinct transaction pairs with each alert of its account whose window holds it;
    of stored copies of an alert the one with the lowest id counts. Both sides are
    joined by account and bucket of time, an alert standing in every bucket that its
    window touches, so no task holds a whole account. Returns ``hour_start``,
    ``transactions`` (pairs), ``alerts``, ``mean_latency_seconds`` and
    ``max_latency_seconds``.
    """
    key = ["account_id", "window_start", "window_end"]
    first = alerts.groupBy(*key).agg(F.min_by("detected_at", "id").alias("detected_at"), F.min("id").alias("id"))
    last = F.greatest(_bucket(F.unix_micros("window_end") - 1), _bucket(F.unix_micros("window_start")))
    spread = first.withColumn("bucket", F.explode(F.sequence(_bucket(F.unix_micros("window_start")), last)))
    rows = distinct_transactions(transactions).where("account_id is not null and timestamp is not null")
    rows = rows.select("account_id", "timestamp", _bucket(F.unix_micros("timestamp")).alias("bucket"))
    pairs = rows.join(spread, ["account_id", "bucket"]).where("timestamp >= window_start and timestamp < window_end")
    latency = (F.unix_micros("detected_at") - F.unix_micros("timestamp")) / 1_000_000
    # Counting per alert first keeps the distinct count a plain one.
    per_alert = pairs.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "id").agg(
        F.count("*").alias("n"), F.sum(latency).alias("total"), F.max(latency).alias("longest")
    )
    return per_alert.groupBy("hour_start").agg(
        F.sum("n").alias("transactions"),
        F.count("*").alias("alerts"),
        (F.sum("total") / F.sum("n")).alias("mean_latency_seconds"),
        F.max("longest").alias("max_latency_seconds"),
    )
