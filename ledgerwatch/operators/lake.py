"""Lake operators: de-duplication, per-partition measures, backfill and messages.

Lake rows can repeat: a file uploaded again lands in a later ingestion hour,
and a doubly written file repeats rows within one. Both kinds are removed
with aggregates (``dropDuplicates`` and ``min`` over a struct), which combine
map-side, so a hot account or transaction id never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.functions.codec import transaction_json
from ledgerwatch.functions.instants import format_instant
from ledgerwatch.operators.detect import DEFAULT_THRESHOLD, DEFAULT_WINDOW, detect_alerts
from ledgerwatch.schemas import LAKE_PARTITIONS, TRANSACTION_FIELDS


def distinct_transactions(lake: DataFrame) -> DataFrame:
    """Rows equal in all six transaction columns once, whatever their ingestion hour.

    Nulls compare equal to nulls, as grouping does.
    """
    return lake.select(*TRANSACTION_FIELDS).dropDuplicates(list(TRANSACTION_FIELDS))


def daily_account_totals(lake: DataFrame) -> DataFrame:
    """Per account and UTC day of transaction time: distinct rows and their volume."""
    kept = distinct_transactions(lake).where(
        F.col("account_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return kept.groupBy("account_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
    )


def partition_start(cols=LAKE_PARTITIONS) -> Column:
    """The ingestion hour of a lake row as a UTC timestamp."""
    y, m, d, h = (F.col(c) for c in cols)
    return F.make_timestamp(y, m, d, h, F.lit(0), F.lit(0), F.lit("UTC"))


def hourly_volume(lake: DataFrame) -> DataFrame:
    """Per ingestion partition: rows, distinct transactions, volume and time range."""
    return lake.groupBy(*LAKE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("amount").alias("amount_sum"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def ingest_lag(lake: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per ingestion partition: rows, timed rows, rows ingested over ``late_after`` late, the oldest time."""
    start = partition_start()
    late = F.col("timestamp") < start - F.expr(f"INTERVAL {late_after}")
    return lake.groupBy(*LAKE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("timestamp").alias("timed"),
        F.count_if(late).alias("late_rows"),
        F.min("timestamp").alias("oldest"),
    ).select(*LAKE_PARTITIONS, start.alias("partition_start"), "rows", "timed", "late_rows", "oldest")


def backfill_alerts(lake: DataFrame, threshold: float = DEFAULT_THRESHOLD, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Threshold alerts rebuilt from the lake on transaction time.

    Rows are de-duplicated as in :func:`distinct_transactions`; rows without
    an account or a time are left out; a null amount counts as 0.
    """
    kept = distinct_transactions(lake).where(
        F.col("account_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return detect_alerts(kept, time_col="timestamp", size=size, threshold=threshold)


def first_ingestion(lake: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest ingestion hour wins.

    Remaining ties go to the smallest timestamp, amount, account, currency and
    category, nulls last. Rows without a transaction id are all kept.
    """
    hour = partition_start()

    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]

    order = [hour.alias("_h")]
    for c in ("timestamp", "amount", "account_id", "currency", "merchant_category"):
        order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    keep = [F.col(c).alias(f"_k_{c}") for c in (*TRANSACTION_FIELDS, *LAKE_PARTITIONS) if c != "transaction_id"]
    with_id = lake.where(F.col("transaction_id").isNotNull())
    best = with_id.groupBy("transaction_id").agg(F.min(F.struct(*order, *keep)).alias("_best"))
    chosen = best.select(
        "transaction_id",
        *[F.col(f"_best._k_{c}").alias(c) for c in (*TRANSACTION_FIELDS, *LAKE_PARTITIONS) if c != "transaction_id"],
    ).select(*TRANSACTION_FIELDS, *LAKE_PARTITIONS)
    without_id = lake.where(F.col("transaction_id").isNull()).select(*TRANSACTION_FIELDS, *LAKE_PARTITIONS)
    return chosen.unionByName(without_id)


def to_messages(tx: DataFrame) -> DataFrame:
    """Keyed topic messages: key is the account's UTF-8 bytes, value the JSON record.

    The value has exactly the six transaction keys with nulls written as
    null; the time is ISO-8601 UTC ending in 'Z'.
    """
    value = transaction_json({"timestamp": format_instant(F.col("timestamp"))})
    return tx.select(
        F.encode("account_id", "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def topic_lake_coverage(tx: DataFrame, lake: DataFrame) -> DataFrame:
    """Per UTC day of arrival: accepted messages, those with an id, and how many reached the lake.

    Lake transaction ids are made distinct first (an aggregate), then joined
    to the messages on the id; both sides shuffle on the id, so no account or
    day gathers in one task.
    """
    ids = lake.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().withColumn(
        "_in_lake", F.lit(True)
    )
    joined = tx.select("transaction_id", "arrival").join(ids, "transaction_id", "left")
    has_id = F.col("transaction_id").isNotNull()
    return joined.groupBy(F.to_date("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(has_id).alias("with_id"),
        F.count_if(has_id & F.col("_in_lake").isNotNull()).alias("in_lake"),
        F.count_if(has_id & F.col("_in_lake").isNull()).alias("missing_from_lake"),
    )


def missing_from_lake(tx: DataFrame, lake: DataFrame) -> DataFrame:
    """The first accepted message of every transaction id that no lake row has, as a lake row without its hour.

    Ids are compared exactly. Messages without an id are left out, as nothing tells
    whether they landed.
    """
    known = lake.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    lost = tx.where(F.col("transaction_id").isNotNull()).join(known, "transaction_id", "left_anti")
    row = F.struct("account_id", "amount", "currency", "merchant_category", F.col("event_time").alias("timestamp"))
    first = lost.groupBy("transaction_id").agg(F.min_by(row, F.struct("arrival", "partition", "offset")).alias("row"))
    return first.select("transaction_id", "row.*").select(*TRANSACTION_FIELDS)
