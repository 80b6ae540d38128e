"""Schemas of the records this library reads and writes."""

from pyspark.sql import types as T

# A message as the broker returns it (also the layout of a topic replay table).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The six transaction fields, as carried in payloads and landing lines.
TRANSACTION_FIELDS = (
    "transaction_id", "account_id", "amount", "currency", "merchant_category", "timestamp",
)

# A landed transaction: the payload fields, amount already a number.
LANDED = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# A typed transaction, as normalised tables and the lake hold it.
TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Ingestion-hour partition columns of the lake.
LAKE_PARTITIONS = ("year", "month", "day", "hour")

LAKE_ROW = T.StructType(
    list(TRANSACTION.fields)
    + [T.StructField(c, T.IntegerType()) for c in LAKE_PARTITIONS]
)

# An alert as detection emits it.
ALERT = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("detected_at", T.TimestampType()),
])

# A stored alert: the alert plus its row id.
STORED_ALERT = T.StructType([T.StructField("id", T.LongType())] + list(ALERT.fields))

ALERT_COLUMNS = tuple(f.name for f in ALERT.fields)
STORED_ALERT_COLUMNS = tuple(f.name for f in STORED_ALERT.fields)
ALERT_KEY = ("account_id", "window_start", "window_end")

# Money as the alert table stores it, and report sums of it.
MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
