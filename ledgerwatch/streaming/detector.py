"""The streaming fraud detector and the branches that share its source.

``alert_query`` is the stateful part: accepted transactions are unioned
with the flush rows, watermarked, summed per account and tumbling window
(a partial aggregate before the shuffle, state in the state store) and
emitted once per window in append mode, when the watermark passes the
window end. Each micro-batch of alerts goes to the alert store through an
idempotent append, so a restart from the checkpoint neither loses nor
repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.decode import accepted, classify_messages, fail_on_reject, rejected
from ledgerwatch.operators.detect import DEFAULT_THRESHOLD, DEFAULT_WINDOW, to_alerts, window_totals
from ledgerwatch.schemas import LANDED
from ledgerwatch.sinks.alert_store import AlertStore
from ledgerwatch.streaming.runner import count_metric, flush_source

#: How far behind the latest message others may come and still count.
DEFAULT_DELAY = "10 minutes"


def decoded_stream(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Classified messages of a stream; with ``on_error="fail"`` the query stops at the first reject."""
    classified = count_metric(classify_messages(messages), "messages_read")
    if on_error == "fail":
        return fail_on_reject(classified)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return classified


def window_alerts(
    tx: DataFrame,
    time_col: str = "arrival",
    size: str = DEFAULT_WINDOW,
    threshold: float = DEFAULT_THRESHOLD,
    delay: str = DEFAULT_DELAY,
    flush: DataFrame | None = None,
) -> DataFrame:
    """Streaming alerts: watermark, tumbling-window totals, threshold.

    ``flush`` is a stream of rows with no account and amount 0 that only
    moves event time forward; the threshold (which must not be negative)
    drops their windows. No filter on the account may follow the union:
    it would be pushed below the watermark and stop the flush.
    """
    if threshold < 0:
        raise ValueError("the threshold must not be negative when windows are flushed")
    rows = tx.select("account_id", "amount", F.col(time_col).alias("t")).where(F.col("t").isNotNull())
    if flush is not None:
        rows = rows.unionByName(flush)
    totals = window_totals(rows.withWatermark("t", delay), time_col="t", size=size)
    return count_metric(to_alerts(totals, threshold), "alerts_raised")


def alert_query(
    messages: DataFrame,
    store: AlertStore,
    checkpoint: str,
    *,
    time_col: str = "arrival",
    size: str = DEFAULT_WINDOW,
    threshold: float = DEFAULT_THRESHOLD,
    delay: str = DEFAULT_DELAY,
    on_error: str = "fail",
    flush_folder: str | None = None,
    name: str = "alerts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the detector: messages in, alerts appended to ``store``."""
    spark = messages.sparkSession
    tx = accepted(decoded_stream(messages, on_error))
    flush = flush_source(spark, flush_folder) if flush_folder else None
    alerts = window_alerts(tx, time_col, size, threshold, delay, flush)
    writer = (
        alerts.writeStream.outputMode("append")
        .foreachBatch(store.sink())
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def quarantine_query(messages: DataFrame, path: str, checkpoint: str, name: str = "quarantine") -> StreamingQuery:
    """Write every rejected message, with its reason and raw bytes, to a Parquet table."""
    rejects = rejected(decoded_stream(messages, "quarantine"))
    return (
        rejects.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def landing_lines(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """The six payload fields of every accepted message; a missing amount is 0.0."""
    tx = accepted(decoded_stream(messages, on_error))
    return count_metric(tx.select(*[F.col(f.name).cast(f.dataType) for f in LANDED.fields]), "lines_landed")


def landing_query(messages: DataFrame, path: str, checkpoint: str, on_error: str = "quarantine",
                  name: str = "landing") -> StreamingQuery:
    """Land every accepted transaction as JSON lines, one closed file per task and micro-batch.

    The file sink creates the folder, writes each file once under a unique
    name and commits it through its metadata log, so readers never see a
    file that is still being written; nulls are written as ``null``.
    """
    return (
        landing_lines(messages, on_error)
        .writeStream.format("json")
        .option("ignoreNullFields", "false")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder written by :func:`landing_query`, read back with its fixed schema."""
    return spark.read.schema(LANDED).json(path)


def window_seconds(size: str) -> int:
    """Length of a window such as '1 minute' or '24 hours' in seconds."""
    n, unit = size.split()
    return int(n) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def delay_of(delay: str) -> dt.timedelta:
    """A watermark delay such as '10 minutes' or '0 seconds'."""
    return dt.timedelta(seconds=0 if delay.split()[0] == "0" else window_seconds(delay))


def flush_margin(size: str, delay: str = DEFAULT_DELAY) -> dt.timedelta:
    """How far past the last event time a flush row must be to close its window."""
    return dt.timedelta(seconds=window_seconds(size) + 1) + delay_of(delay)
