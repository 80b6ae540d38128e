"""Alerts on windows of processing time, as a wall-clock detector raises them.

Rows are stamped with the micro-batch time and unioned with a ``rate``
source of heartbeat rows (no account, amount 0), so windows close on time
even while the topic is idle. All rows of one micro-batch share a stamp, so a
backlog read at once adds up in one window. Totals are therefore ``MONEY_SUM``,
which holds more than the usual ``MONEY`` of an alert.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.decode import accepted
from ledgerwatch.operators.detect import DEFAULT_THRESHOLD, DEFAULT_WINDOW, to_alerts, window_totals
from ledgerwatch.schemas import MONEY_SUM
from ledgerwatch.streaming.detector import decoded_stream, window_seconds
from ledgerwatch.streaming.runner import count_metric, parse_progress_time


def heartbeats(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """A ``rate`` stream of rows that only carry the passage of time."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select(
        F.lit(None).cast("string").alias("account_id"), F.lit(0.0).alias("amount")
    )


def processing_time_alerts(
    messages: DataFrame,
    size: str = DEFAULT_WINDOW,
    threshold: float = DEFAULT_THRESHOLD,
    on_error: str = "quarantine",
    heartbeat_rows_per_second: int = 1,
) -> DataFrame:
    """Threshold alerts over tumbling windows of processing time."""
    if threshold < 0:
        raise ValueError("the threshold must not be negative: it removes the heartbeat windows")
    spark = messages.sparkSession
    tx = accepted(decoded_stream(messages, on_error)).select("account_id", "amount")
    rows = tx.unionByName(heartbeats(spark, heartbeat_rows_per_second)).withColumn("t", F.current_timestamp())
    totals = window_totals(rows.withWatermark("t", "0 seconds"), time_col="t", size=size)
    return count_metric(to_alerts(totals, threshold, money=MONEY_SUM), "alerts_raised")


def wait_until_closed(query: StreamingQuery, size: str = DEFAULT_WINDOW, timeout_seconds: float = 600.0) -> None:
    """Wait until the topic is read and every window with its rows is closed and stored.

    Heartbeats never end, so the query may never be without new data. The topic is
    read once a batch finds nothing new in any other source. That batch's watermark is
    the latest stamp before it. ``timeout_seconds`` counts from there.
    """
    end = deadline = None
    while deadline is None or time.time() < deadline:
        if not query.isActive:
            query.awaitTermination()  # raises what stopped the query
            raise RuntimeError("the query was stopped before its windows closed")
        for batch in query.recentProgress:
            if "addBatch" not in batch.durationMs:
                continue
            mark = parse_progress_time(batch.eventTime["watermark"])
            topic = [s for s in batch.sources if not s.description.startswith("Rate")]
            if end is None and all(s.startOffset == s.endOffset for s in topic):
                width = dt.timedelta(seconds=window_seconds(size))
                epoch = dt.datetime(1970, 1, 1)
                # No row came before the first batch, whose watermark is the epoch.
                end = epoch + ((mark - epoch) // width + 1) * width if mark > epoch else epoch
                deadline = time.time() + timeout_seconds
            if end is not None and mark >= end:
                return
        time.sleep(0.5)
    raise TimeoutError(f"windows up to {end} were still open after {timeout_seconds:g} s")
