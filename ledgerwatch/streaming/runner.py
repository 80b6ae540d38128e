"""Running streaming queries to completion and closing their last windows.

Event-time windows close when the watermark passes their end, and the
watermark only moves when rows arrive. When input stops, a *flush row*
(no account, amount 0, time just past the last window) is appended to a
control folder that the query reads as a second file source; the
threshold filters its own empty window out. Flush rows are never counted
as input of the topic.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ledgerwatch import fs

FLUSH = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("t", T.TimestampType()),
])


def flush_source(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of flush rows appended to ``folder`` (created when missing)."""
    fs.mkdirs(spark, folder)
    return spark.readStream.schema(FLUSH).parquet(folder)


def append_flush_row(spark: SparkSession, folder: str, t: dt.datetime) -> None:
    spark.createDataFrame([(None, 0.0, t)], FLUSH).coalesce(1).write.mode("append").parquet(folder)


def parse_progress_time(ts: str) -> dt.datetime:
    """A time from streaming progress (ISO-8601 with 'Z') as a naive UTC datetime."""
    return dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other checkpoint's batches have."""
    return f"{json.loads(fs.read_text(spark, f'{checkpoint}/metadata'))['id']}-batch-{batch_id:012d}"


def latest_event_time(query: StreamingQuery, delay: dt.timedelta = dt.timedelta(0)) -> dt.datetime | None:
    """Greatest event time in the query's recent progress.

    The watermark stands ``delay`` behind the greatest event time of all runs.
    """
    best = None
    for p in query.recentProgress:
        et = p.eventTime or {}
        for k in ("max", "watermark"):
            if et.get(k):
                v = parse_progress_time(et[k])
                if v.year > 1970:
                    v += delay if k == "watermark" else dt.timedelta(0)
                    best = v if best is None else max(best, v)
    return best


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def flush_windows(spark: SparkSession, query: StreamingQuery, folder: str, past: dt.timedelta,
                  read_before: Callable[[], dt.datetime | None] = lambda: None) -> None:
    """Close every window still open: one flush row past the last event time.

    Its batch moves the watermark; the engine then runs a batch without data
    under the new watermark, which emits the windows it closed, before
    ``processAllAvailable`` returns. After a flush the watermark stands at the
    flush time, so a later restart must not bring rows older than it.

    A query that was started again and got no new rows reports no event time; then
    ``read_before`` gives that of the rows read earlier.
    """
    last = latest_event_time(query, past) or read_before()
    if last is None:
        return
    append_flush_row(spark, folder, last + past)
    query.processAllAvailable()


def event_time_of_checkpoint(spark: SparkSession, checkpoint: str, delay: dt.timedelta) -> dt.datetime | None:
    """Greatest event time of a query's earlier runs, from the watermark of its last planned batch."""
    batches = [n for n in fs.list_names(spark, f"{checkpoint}/offsets") if n.isdigit()]
    if not batches:
        return None
    lines = fs.read_text(spark, f"{checkpoint}/offsets/{max(batches, key=int)}").split("\n")
    millis = json.loads(lines[1])["batchWatermarkMs"]
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis) + delay if millis else None


def close_idle_windows(spark: SparkSession, query: StreamingQuery, checkpoint: str, folder: str, past: dt.timedelta,
                       delay: dt.timedelta, flushed: dt.datetime | None = None, now: dt.datetime | None = None) -> dt.datetime | None:
    """Close the last windows of a running query once its topic has been idle for long enough.

    Call it again and again with what it returned before. Nothing happens while
    messages wait to be read, or until the clock is ``past`` the latest one; so a
    message that arrives later is never late. One flush row ends an idle time. A query
    that was stopped before its flush gets it after its restart.
    """
    if query.status["isDataAvailable"]:
        return flushed
    if flushed is None and fs.list_files(spark, folder, "*.parquet"):
        flushed = spark.read.schema(FLUSH).parquet(folder).agg(F.max("t")).first()[0]
    last = latest_event_time(query, delay) or event_time_of_checkpoint(spark, checkpoint, delay)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if last is None or (flushed and last <= flushed) or now < last + past:
        return flushed
    append_flush_row(spark, folder, last + past)
    return last + past


class MetricTotals(StreamingQueryListener):
    """Sums the observed metrics of every progress event, per query name and metric."""

    def __init__(self):
        self.totals: dict[tuple[str, str], float] = {}
        self.input_rows: dict[str, int] = {}
        self.last_batch: dict[str, int] = {}
        self.dropped_late: dict[str, int] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        name = p.name or str(p.id)
        for metric, row in (p.observedMetrics or {}).items():
            for field, value in row.asDict().items():
                key = (name, f"{metric}.{field}")
                self.totals[key] = self.totals.get(key, 0) + (value or 0)
        self.input_rows[name] = self.input_rows.get(name, 0) + int(p.numInputRows or 0)
        self.last_batch[name] = max(self.last_batch.get(name, -1), p.batchId)
        for op in p.stateOperators or []:
            self.dropped_late[name] = self.dropped_late.get(name, 0) + int(op.numRowsDroppedByWatermark or 0)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def wait_for(self, query: StreamingQuery, timeout_seconds: float = 30.0) -> None:
        """Wait until the listener has received the query's last progress event."""
        import time

        # An idle query reports its next batch too, but sends no progress event for it.
        executed = [p for p in query.recentProgress if "addBatch" in (p.durationMs or {})]
        if not executed:
            return
        last = executed[-1]
        name = query.name or str(query.id)
        deadline = time.time() + timeout_seconds
        while time.time() < deadline:
            if self.last_batch.get(name, -1) >= last.batchId:
                return
            time.sleep(0.1)
        raise TimeoutError(f"no progress event of batch {last.batchId} of {name} within {timeout_seconds:g} s")

    def get(self, query_name: str, metric: str) -> float:
        return self.totals.get((query_name, metric), 0)


def with_state_partitions(job):
    """Run a streaming job with one shuffle (and state) partition per core.

    A query fixes its number of state partitions when it first starts, from
    ``spark.sql.shuffle.partitions``; the session default (often 200) would
    give every micro-batch hundreds of nearly empty state tasks. The caller's
    setting is restored when the job returns.
    """
    import functools

    @functools.wraps(job)
    def run(spark, *args, **kwargs):
        key = "spark.sql.shuffle.partitions"
        before = spark.conf.get(key)
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(key, before)

    return run


def count_metric(df: DataFrame, name: str) -> DataFrame:
    """Observe the number of rows passing this point under ``name.rows``."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))
