"""Streaming jobs over the transaction topic, each run until the topic is read.

The topic is replayed from its table as a file stream in the broker's
message layout (in production :func:`ledgerwatch.sources.topic.read_topic`
gives the same frame from a broker). Each job works in a fresh folder under
the session's checkpoint root, runs its queries until everything present
has been processed, closes the last windows where it has any, and returns
what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerwatch.operators.decode import accepted, classify_messages
from ledgerwatch.schemas import ALERT_COLUMNS, MESSAGE, MONEY_SUM
from ledgerwatch.session import configure, table_path, work_dir
from ledgerwatch.sinks.alert_store import AlertStore
from ledgerwatch.sinks.lake import read_lake
from ledgerwatch.sinks.landing_sync import SyncReport, sync_landing
from ledgerwatch.sources.topic import stream_topic_files
from ledgerwatch.streaming import detector as det
from ledgerwatch.streaming.exposure import exposure_query, read_summary
from ledgerwatch.streaming.metrics import LateRows, MeteredStore, MetricsTable, message_counts_query
from ledgerwatch.streaming.processing_time import processing_time_alerts, wait_until_closed
from ledgerwatch.streaming.runner import (
    MetricTotals, flush_windows, run_to_end, with_state_partitions,
)
from ledgerwatch.streaming.topic_copies import bronze_query, lake_rows_query, partition_counts_query

TOPIC_TABLE = "tx_messages"


def _start(spark: SparkSession, root: str, name: str):
    configure(spark)
    return work_dir(spark, name), table_path(root, TOPIC_TABLE)


def _last_time(spark: SparkSession, topic_path: str, time_col: str) -> dt.datetime | None:
    """Greatest arrival or payload time of the topic's accepted transactions."""
    tx = accepted(classify_messages(spark.read.schema(MESSAGE).parquet(topic_path)))
    last = tx.agg(F.date_format(F.max(time_col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]
    return dt.datetime.fromisoformat(last) if last else None


@dataclass
class DetectorRun:
    """The alert store a detector run wrote to, and the run's metrics."""

    store: AlertStore
    messages_read: int
    alerts_raised: int
    rows_dropped_late: int


def run_detector(spark: SparkSession, topic_path: str, work: str, *, time_col: str = "arrival",
                 size: str = "1 minute", delay: str = det.DEFAULT_DELAY, on_error: str = "quarantine", input_ended: bool = True,
                 land: bool = True, max_files_per_trigger: int | None = None, metrics: MetricsTable | None = None) -> DetectorRun:
    """Run the detector with its quarantine and landing branches until the topic is read.

    Each branch has its own checkpoint under ``work``; rerunning with the
    same ``work`` resumes from the checkpoints. Metrics are summed from every
    progress event of the alert query. Windows still filling are closed only if
    ``input_ended``: pass False when a later run is to go on with the topic.
    ``metrics`` takes the counts of every batch as it ends.
    """
    store = AlertStore(spark, f"{work}/alerts", on_error)
    listener = MetricTotals()
    late = LateRows(metrics) if metrics else None
    for each in filter(None, (listener, late)):
        spark.streams.addListener(each)
    name = f"alerts-{work.rstrip('/').rpartition('/')[2]}"
    alerts = det.alert_query(
        stream_topic_files(spark, topic_path, max_files_per_trigger),
        MeteredStore(store, metrics, f"{work}/checkpoints/alerts") if metrics else store, f"{work}/checkpoints/alerts",
        time_col=time_col, size=size, delay=delay, on_error=on_error, flush_folder=f"{work}/flush", name=name,
    )
    branches = []
    if metrics:
        branches.append(message_counts_query(stream_topic_files(spark, topic_path, max_files_per_trigger), metrics,
                                             f"{work}/checkpoints/message-counts", name=f"counts-{name}"))
    if on_error == "quarantine":
        branches.append(det.quarantine_query(stream_topic_files(spark, topic_path, max_files_per_trigger),
                                             f"{work}/quarantine", f"{work}/checkpoints/quarantine",
                                             name=f"quarantine-{name}"))
    if land:
        branches.append(det.landing_query(stream_topic_files(spark, topic_path, max_files_per_trigger),
                                          f"{work}/landing", f"{work}/checkpoints/landing",
                                          name=f"landing-{name}"))
    try:
        alerts.processAllAvailable()
        if input_ended:
            flush_windows(spark, alerts, f"{work}/flush", det.flush_margin(size, delay),
                          lambda: _last_time(spark, topic_path, time_col))
        for q in branches:
            q.processAllAvailable()
    finally:
        alerts.stop()
        for q in branches:
            q.stop()
        listener.wait_for(alerts)
        for each in filter(None, (listener, late)):
            spark.streams.removeListener(each)
    return DetectorRun(
        store=store,
        messages_read=int(listener.get(name, "messages_read.rows")),
        alerts_raised=int(listener.get(name, "alerts_raised.rows")),
        rows_dropped_late=int(listener.dropped_late.get(name, 0)),
    )


@with_state_partitions
def fraud_detector_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic, store an alert per account and one-minute arrival window over 10,000,
    land every accepted transaction and quarantine rejects; return the alert store."""
    work, topic = _start(spark, root, "fraud-detector")
    return run_detector(spark, topic, work).store.read().select(*ALERT_COLUMNS)


@with_state_partitions
def landing_zone_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Land every accepted transaction as JSON lines; return the landing folder read back."""
    work, topic = _start(spark, root, "landing-sink")
    run_to_end(det.landing_query(stream_topic_files(spark, topic), f"{work}/landing", f"{work}/checkpoints/landing"))
    return det.read_landed(spark, f"{work}/landing")


@with_state_partitions
def stream_alerts_event_time(spark: SparkSession, root: str, delay: str = "24 hours") -> DataFrame:
    """Alerts on one-minute windows of payload time with a watermark, flushed at the end of input."""
    work, topic = _start(spark, root, "event-time-alerts")
    run = run_detector(spark, topic, work, time_col="event_time", delay=delay, land=False)
    return run.store.read().select(*ALERT_COLUMNS)


@with_state_partitions
def topic_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Copy the raw topic into a bronze table partitioned by arrival date; return it read back."""
    work, topic = _start(spark, root, "bronze")
    run_to_end(bronze_query(stream_topic_files(spark, topic), f"{work}/bronze", f"{work}/checkpoints/bronze"))
    return spark.read.parquet(f"{work}/bronze").select(
        "partition", "offset", "key", "value", "arrival", "arrival_date"
    )


@with_state_partitions
def topic_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Decode the topic straight into the lake, partitioned by hour of arrival; return it read back."""
    work, topic = _start(spark, root, "topic-lake")
    run_to_end(lake_rows_query(stream_topic_files(spark, topic), f"{work}/lake", f"{work}/checkpoints/lake"))
    return read_lake(spark, f"{work}/lake")


def carry_to_lake(spark: SparkSession, topic_path: str, work: str, ingested_at=None,
                  max_files_per_trigger: int | None = None) -> SyncReport:
    """Land what is new in the topic, then convert what has landed; returns the sync's report.

    The landing stream remembers in its checkpoint which messages it has landed, and
    in its commit log which files are complete. The sync takes exactly those, without
    waiting for them to settle, and remembers them in its ledger. So either half can
    stop anywhere: the next call goes on, and every message is in the lake once.
    """
    run_to_end(det.landing_query(stream_topic_files(spark, topic_path, max_files_per_trigger), f"{work}/landing",
                                 f"{work}/checkpoints/landing"))
    return sync_landing(spark, f"{work}/landing", f"{work}/lake", f"{work}/ledger", ingested_at=ingested_at,
                        idle_seconds=0, pattern="*.json")


@with_state_partitions
def topic_landing_lake_job(spark: SparkSession, root: str, ingested_at: str = "2026-03-09 00:05:00") -> DataFrame:
    """Carry the topic through the landing directory into the lake; return the lake read back."""
    work, topic = _start(spark, root, "landing-lake")
    carry_to_lake(spark, topic, work, ingested_at)
    return read_lake(spark, f"{work}/lake")


@with_state_partitions
def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole topic as a restartable stream and count messages per partition."""
    work, topic = _start(spark, root, "read-topic")
    run_to_end(partition_counts_query(stream_topic_files(spark, topic), f"{work}/partitions",
                                      f"{work}/checkpoints/partitions"))
    return spark.read.parquet(f"{work}/partitions")


@with_state_partitions
def stream_account_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Run the detector and, beside it, keep an at-risk summary per account that follows its alerts."""
    work, topic = _start(spark, root, "exposure")
    summary = exposure_query(spark, AlertStore(spark, f"{work}/alerts").path, f"{work}/summary", f"{work}/checkpoints/exposure")
    try:
        run_detector(spark, topic, work, land=False)
    finally:
        run_to_end(summary)
    return read_summary(spark, f"{work}/summary")


@with_state_partitions
def stream_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the detector, restart it once, and return its metrics table per hour."""
    work, topic = _start(spark, root, "metrics")
    metrics = MetricsTable(spark, f"{work}/metrics")
    run_detector(spark, topic, work, land=False, input_ended=False, metrics=metrics)
    run_detector(spark, topic, work, land=False, metrics=metrics)
    return metrics.by_hour()


@with_state_partitions
def stream_fanout_counts(spark: SparkSession, root: str) -> DataFrame:
    """One topic stream feeding the alert and the landing branch; rows read and written per branch."""
    work, topic = _start(spark, root, "fanout")
    listener = MetricTotals()
    spark.streams.addListener(listener)
    try:
        source = stream_topic_files(spark, topic)
        store = AlertStore(spark, f"{work}/alerts")
        alerts = det.alert_query(source, store, f"{work}/checkpoints/alerts", on_error="quarantine",
                                 flush_folder=f"{work}/flush", name=f"alerts-{work[-12:]}")
        landing = det.landing_query(source, f"{work}/landing", f"{work}/checkpoints/landing",
                                    name=f"landing-{work[-12:]}")
        try:
            alerts.processAllAvailable()
            flush_windows(spark, alerts, f"{work}/flush", det.flush_margin("1 minute"))
            landing.processAllAvailable()
        finally:
            alerts.stop()
            landing.stop()
        listener.wait_for(alerts)
        listener.wait_for(landing)
    finally:
        spark.streams.removeListener(listener)
    rows = [
        ("alerts", int(listener.get(alerts.name, "messages_read.rows")),
         int(listener.get(alerts.name, "alerts_raised.rows"))),
        ("landing", int(listener.get(landing.name, "messages_read.rows")),
         int(listener.get(landing.name, "lines_landed.rows"))),
    ]
    return spark.createDataFrame(rows, "branch string, input_rows bigint, output_rows bigint")


@with_state_partitions
def stream_alerts_processing_time(spark: SparkSession, root: str, size: str = "1 minute",
                                  timeout_seconds: float = 600.0) -> DataFrame:
    """Alerts on windows of processing time, closed by heartbeats; returns the alerts of the run."""
    work, topic = _start(spark, root, "processing-time")
    store = AlertStore(spark, f"{work}/alerts", money=MONEY_SUM)
    query = (
        processing_time_alerts(stream_topic_files(spark, topic), size=size)
        .writeStream.outputMode("append")
        .foreachBatch(store.sink())
        .option("checkpointLocation", f"{work}/checkpoints/alerts")
        .start()
    )
    try:
        wait_until_closed(query, size, timeout_seconds)
    finally:
        query.stop()
    return store.read().select(*ALERT_COLUMNS)
