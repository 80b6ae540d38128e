"""Command-line jobs, for ``spark-submit`` or ``python -m ledgerwatch``.

``detect``  run the streaming detector on a Kafka topic until stopped: alerts
            to the alert store, every accepted transaction to the landing
            folder, rejects to the quarantine table, counts per hour to the
            metrics table.
``sync``    landing-to-lake runs (settled files, ledger, commit protocol): one, or
            one every so many seconds until stopped.
``metrics`` print what the detector has read and raised per hour.
``report``  print the hourly dashboard rows and headline from the alert store.
"""

from __future__ import annotations

import argparse
import time
from itertools import count

from pyspark.sql import SparkSession


def _detect(spark: SparkSession, args) -> None:
    from ledgerwatch.sinks.alert_store import AlertStore, AlertTable
    from ledgerwatch.sources.topic import read_topic
    from ledgerwatch.streaming import detector as det
    from ledgerwatch.streaming.metrics import LateRows, MeteredStore, MetricsTable, message_counts_query
    from ledgerwatch.streaming.processing_time import processing_time_alerts
    from ledgerwatch.streaming.runner import close_idle_windows

    root = args.work.rstrip("/")
    store = AlertTable(args.database) if args.database else AlertStore(spark, f"{root}/alerts", args.on_error)
    trigger = {"processingTime": args.trigger}
    metrics = MetricsTable(spark, f"{root}/metrics")
    spark.streams.addListener(LateRows(metrics))
    checkpoint = f"{root}/checkpoints/{'clock-alerts' if args.clock == 'processing' else 'alerts'}"
    store = MeteredStore(store, metrics, checkpoint)
    messages = read_topic(spark, args.brokers, args.topic, args.starting)
    if args.clock == "processing":
        alerts = processing_time_alerts(messages, args.window, args.threshold, args.on_error)
        first = (alerts.writeStream.outputMode("append").foreachBatch(store.sink()).queryName("alerts")
                 .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    else:
        first = det.alert_query(messages, store, checkpoint, threshold=args.threshold,
                                size=args.window, delay=args.delay, on_error=args.on_error,
                                flush_folder=f"{root}/flush", trigger=trigger)
    queries = [
        first,
        det.landing_query(read_topic(spark, args.brokers, args.topic, args.starting), f"{root}/landing",
                          f"{root}/checkpoints/landing"),
        message_counts_query(read_topic(spark, args.brokers, args.topic, args.starting), metrics,
                             f"{root}/checkpoints/message-counts", trigger=trigger),
    ]
    if args.on_error == "quarantine":
        queries.append(det.quarantine_query(read_topic(spark, args.brokers, args.topic, args.starting),
                                            f"{root}/quarantine", f"{root}/checkpoints/quarantine"))
    flushed = None
    while not spark.streams.awaitAnyTermination(10):
        if args.clock == "arrival":
            flushed = close_idle_windows(spark, first, checkpoint, f"{root}/flush", det.flush_margin(args.window, args.delay),
                                         det.delay_of(args.delay), flushed)


def _sync(spark: SparkSession, args) -> None:
    from ledgerwatch.sinks.landing_sync import sync_landing

    for run in count(1):
        report = sync_landing(spark, args.landing, args.lake, args.ledger, idle_seconds=args.idle, pattern=args.pattern)
        print(f"rows written: {report.rows_written}")
        report.converted.show(truncate=False)
        report.withheld.show(truncate=False)
        if not args.every or run == args.runs:
            break
        time.sleep(args.every)


def _import(spark: SparkSession, args) -> None:
    from ledgerwatch.sinks.legacy_import import import_legacy_lake

    print(f"files imported: {import_legacy_lake(spark, args.source, args.lake, args.ledger)}")


def _metrics(spark: SparkSession, args) -> None:
    from ledgerwatch.streaming.metrics import MetricsTable

    table = MetricsTable(spark, f"{args.work.rstrip('/')}/metrics")
    hours = table.by_hour().orderBy("hour_start")
    hours.show(max(hours.count(), 1), truncate=False)
    table.dropped_late().agg({"rows_dropped_late": "sum"}).show()


def _report(spark: SparkSession, args) -> None:
    from ledgerwatch.operators.reports import hourly_dashboard
    from ledgerwatch.sinks.alert_store import AlertStore

    rows, totals = hourly_dashboard(AlertStore(spark, args.alerts).read(), args.as_of)
    totals.show(truncate=False)
    rows.show(args.rows or max(rows.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("detect")
    d.add_argument("--brokers", required=True)
    d.add_argument("--topic", default="transactions")
    d.add_argument("--starting", default="earliest")
    d.add_argument("--work", required=True, help="shared folder for the store, landing and checkpoints")
    d.add_argument("--threshold", type=float, default=10_000.0)
    d.add_argument("--window", default="1 minute")
    d.add_argument("--delay", default="10 minutes", help="how late a message may come and still count")
    d.add_argument("--on-error", default="fail", choices=["fail", "quarantine"])
    d.add_argument("--trigger", default="10 seconds")
    d.add_argument("--clock", default="arrival", choices=["arrival", "processing"],
                   help="windows of arrival at the topic, or of processing, which close while the topic is idle")
    d.add_argument("--database", help="JDBC URL of the database whose table fraud_alerts takes the alerts")
    s = sub.add_parser("sync")
    s.add_argument("--landing", required=True)
    s.add_argument("--lake", required=True)
    s.add_argument("--ledger", required=True)
    s.add_argument("--idle", type=int, default=10)
    s.add_argument("--every", type=float, help="seconds between runs; without it there is one run")
    s.add_argument("--runs", type=int, help="stop after so many runs; by default never")
    s.add_argument("--pattern", default="*.jsonl", help="files to take; '*.json' for those that detect lands")
    i = sub.add_parser("import")
    i.add_argument("--source", required=True, help="an older lake with folders YYYY/MM/DD/HH")
    i.add_argument("--lake", required=True)
    i.add_argument("--ledger", required=True, help="folder that records imported files; not that of sync")
    m = sub.add_parser("metrics")
    m.add_argument("--work", required=True, help="the folder given to detect")
    r = sub.add_parser("report")
    r.add_argument("--alerts", required=True, help="root folder of the alert store")
    r.add_argument("--as-of", default=None)
    r.add_argument("--rows", type=int, default=None, help="accounts to print; all by default")
    args = parser.parse_args(argv)

    from ledgerwatch.session import configure

    spark = configure(SparkSession.builder.appName(f"ledgerwatch-{args.command}").getOrCreate())
    {"detect": _detect, "sync": _sync, "import": _import, "metrics": _metrics, "report": _report}[args.command](spark, args)


if __name__ == "__main__":
    main()
