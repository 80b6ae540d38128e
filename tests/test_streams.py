"""Streaming detection: restarts, late rows, idle flushes and fan-out."""

import datetime as dt
import time

from ledgerwatch.operators.decode import decode_transactions
from ledgerwatch.operators.detect import detect_alerts
from ledgerwatch.plans.streams import run_detector, stream_alerts_processing_time
from ledgerwatch.session import work_dir
from ledgerwatch.sinks.alert_store import AlertStore
from ledgerwatch.sources.topic import stream_topic_files
from ledgerwatch.streaming import detector as det
from ledgerwatch.streaming.processing_time import processing_time_alerts
from ledgerwatch.streaming.runner import flush_windows
from tests.helpers import payload, timed_messages

# Made-up traffic: three accounts over five minutes, written in three files.
def _traffic():
    items = []
    for minute in range(5):
        for second in (5, 25, 45):
            for acc, amt in (("ACC-1", 4000.0), ("ACC-2", 2500.0), ("ACC-3", 3500.25)):
                items.append((f"2026-02-21 10:{minute:02d}:{second:02d}", payload(acc, amt)))
    return items


def _keys(df):
    return sorted((r["account_id"], r["window_start"], float(r["total_amount"]), r["transaction_count"])
                  for r in df.collect())


def test_restart_loses_and_repeats_nothing(spark):
    work = work_dir(spark, "test-restart")
    items = _traffic()
    parts = [items[:15], items[15:30], items[30:]]
    source = f"{work}/topic"
    store = AlertStore(spark, f"{work}/alerts")

    def run(flush):
        q = det.alert_query(stream_topic_files(spark, source), store, f"{work}/ck", on_error="quarantine",
                            flush_folder=f"{work}/flush")
        try:
            q.processAllAvailable()
            if flush:
                flush_windows(spark, q, f"{work}/flush", det.flush_margin("1 minute"))
        finally:
            q.stop()

    timed_messages(spark, parts[0]).write.mode("append").parquet(source)
    run(False)
    for p in parts[1:]:
        timed_messages(spark, p).write.mode("append").parquet(source)
    run(True)
    run(True)
    batch = detect_alerts(decode_transactions(timed_messages(spark, items)))
    stored = store.read()
    assert _keys(stored) == _keys(batch)
    assert stored.groupBy("account_id", "window_start").count().where("count > 1").count() == 0


def test_event_time_late_row_is_dropped(spark):
    work = work_dir(spark, "test-late")
    source, store = f"{work}/topic", AlertStore(spark, f"{work}/alerts")

    def run(items, flush):
        timed_messages(spark, items).write.mode("append").parquet(source)
        q = det.alert_query(stream_topic_files(spark, source), store, f"{work}/ck", time_col="event_time",
                            on_error="quarantine", threshold=10000.0, delay="0 seconds")
        try:
            q.processAllAvailable()
            return [p.stateOperators[0].numRowsDroppedByWatermark for p in q.recentProgress if p.stateOperators]
        finally:
            q.stop()

    big = lambda when: payload("ACC-1", 20000.0, when=when)
    run([("2026-02-21 10:00:10", big("2026-02-21T10:00:10Z")), ("2026-02-21 10:01:10", big("2026-02-21T10:01:10Z"))], False)
    assert [r["window_start"].strftime("%H:%M") for r in store.read().collect()] == ["10:00"]
    dropped = run([("2026-02-21 10:05:00", big("2026-02-21T10:00:20Z")),
                   ("2026-02-21 10:06:00", payload("ACC-9", 0.0, when="2026-02-21T12:00:00Z"))], False)
    got = sorted((r["window_start"].strftime("%H:%M"), r["transaction_count"]) for r in store.read().collect())
    assert got == [("10:00", 1), ("10:01", 1)]
    assert sum(dropped) >= 1


def test_processing_time_window_closes_while_idle(spark):
    work = work_dir(spark, "test-processing")
    source = f"{work}/topic"
    timed_messages(spark, [("2026-02-21 10:00:00", payload("ACC-1", 20000.0))]).write.parquet(source)
    store = AlertStore(spark, f"{work}/alerts")
    q = (processing_time_alerts(stream_topic_files(spark, source), size="1 second")
         .writeStream.outputMode("append").foreachBatch(store.sink())
         .option("checkpointLocation", f"{work}/ck").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and store.read().count() == 0:
            time.sleep(1)
    finally:
        q.stop()
    rows = store.read().collect()
    assert len(rows) == 1 and rows[0]["account_id"] == "ACC-1" and float(rows[0]["total_amount"]) == 20000.0


def test_processing_time_backlog_beyond_the_usual_total(spark):
    # Made-up amounts: read at once, they add up to more than decimal(12,2) holds.
    root = work_dir(spark, "test-backlog")
    items = [("2026-02-21 10:00:00", payload("ACC-1", 9e9)), ("2026-02-21 11:00:00", payload("ACC-1", 9e9)),
             ("2026-02-21 12:00:00", payload("ACC-2", 5.0))]
    timed_messages(spark, items).coalesce(1).write.parquet(f"{root}/tx_messages.parquet")
    rows = stream_alerts_processing_time(spark, root, size="2 seconds").collect()
    assert [(r["account_id"], str(r["total_amount"]), r["transaction_count"]) for r in rows] == [("ACC-1", "18000000000.00", 2)]


def test_landing_branch_writes_every_accepted_row_with_nulls(spark):
    work = work_dir(spark, "test-landing-sink")
    source = f"{work}/topic"
    items = [("2026-02-21 10:00:00", payload("ACC-1", None, currency=None)),
             ("2026-02-21 10:00:01", payload("ACC-2", 5.5)), ("2026-02-21 10:00:02", "{bad")]
    timed_messages(spark, items).write.parquet(source)
    q = det.landing_query(stream_topic_files(spark, source), f"{work}/landing", f"{work}/ck")
    q.processAllAvailable()
    q.stop()
    text = spark.read.text(f"{work}/landing").collect()
    assert len(text) == 2
    assert all('"currency":' in r["value"] for r in text)
    landed = sorted((r["account_id"], r["amount"], r["currency"]) for r in det.read_landed(spark, f"{work}/landing").collect())
    assert landed == [("ACC-1", 0.0, None), ("ACC-2", 5.5, "MYR")]


def test_windows_stay_open_between_runs_and_files_may_come_out_of_order(spark):
    """Made-up messages: a minute's amounts arrive over two runs, then a file from an earlier minute."""
    work = work_dir(spark, "test-resume")
    source = f"{work}/topic"

    def run(items, ended):
        timed_messages(spark, items).coalesce(1).write.mode("append").parquet(source)
        return run_detector(spark, source, f"{work}/job", input_ended=ended, land=False, max_files_per_trigger=1).store.read()

    run([("2026-02-21 10:03:05", payload("ACC-1", 6000.0))], False)
    run([("2026-02-21 10:03:40", payload("ACC-1", 6000.0))], False)
    run([("2026-02-21 10:01:00", payload("ACC-2", 11000.0))], False)
    # An amount that no alert row can hold is set aside and does not stop the stream.
    stored = run([("2026-02-21 10:04:00", payload("ACC-3", 2e10)), ("2026-02-21 10:04:01", payload("ACC-4", 12000.0))], True)
    assert sorted((r.account_id, float(r.total_amount)) for r in stored.collect()) == [
        ("ACC-1", 12000.0), ("ACC-2", 11000.0), ("ACC-4", 12000.0),
    ]


def test_a_restart_without_new_messages_closes_the_last_windows(spark):
    work = work_dir(spark, "test-late-flush")
    timed_messages(spark, [("2026-02-21 10:00:05", payload("ACC-1", 11000.0))]).write.parquet(f"{work}/topic")
    run = lambda ended: run_detector(spark, f"{work}/topic", f"{work}/job", input_ended=ended, land=False).store.read().count()
    assert run(False) == 0
    assert run(True) == 1


def test_an_idle_topic_closes_its_last_window_once(spark):
    """Made-up message: its window closes by the clock, also after a restart, and not before."""
    from ledgerwatch.sinks.alert_store import AlertStore
    from ledgerwatch.streaming.runner import close_idle_windows

    work = work_dir(spark, "test-idle")
    timed_messages(spark, [("2026-02-21 10:00:05", payload("ACC-1", 11000.0))]).write.parquet(f"{work}/topic")
    store, files = AlertStore(spark, f"{work}/alerts"), []
    margin, delay = det.flush_margin("1 minute"), det.delay_of(det.DEFAULT_DELAY)
    for clock, stored in (("10:11:00", 0), ("10:11:06", 1), ("10:30:00", 1)):
        query = det.alert_query(stream_topic_files(spark, f"{work}/topic"), store, f"{work}/ck", flush_folder=f"{work}/flush")
        try:
            query.processAllAvailable()
            flushed, now = None, dt.datetime.fromisoformat(f"2026-02-21 {clock}")
            for _ in range(2):
                flushed = close_idle_windows(spark, query, f"{work}/ck", f"{work}/flush", margin, delay, flushed, now)
                query.processAllAvailable()
        finally:
            query.stop()
        assert store.read().count() == stored
        files.append(spark.read.parquet(f"{work}/flush").count() if flushed else 0)
    assert files == [0, 1, 1]


def test_metrics_outlive_a_restart_and_count_a_repeated_batch_once(spark):
    """Made-up messages: one too late to count, one reject, and alerts in two hours."""
    from ledgerwatch.streaming.metrics import MetricsTable

    work = work_dir(spark, "test-metrics")
    metrics = MetricsTable(spark, f"{work}/metrics")
    assert metrics.by_hour().count() == 0 and metrics.dropped_late().count() == 0

    def run(items, first, ended):
        timed_messages(spark, items, first_offset=first).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        run_detector(spark, f"{work}/topic", f"{work}/job", input_ended=ended, land=False, metrics=metrics)

    run([("2026-02-21 10:58:05", payload("ACC-1", 11000.0)), ("2026-02-21 10:59:05", payload("ACC-1", 12000.0))], 0, False)
    run([("2026-02-21 11:30:00", "{bad"), ("2026-02-21 11:30:01", payload("ACC-2", 5.0))], 2, False)
    run([("2026-02-21 10:00:00", payload("ACC-3", 99999.0))], 4, True)
    metrics.add(metrics.by_hour(), "again")
    metrics.add(metrics.by_hour(), "again")
    got = {r.hour_start.hour: tuple(r)[1:] for r in metrics.by_hour().collect()}
    assert {h: tuple(float(x) for x in row) for h, row in got.items()} == {
        10: (6, 6, 2, 22000.0), 11: (4, 2, 2, 24000.0),
    }
    late = MetricsTable(spark, f"{work}/metrics").dropped_late().collect()
    assert len(late) == 1 and late[0].rows_dropped_late > 0
