"""Detection boundaries, rounding and the laws of window totals."""

import random

from pyspark.sql import functions as F

from ledgerwatch.operators.decode import decode_transactions
from ledgerwatch.operators.detect import detect_alerts, window_totals
from tests.helpers import payload, timed_messages

# Made-up transactions on the edges of the detection rules (one-minute windows, threshold 10,000).
BOUNDARY = [
    ("2026-02-21 10:00:00", payload("ACC-001", 6000.00)),
    ("2026-02-21 10:00:59.999", payload("ACC-001", 4000.01)),
    ("2026-02-21 10:00:10", payload("ACC-002", 6000.00)),
    ("2026-02-21 10:00:20", payload("ACC-002", 4000.00)),
    ("2026-02-21 10:00:59.999", payload("ACC-003", 6000.00)),
    ("2026-02-21 10:01:00", payload("ACC-003", 6000.00)),
    ("2026-02-21 10:01:05", payload("ACC-004", 15000.00)),
    ("2026-02-21 10:01:06", payload("ACC-004", -6000.00)),
    ("2026-02-21 10:01:10", payload("ACC-005", 10000.004)),
    ("2026-02-21 10:02:01", payload("ACC-001", 7000.00, currency="MYR")),
    ("2026-02-21 10:02:02", payload("ACC-001", 7000.00, currency="USD")),
    ("2026-02-21 10:02:30", payload("ACC-002", 5500.00, tid="same")),
    ("2026-02-21 10:02:30", payload("ACC-002", 5500.00, tid="same")),
    ("2026-02-21 10:03:00", payload("ACC-005", 10000.005)),
    ("2026-02-21 10:59:30", payload("ACC-003", 12000.00)),
    ("2026-02-21 10:59:31", payload("ACC-003", None)),
]

EXPECTED = {
    ("ACC-001", "10:00"): (10000.01, 2),
    ("ACC-001", "10:02"): (14000.00, 2),
    ("ACC-002", "10:02"): (11000.00, 2),
    ("ACC-003", "10:59"): (12000.00, 2),
}


def _alerts(spark, items, **kw):
    tx = decode_transactions(timed_messages(spark, items))
    return {
        (r["account_id"], r["window_start"].strftime("%H:%M")): (float(r["total_amount"]), r["transaction_count"])
        for r in detect_alerts(tx, **kw).collect()
    }


def test_boundaries(spark):
    assert _alerts(spark, BOUNDARY) == EXPECTED


def test_detected_at_is_window_end(spark):
    tx = decode_transactions(timed_messages(spark, BOUNDARY))
    rows = detect_alerts(tx).where("account_id = 'ACC-003'").collect()
    assert rows[0]["window_end"].strftime("%H:%M") == "11:00"
    assert all(r["detected_at"] == r["window_end"] for r in rows)


def test_counts_add_up_and_order_does_not_matter(spark):
    rng = random.Random(7)
    items = [(f"2026-02-21 10:{rng.randrange(0, 10):02d}:{rng.randrange(0, 60):02d}",
              payload(f"ACC-{rng.randrange(3)}", round(rng.uniform(-500, 9000), 2))) for _ in range(300)]
    shuffled = items[:]
    rng.shuffle(shuffled)
    a = window_totals(decode_transactions(timed_messages(spark, items)))
    b = window_totals(decode_transactions(timed_messages(spark, shuffled)))
    assert a.agg(F.sum("transaction_count")).first()[0] == 300
    ka = {(r[0], r[1]): (round(r[3], 6), r[4]) for r in a.collect()}
    kb = {(r[0], r[1]): (round(r[3], 6), r[4]) for r in b.collect()}
    assert ka == kb


def test_raising_the_threshold_only_removes_alerts(spark):
    low = _alerts(spark, BOUNDARY, threshold=5000.0)
    high = _alerts(spark, BOUNDARY, threshold=11000.0)
    assert set(high) <= set(low) and set(EXPECTED) <= set(low)


def test_batch_detection_has_one_exchange_and_no_python(spark):
    tx = decode_transactions(timed_messages(spark, BOUNDARY))
    plan = detect_alerts(tx)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    local = tx.sparkSession.createDataFrame(tx.collect(), tx.schema)
    plan2 = detect_alerts(local)._jdf.queryExecution().executedPlan().toString()
    assert plan2.count("Exchange hashpartitioning") == 1


def test_to_transactions_fills_id_time_and_currency(spark):
    from ledgerwatch.operators.events import to_transactions

    df = spark.createDataFrame([("A", 1.005), ("B", None)], "who string, amt double")
    rows = to_transactions(df, {"account_id": "who", "amount": "amt"}).collect()
    assert [r["amount"] for r in rows] == [1.0, None]
    assert all(len(r["transaction_id"]) == 36 and r["timestamp"] is not None and r["currency"] == "MYR" for r in rows)


def test_window_totals_scan_reads_only_payload_and_time(spark, data_root):
    import os

    from ledgerwatch.plans import topic

    df = topic.window_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "[value#" in scans[0] and "timestamp#" in scans[0] and "key#" not in scans[0]
    assert plan.count("parseJson") + plan.count("try_parse_json") == 1
