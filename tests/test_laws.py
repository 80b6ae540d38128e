"""Queries without an exact answer: estimates within their error, brute-force agreement."""

import math
import os

from pyspark.sql import functions as F

from ledgerwatch.plans import alert_store, lake, topic
from ledgerwatch.operators.decode import decode_transactions
from ledgerwatch.operators.window_analysis import late_under_watermark
from tests.helpers import payload, timed_messages


def test_approx_accounts_by_hour_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    est = {r[0]: r[1] for r in alert_store.approx_accounts_flagged_by_hour(spark, root).collect()}
    exact = {r[0]: r[1] for r in alert_store.stored_alerts(spark, root).groupBy(
        F.date_trunc("hour", "detected_at")).agg(F.count_distinct("account_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(round(0.05 * exact[k]), 0) for k in exact)


def test_approx_active_accounts_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    est = {r[0]: r[1] for r in topic.approx_active_accounts_by_day(spark, root).collect()}
    exact = {r[0]: r[1] for r in topic.accepted_transactions(spark, root).groupBy(
        F.to_date("arrival")).agg(F.count_distinct("account_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sums = sorted(r[0] for r in topic.window_totals(spark, root).select("amount_sum").collect())
    n = len(sums)
    for q, v in topic.approx_window_total_quantiles(spark, root).collect():
        lo = min(max(math.floor((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert sums[lo - 1] <= v <= sums[hi - 1], q


def _brute_force_late(rows):
    rows = sorted(rows, key=lambda r: (r["arrival"], r["partition"], r["offset"]))
    best, late = None, {}
    for r in rows:
        if best is not None and r["event_time"] < best:
            late[(r["partition"], r["offset"])] = (best - r["event_time"]).total_seconds()
        best = r["event_time"] if best is None or r["event_time"] > best else best
    return late


def test_watermark_lateness_matches_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    tx = topic.accepted_transactions(spark, root).where("event_time IS NOT NULL")
    want = _brute_force_late(tx.select("partition", "offset", "arrival", "event_time").collect())
    got = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in topic.watermark_dropped_rows(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_watermark_lateness_on_ties_and_buckets(spark):
    # Made-up arrivals: equal arrival times, a row late across a bucket edge, an early row.
    items = [
        ("2026-02-21 10:00:00.500", payload(when="2026-02-21T10:00:00Z")),
        ("2026-02-21 10:00:00.900", payload(when="2026-02-21T09:59:59Z")),
        ("2026-02-21 10:00:01.100", payload(when="2026-02-21T09:59:58Z")),
        ("2026-02-21 10:00:01.100", payload(when="2026-02-21T10:00:05Z")),
        ("2026-02-21 10:00:03.000", payload(when="2026-02-21T10:00:05Z")),
    ]
    tx = decode_transactions(timed_messages(spark, items))
    got = sorted((r["offset"], r["lateness_seconds"]) for r in late_under_watermark(tx).collect())
    # Offsets 2 and 3 arrive together; offset 3 sits in partition 0 and so
    # comes first, which makes offset 2 late against its 10:00:05.
    assert got == [(1, 1.0), (2, 7.0)]


def test_keyed_messages_carry_every_lake_row(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    msgs = lake.keyed_messages(spark, root)
    parsed = msgs.select(F.from_json(F.col("value").cast("string"),
                                     "transaction_id string, account_id string, amount double, timestamp string").alias("v"),
                         F.col("key").cast("string").alias("k"))
    lake_rows = lake.lake_rows(spark, root)
    assert parsed.count() == lake_rows.count()
    assert parsed.where(~F.col("k").eqNullSafe(F.col("v.account_id"))).count() == 0
    a = parsed.select("v.transaction_id", "v.amount", F.col("v.timestamp").cast("timestamp").alias("t"))
    b = lake_rows.select("transaction_id", "amount", F.col("timestamp").alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
