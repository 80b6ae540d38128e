"""Activity before each transaction, and the time from a transaction to its alert, worked out by hand."""

import datetime as dt
import random

import pytest

from ledgerwatch.operators.velocity import account_velocity, alert_latency, earlier_activity
from ledgerwatch.schemas import LAKE_ROW, STORED_ALERT
from tests.helpers import ts


def _rows(spark, items):
    return spark.createDataFrame([(t, a, x, "MYR", "retail", ts(at) if isinstance(at, str) else at, 2026, 3, 9, 0) for t, a, x, at in items], LAKE_ROW)


def test_look_back_includes_its_bound_and_no_equal_instant(spark):
    """Made-up transactions on both sides of the 24 hours, at one instant, and uploaded twice."""
    rows = _rows(spark, [
        ("a", "A", 1.0, "2026-03-04 09:59:59.999999"), ("b", "A", 2.0, "2026-03-04 10:00:00"), ("b", "A", 2.0, "2026-03-04 10:00:00"),
        ("c", "A", None, "2026-03-05 09:50:00"), ("d", "A", -0.5, "2026-03-05 10:00:00"), ("e", "A", 7.0, "2026-03-05 10:00:00"),
        ("f", "A", 9.0, "2026-04-01 00:00:00"), ("g", "B", 5.0, "2026-03-05 09:55:00"), ("h", None, 5.0, "2026-03-05 09:55:00"), ("i", "A", 5.0, None),
    ])
    got = {r.transaction_id: (r.prior_count, r.prior_amount, r.seconds_since_previous) for r in account_velocity(rows).collect()}
    assert got == {
        "a": (0, 0.0, None), "b": (1, 1.0, 0.000001), "c": (2, 3.0, 85800.0), "d": (2, 2.0, 600.0), "e": (2, 2.0, 600.0),
        "f": (0, 0.0, 26.0 * 86400 + 14 * 3600), "g": (0, 0.0, None),
    }


def test_velocity_equals_a_scan_of_all_earlier_rows(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 1)
    items = [(f"t{k}", "A", float(rng.randrange(-50, 100)), start + dt.timedelta(seconds=rng.randrange(0, 20_000) * 10)) for k in range(800)]
    day = dt.timedelta(hours=2)
    want = {}
    for t, _, _, at in items:
        before = [(x, other) for _, _, x, other in items if at - day <= other < at]
        want[t] = (len(before), sum(x for x, _ in before))
    got = {r.transaction_id: (r.prior_count, r.prior_amount) for r in account_velocity(_rows(spark, items), 7200).collect()}
    assert got == want
    with pytest.raises(ValueError):
        earlier_activity(_rows(spark, items), 7201)


def test_a_transaction_in_two_windows_makes_two_pairs(spark):
    """Made-up alerts: overlapping windows over a bucket's edge, and a copy stored later under a new id."""
    alert = lambda i, a, start, end, stored: (i, a, None, 1, ts(f"2026-03-05 {start}"), ts(f"2026-03-05 {end}"), ts(f"2026-03-05 {stored}"))
    alerts = spark.createDataFrame([
        alert(1, "A", "10:09:00", "10:11:00", "10:11:02"), alert(2, "A", "10:10:00", "10:11:00", "10:11:30"),
        alert(3, "A", "10:09:00", "10:11:00", "12:00:00"), alert(4, "B", "10:10:00", "10:11:00", "10:12:00"),
    ], STORED_ALERT)
    rows = _rows(spark, [("a", "A", 1.0, "2026-03-05 10:10:30"), ("b", "A", 1.0, "2026-03-05 10:11:00"), ("c", "A", 1.0, "2026-03-05 10:09:00")])
    got = [tuple(r) for r in alert_latency(rows, alerts).collect()]
    assert got == [(ts("2026-03-05 10:00:00"), 3, 2, (32 + 60 + 122) / 3, 122.0)]
