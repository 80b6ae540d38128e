"""Bursts across a window's edge, worked out by hand."""

from ledgerwatch.operators.decode import decode_transactions
from ledgerwatch.operators.window_analysis import straddling_bursts
from tests.helpers import payload, timed_messages


def test_bursts_that_no_alert_covers(spark):
    """Made-up messages on both sides of a minute's end, one pair of them across a ten-minute edge."""
    items = [
        ("2026-02-21 10:09:30", payload("A", 6000.0)),  # 12,000.50 within 60 s, in no one minute
        ("2026-02-21 10:10:29.999", payload("A", 6000.5)),
        ("2026-02-21 10:01:30", payload("B", 6000.0)),  # the other half comes at exactly 60 s: no burst
        ("2026-02-21 10:02:30", payload("B", 6000.0)),
        ("2026-02-21 10:01:40", payload("C", 9000.0)),  # the next minute has an alert
        ("2026-02-21 10:02:10", payload("C", 10000.5)),
        ("2026-02-21 10:03:40", payload("D", 9000.0)),  # a refund takes it back to 10,000
        ("2026-02-21 10:04:10", payload("D", 2000.0)),
        ("2026-02-21 10:04:10", payload("D", -1000.0)),
        ("2026-02-21 10:05:10", payload("E", 1e300)),  # no later sum suffers
        ("2026-02-21 10:07:40", payload("E", 5000.0)),
        ("2026-02-21 10:08:20", payload("E", 5000.01)),
    ]
    got = straddling_bursts(decode_transactions(timed_messages(spark, items))).collect()
    assert sorted((r.account_id, r.offset, float(r.burst_total), r.burst_count) for r in got) == [
        ("A", 0, 12000.5, 2), ("E", 10, 10000.01, 2)]
