"""The hourly report, headline totals, counts and display text."""

import datetime as dt
import decimal

from ledgerwatch.operators import reports as rp
from ledgerwatch.schemas import STORED_ALERT
from tests.helpers import ts

D = decimal.Decimal


def _alerts(spark):
    # Made-up stored alerts: the four alerts of the detection boundary cases.
    rows = [
        (1, "ACC-001", D("10000.01"), 2, ts("2026-02-21 10:00:00"), ts("2026-02-21 10:01:00"), ts("2026-02-21 10:01:00")),
        (2, "ACC-001", D("14000.00"), 2, ts("2026-02-21 10:02:00"), ts("2026-02-21 10:03:00"), ts("2026-02-21 10:03:00")),
        (3, "ACC-002", D("11000.00"), 2, ts("2026-02-21 10:02:00"), ts("2026-02-21 10:03:00"), ts("2026-02-21 10:03:00")),
        (4, "ACC-003", D("12000.00"), 2, ts("2026-02-21 10:59:00"), ts("2026-02-21 11:00:00"), ts("2026-02-21 11:00:00")),
    ]
    return spark.createDataFrame(rows, STORED_ALERT)


def _report(spark, as_of):
    rows, totals = rp.hourly_dashboard(_alerts(spark), as_of)
    return [tuple(r)[:5] for r in rows.collect()], tuple(totals.first())


def test_report_at_half_past_ten_has_no_upper_bound(spark):
    rows, totals = _report(spark, "2026-02-21 10:30:00")
    assert [r[0] for r in rows] == ["ACC-001", "ACC-003", "ACC-002"]
    assert rows[0][1:4] == (2, D("24000.01"), 4)
    assert totals == (D("47000.01"), 4, 3)


def test_report_after_eleven(spark):
    rows, totals = _report(spark, "2026-02-21 11:15:00")
    assert rows == [("ACC-003", 1, D("12000.00"), 2, ts("2026-02-21 11:00:00"))]
    assert totals == (D("12000.00"), 1, 1)


def test_empty_report_has_zero_totals(spark):
    rows, totals = _report(spark, "2026-02-21 12:00:00")
    assert rows == [] and totals == (D("0.00"), 0, 0)


def test_display_text(spark):
    summary = spark.createDataFrame(
        [("ACC-9", 1, D("1234567.80"), 3, dt.datetime(2026, 3, 8, 12, 5, 9, 123456))],
        "account_id string, alert_count bigint, at_risk_volume decimal(22,2), total_transactions bigint, "
        "last_detected timestamp",
    )
    r = rp.with_display_columns(summary, "2026-03-08 12:30:00").first()
    assert r["at_risk_text"] == "MYR 1,234,567.80"
    assert r["last_seen_text"] == "2026-03-08 12:05:09"
    assert r["report_hour"] == "2026-03-08 12:00 UTC"


def test_sample_headline_adds_up(spark):
    # The published sample dashboard: three accounts with 2, 3 and 1 alerts.
    rows = [("ACC-1", D("9225.00")), ("ACC-1", D("9225.00")), ("ACC-2", D("5623.58")), ("ACC-2", D("5623.58")),
            ("ACC-2", D("5623.59")), ("ACC-3", D("10000.00"))]
    df = spark.createDataFrame(rows, "account_id string, total_amount decimal(12,2)")
    assert tuple(rp.headline_totals(df).first()) == (D("45320.75"), 6, 3)


def test_alert_counts_and_top(spark):
    counts = {r[0]: r[1] for r in rp.alert_counts(_alerts(spark)).collect()}
    assert counts == {"ACC-001": 2, "ACC-002": 1, "ACC-003": 1}
    top = rp.top_exposure(_alerts(spark), 2).collect()
    assert [(r["rank"], r["account_id"]) for r in top] == [(1, "ACC-001"), (2, "ACC-003")]
