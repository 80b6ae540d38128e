"""The alert table contract, identities, first copies, replay and merge."""

import decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import alerts as al
from ledgerwatch.schemas import ALERT, STORED_ALERT
from ledgerwatch.sinks.alert_store import AlertStore
from ledgerwatch.session import work_dir
from tests.helpers import ts

D = decimal.Decimal
W0, W1 = ts("2026-03-02 10:00:00"), ts("2026-03-02 10:01:00")


def _checked(spark, rows):
    df = spark.createDataFrame(
        rows, "id bigint, account_id string, total_amount double, transaction_count int, "
              "window_start timestamp, window_end timestamp, detected_at timestamp")
    return al.conform_alerts(df, on_error="quarantine")


def test_limits(spark):
    rows = [
        (1, "A" * 20, 9_999_999_999.99, 1, W0, W1, None),
        (2, "A" * 21, 1.0, 1, W0, W1, W1),
        (3, "B", 10_000_000_000.00, 1, W0, W1, W1),
        (4, None, 1.0, 1, W0, W1, W1),
        (5, "C", None, 1, W0, W1, W1),
        (6, "C", 1.0, None, W0, W1, W1),
        (7, "C", 1.0, 1, None, W1, W1),
        (8, "C", 1.0, 1, W0, None, W1),
    ]
    ok, bad = _checked(spark, rows)
    good = ok.collect()
    assert [r["id"] for r in good] == [1]
    assert good[0]["detected_at"] == W1 and good[0]["total_amount"] == D("9999999999.99")
    rules = {r["id"]: r["rule"] for r in bad.collect()}
    assert rules == {2: "account_id_too_long", 3: "total_amount_out_of_range", 4: "account_id_null",
                     5: "total_amount_null", 6: "transaction_count_null", 7: "window_start_null",
                     8: "window_end_null"}


def test_fail_mode(spark):
    df = spark.createDataFrame([(1, None, D("1.00"), 1, W0, W1, W1)], STORED_ALERT)
    ok, _ = al.conform_alerts(df)
    with pytest.raises(Exception) as err:
        ok.collect()
    assert "contract" in str(err.value)


def test_identity_is_equal_exactly_for_equal_keys(spark):
    rows = [(1, "A", 1.0, 1, W0, W1, W1), (2, "A", 2.0, 5, W0, W1, None), (3, "A ", 1.0, 1, W0, W1, W1),
            (4, "A", 1.0, 1, W1, ts("2026-03-02 10:02:00"), W1), (5, "1|A", 1.0, 1, W0, W1, W1)]
    ids = {r["id"]: r["alert_id"] for r in _checked(spark, rows)[0].collect()}
    assert ids[1] == ids[2] and len({ids[1], ids[3], ids[4], ids[5]}) == 4


def test_first_copies_keep_the_lowest_id(spark):
    rows = [(5, "A", D("1.00"), 1, W0, W1, W1), (2, "A", D("9.00"), 9, W0, W1, ts("2026-03-02 10:05:00")),
            (7, "B", D("1.00"), 1, W0, W1, W1)]
    got = {r["account_id"]: (r["id"], r["copies"]) for r in al.first_copies(spark.createDataFrame(rows, STORED_ALERT)).collect()}
    assert got == {"A": (2, 2), "B": (7, 1)}


def test_replayed_append_stores_nothing_twice(spark):
    store = AlertStore(spark, work_dir(spark, "test-store"))
    store.seed(spark.createDataFrame([(10, "A", D("20000.00"), 3, W0, W1, W1)], STORED_ALERT))
    new = spark.createDataFrame([("A", D("20000.00"), 3, W0, W1, W1), ("B", D("30000.00"), 4, W0, W1, W1)], ALERT)
    assert store.append(new) == 1
    assert store.append(new) == 0
    rows = store.read().orderBy("id").collect()
    assert [(r["id"], r["account_id"]) for r in rows] == [(10, "A"), (11, "B")]


def test_merge_updates_inserts_and_is_idempotent(spark):
    store = AlertStore(spark, work_dir(spark, "test-merge"))
    w2 = ts("2026-03-02 10:02:00")
    store.seed(spark.createDataFrame([
        (1, "A", D("1.00"), 1, W0, W1, W1), (2, "A", D("1.00"), 1, W0, W1, W1), (3, "C", D("5.00"), 1, W0, W1, W1),
    ], STORED_ALERT))
    computed = spark.createDataFrame([("A", D("20000.00"), 3, W0, W1, W1), ("B", D("30000.00"), 4, W1, w2, w2)], ALERT)
    store.merge(computed)
    first = sorted(tuple(r) for r in store.read().collect())
    assert [(r[0], r[1], r[2]) for r in first] == [(1, "A", D("20000.00")), (3, "C", D("5.00")), (4, "B", D("30000.00"))]
    store.merge(computed)
    assert sorted(tuple(r) for r in store.read().collect()) == first


def test_ids_are_dense_and_start_above(spark):
    from ledgerwatch.operators.ids import assign_ids

    df = spark.range(0, 1000, numPartitions=7)
    ids = sorted(r["id"] for r in assign_ids(df.withColumnRenamed("id", "x"), 41).collect())
    assert ids == list(range(42, 1042))
    assert assign_ids(df.withColumnRenamed("id", "x").where(F.lit(False)), 5).count() == 0


def test_store_quarantines_alerts_that_break_the_contract(spark):
    store = AlertStore(spark, work_dir(spark, "test-store-contract"), on_error="quarantine")
    alerts = spark.createDataFrame(
        [("A", 20000.0, 3, W0, W1, W1), ("B" * 21, 20000.0, 3, W0, W1, W1), ("C", 1e11, 3, W0, W1, W1)],
        "account_id string, total_amount double, transaction_count int, window_start timestamp, "
        "window_end timestamp, detected_at timestamp")
    assert store.append(alerts) == 1
    rules = sorted(r["rule"] for r in spark.read.parquet(store.rejected_path).collect())
    assert rules == ["account_id_too_long", "total_amount_out_of_range"]
    with pytest.raises(Exception):
        AlertStore(spark, work_dir(spark, "test-store-fail")).append(alerts)


def test_job_stops_at_a_violation_or_reports_it(spark, tmp_path):
    from ledgerwatch.plans.alert_store import conform_alerts

    root, rejects = str(tmp_path), str(tmp_path / "rejects")
    spark.createDataFrame([(1, "A", D("1.00"), 1, W0, W1, W1), (2, None, D("1.00"), 1, W0, W1, W1)],
                          STORED_ALERT).write.parquet(f"{root}/alert_rows.parquet")
    with pytest.raises(Exception, match="contract"):
        conform_alerts(spark, root).collect()
    with pytest.raises(ValueError):
        conform_alerts(spark, root, "quarantine")
    assert [r["id"] for r in conform_alerts(spark, root, "quarantine", rejects).collect()] == [1]
    assert [(r["id"], r["rule"]) for r in spark.read.parquet(rejects).collect()] == [(2, "account_id_null")]


def test_backfill_stores_only_new_windows(spark, tmp_path):
    from ledgerwatch.plans.lake import lake_alert_backfill
    from ledgerwatch.schemas import LAKE_ROW

    root = str(tmp_path)
    spark.createDataFrame([
        ("t1", "A", 20000.0, "MYR", "retail", W0, 2026, 3, 2, 10), ("t2", "B", 30000.0, "MYR", "retail", W0, 2026, 3, 2, 10),
    ], LAKE_ROW).write.parquet(f"{root}/lake_transactions.parquet")
    store = AlertStore(spark, work_dir(spark, "test-backfill"))
    store.seed(spark.createDataFrame([(10, "A", D("20000.00"), 1, W0, W1, W1)], STORED_ALERT))
    for _ in range(2):
        assert sorted(r["account_id"] for r in lake_alert_backfill(spark, root, store).collect()) == ["A", "B"]
        assert sorted((r["id"], r["account_id"]) for r in store.read().collect()) == [(10, "A"), (11, "B")]
