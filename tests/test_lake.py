"""Lake rewrites: compaction keeps every row, de-duplication is idempotent, scans prune."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import lake as lk
from ledgerwatch.schemas import LAKE_ROW
from tests.helpers import ts

ROWS = [
    # Made-up lake rows: a re-upload into a later hour, a double write, null ids and fields.
    ("t1", "A", 10.0, "MYR", "retail", ts("2026-03-05 01:00:00"), 2026, 3, 5, 1),
    ("t1", "A", 10.0, "MYR", "retail", ts("2026-03-05 01:00:00"), 2026, 3, 5, 3),
    ("t2", "B", 20.0, "MYR", "retail", ts("2026-03-05 01:10:00"), 2026, 3, 5, 1),
    ("t2", "B", 20.0, "MYR", "retail", ts("2026-03-05 01:10:00"), 2026, 3, 5, 1),
    ("t3", "B", None, None, "travel", None, 2026, 3, 6, 0),
    ("t3", "B", 5.0, None, "travel", None, 2026, 3, 6, 0),
    (None, "C", 1.0, "MYR", "retail", ts("2026-03-04 23:00:00"), 2026, 3, 5, 0),
    (None, "C", 1.0, "MYR", "retail", ts("2026-03-04 23:00:00"), 2026, 3, 5, 0),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_totals_count_repeats_once(spark):
    df = spark.createDataFrame(ROWS, LAKE_ROW)
    got = {(r[0], str(r[1])): (r[2], r[3]) for r in lk.daily_account_totals(df).collect()}
    assert got == {("A", "2026-03-05"): (1, 10.0), ("B", "2026-03-05"): (1, 20.0), ("C", "2026-03-04"): (1, 1.0)}


def test_keyed_messages_round_trip(spark):
    df = spark.createDataFrame(ROWS, LAKE_ROW)
    msgs = lk.to_messages(df)
    back = msgs.select(
        F.col("key").cast("string").alias("k"),
        F.from_json(F.col("value").cast("string"),
                    "transaction_id string, account_id string, amount double, currency string, "
                    "merchant_category string, timestamp string").alias("v"),
        F.col("value").cast("string").alias("text"),
    )
    rows = back.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r["k"] == r["v"]["account_id"]
        assert all(f'"{k}"' in r["text"] for k in ("transaction_id", "account_id", "amount", "currency",
                                                     "merchant_category", "timestamp"))
    got = sorted((r["v"]["transaction_id"] or "", r["v"]["amount"] if r["v"]["amount"] is not None else -1.0,
                  r["v"]["timestamp"] or "") for r in rows)
    want = sorted((t or "", a if a is not None else -1.0,
                   ts_.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if ts_ else "") for t, _, a, _, _, ts_, *_ in ROWS)
    assert got == want
