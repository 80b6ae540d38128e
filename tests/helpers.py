"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.schemas import MESSAGE

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text)


def messages(spark, payloads, start="2026-02-21 10:00:00", step_seconds=1.0, keys=None):
    """Topic messages in the broker layout, one per payload (str, bytes or None), in arrival order."""
    t0 = ts(start)
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = keys[i] if keys else b"k"
        rows.append((key, value, "transactions", 0, i, t0 + dt.timedelta(seconds=i * step_seconds), 0))
    return spark.createDataFrame(rows, MESSAGE)


def timed_messages(spark, items, first_offset=0):
    """Messages from (arrival text, payload) pairs, numbered from ``first_offset``."""
    rows = []
    for i, (arrival, p) in enumerate(items, start=first_offset):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((b"k", value, "transactions", i % 3, i, ts(arrival), 0))
    return spark.createDataFrame(rows, MESSAGE)


def payload(account="ACC-001", amount=6000.0, tid="t", currency="MYR", category="retail",
            when="2026-02-21T10:00:00Z", raw_amount=None):
    import json

    body = {"transaction_id": tid, "account_id": account, "currency": currency,
            "merchant_category": category, "timestamp": when}
    if amount is not None or raw_amount is None:
        body["amount"] = amount
    text = json.dumps(body)
    if raw_amount is not None:
        text = text[:-1] + f', "amount": {raw_amount}}}'
    return text
