"""Decoding payloads: every accept, skip and reject rule."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from ledgerwatch.operators import decode as dec
from ledgerwatch.session import configure
from tests.helpers import messages

# Made-up payloads covering each decoding rule.
CASES = [
    ('{"transaction_id":"a","account_id":"ACC-1","amount":12.5,"extra":{"x":1}}', "accepted", "ACC-1", 12.5),
    ('{"transaction_id":"b","account_id":"ACC-1"}', "accepted", "ACC-1", 0.0),
    ('{"transaction_id":"c","account_id":"ACC-1","amount":null}', "accepted", "ACC-1", 0.0),
    ('{"transaction_id":"d","account_id":"ACC-1","amount":"12.5"}', "accepted", "ACC-1", 12.5),
    ('{"transaction_id":"e","account_id":7,"amount":1}', "accepted", "7", 1.0),
    ('{"transaction_id":"f","account_id":" acc-1","amount":1}', "accepted", " acc-1", 1.0),
    ('{"transaction_id":"g","account_id":true,"amount":8.4E7}', "accepted", "true", 84000000.0),
    ('{"transaction_id":"h","amount":1}', "bad_account", None, None),
    ('{"transaction_id":"i","account_id":null,"amount":1}', "bad_account", None, None),
    ('{"transaction_id":"j","account_id":{"id":"ACC-1"},"amount":1}', "bad_account", None, None),
    ('{"transaction_id":"k","account_id":["ACC-1"],"amount":1}', "bad_account", None, None),
    ('{"transaction_id":"l","account_id":"ACC-1","amount":1e999}', "bad_amount", None, None),
    ('{"transaction_id":"m","account_id":"ACC-1","amount":"abc"}', "bad_amount", None, None),
    ('{"transaction_id":"n","account_id":"ACC-1","amount":{"v":1}}', "bad_amount", None, None),
    ('{"transaction_id":"o","account_id":"ACC-1","amount":true}', "bad_amount", None, None),
    ('{"transaction_id":"p","account_id":"ACC-1","amount":"NaN"}', "bad_amount", None, None),
    ('{bad', "malformed", None, None),
    ('[{"account_id":"ACC-1","amount":1}]', "malformed", None, None),
    ('"just text"', "malformed", None, None),
    (b'{"account_id":"ACC-\xff","amount":1}', "malformed", None, None),
    ("", "no_value", None, None),
    (None, "no_value", None, None),
    ("null", "skipped", None, None),
]


def test_every_rule(spark):
    got = dec.classify_messages(messages(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    for (p, outcome, account, amount), row in zip(CASES, got):
        assert row["outcome"] == outcome, p
        assert row["account_id"] == account, p
        assert row["amount"] == amount, p


def test_outcomes_partition_the_input(spark):
    classified = dec.classify_messages(messages(spark, [c[0] for c in CASES]))
    acc = dec.accepted(classified).count()
    rej = dec.rejected(classified).count()
    skipped = classified.where("outcome = 'skipped'").count()
    assert acc + rej + skipped == len(CASES)


def test_event_time_rules(spark):
    texts = [
        ("2026-03-02T00:35:40+08:00", "2026-03-01 16:35:40"),
        ("2026-03-02T00:35:40.123456789Z", "2026-03-02 00:35:40.123456"),
        ("2026-03-02T00:35:40Z", "2026-03-02 00:35:40"),
        ("2026-03-04 10:00:00", None),
        ("N/A", None),
    ]
    import json

    payloads = [json.dumps({"account_id": "A", "amount": 1, "timestamp": t}) for t, _ in texts]
    rows = dec.decode_transactions(messages(spark, payloads)).orderBy("offset").collect()
    for (text, want), row in zip(texts, rows):
        got = row["event_time"].strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") if row["event_time"] else None
        assert got == want, text


def test_fail_mode_stops_at_first_reject(spark):
    df = dec.decode_transactions(messages(spark, ['{"account_id":"A","amount":1}', "{bad"]))
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        df.collect()
    assert "rejected message" in str(err.value)


def test_quarantine_keeps_raw_bytes(spark):
    raw = b'{"account_id":"ACC-\xff"}'
    rej = dec.rejected(dec.classify_messages(messages(spark, [raw]))).collect()
    assert rej[0]["raw_value"] == bytearray(raw) and rej[0]["reason"] == "malformed"


@pytest.mark.parametrize("payload, outcome, account, amount", [
    ('{"account_id": "a", "amount": 1} {"account_id": "b"}', "malformed", None, None),
    ('{"account_id": "a", "amount": 1}garbage', "malformed", None, None),
    ('{"account_id": "a", "amount": 1, "memo": {"k": 1, "k": 2}}', "accepted", "a", 1.0),
    ('{"device": {"account_id": 5}, "account_id": 123, "amount": 2}', "accepted", "123", 2.0),
    ('{"account_id": "a", "amount": "12.5d"}', "bad_amount", None, None),
    ('{"account_id": "a", "amount": "0x1p3"}', "bad_amount", None, None),
    ('{"account_id": "a", "amount": " 12.5 "}', "accepted", "a", 12.5),
])
def test_exact_reading(spark, payload, outcome, account, amount):
    """Made-up payloads: text after the object, repeated keys, nested ids, numbers in other notations."""
    configure(spark)
    row = dec.classify_messages(messages(spark, [payload])).first()
    assert (row.outcome, row.account_id, row.amount) == (outcome, account, amount)


def test_a_numeric_account_is_the_last_one_of_the_payload_itself(spark):
    """Neither an equal number in a nested object nor an overridden one lends its spelling."""
    payloads = ['{"x":{"account_id":1.0},"account_id":1}', '{"account_id":1.0,"account_id":1}', '{"account_id":1,"x":[{"account_id":1.0}]}',
                '{"account_id":1.50e1}', '{"account_id":-0.0}', '{"account_id":12345678901234567890123}', '{"account_id":true}']
    got = [r.account_id for r in dec.decode_transactions(messages(spark, payloads)).orderBy("offset").collect()]
    assert got == ["1", "1", "1", "1.50e1", "-0.0", "12345678901234567890123", "true"]
