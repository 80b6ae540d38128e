"""Random payloads: Spark's decoding agrees with a direct statement of the rules in Python."""

import json
import math
import re

from hypothesis import given, settings, HealthCheck, strategies as st

from ledgerwatch.operators.decode import classify_messages
from tests.helpers import messages

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$")

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["ACC-1", " acc-2", "", "12.5", "abc", "NaN", "1e999", "-3", "2026-03-02T00:35:40Z"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.sampled_from(["id", "x"]), scalars, max_size=2))
FIELDS = ["transaction_id", "account_id", "amount", "currency", "merchant_category", "timestamp"]
payload_dicts = st.dictionaries(st.sampled_from(FIELDS + ["memo"]), values, max_size=7)


def expected(p):
    """The decoding rules, stated directly: (outcome, account_id, amount)."""
    if not isinstance(p, dict):
        return ("malformed", None, None)
    if "account_id" not in p or p["account_id"] is None or isinstance(p["account_id"], (dict, list)):
        return ("bad_account", None, None)
    acc = p["account_id"]
    acc_text = acc if isinstance(acc, str) else json.dumps(acc)
    amt = p.get("amount")
    if amt is None:
        return ("accepted", acc_text, 0.0)
    if isinstance(amt, bool) or isinstance(amt, (dict, list)):
        return ("bad_amount", None, None)
    if isinstance(amt, str):
        try:
            v = float(amt.strip())
        except ValueError:
            return ("bad_amount", None, None)
    else:
        v = float(amt)
    if not math.isfinite(v):
        return ("bad_amount", None, None)
    return ("accepted", acc_text, v)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(payload_dicts, st.lists(scalars, max_size=2), scalars), min_size=1, max_size=40))
def test_decoding_matches_the_rules(spark, payloads):
    texts = [json.dumps(p) for p in payloads]
    rows = classify_messages(messages(spark, texts)).orderBy("offset").collect()
    for p, text, row in zip(payloads, texts, rows):
        if p is None:
            assert row["outcome"] == "skipped", text
            continue
        outcome, account, amount = expected(p)
        assert row["outcome"] == outcome, text
        if outcome == "accepted":
            assert row["account_id"] == account, text
            assert row["amount"] == amount, text
            # The text fields are defined for strings and null; other JSON
            # values there have no specified spelling.
            for name in ("transaction_id", "currency", "merchant_category", "timestamp"):
                value = p.get(name)
                if value is None or isinstance(value, str):
                    assert row[name] == value, text
            ts = p.get("timestamp")
            assert (row["event_time"] is not None) == bool(isinstance(ts, str) and INSTANT.match(ts)), text
