"""Decoding topic payloads into typed transactions.

Every message gets exactly one outcome:

* ``accepted``     the payload is a transaction;
* ``skipped``      the payload is the JSON literal ``null``;
* ``no_value``     the value is null or empty;
* ``malformed``    not UTF-8, not JSON, or a top-level value other than an object;
* ``bad_account``  ``account_id`` missing, null, an object or an array;
* ``bad_amount``   ``amount`` non-finite, text that is not a number, or another non-number.

The first reason that applies wins. Reading is tolerant the way a JSON
object mapper is: unknown fields are ignored, a numeric or boolean
``account_id`` becomes its literal text, ``amount`` may be a number or text
holding one, and a missing or null amount is 0.0.

The payload is parsed once into a ``VARIANT``; field types come from
``schema_of_variant`` so that an object is never mistaken for its JSON text.
All of it is built-in expressions, so decoding stays inside whole-stage
codegen and partitions like a plain projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.functions.codec import DECIMAL_TEXT, with_only_value
from ledgerwatch.functions.instants import parse_instant

ACCEPTED = "accepted"
SKIPPED = "skipped"
REASONS = ("no_value", "malformed", "bad_account", "bad_amount")

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


#: A numeric account id with its key; inside a JSON string the key's quotes would be escaped.
_NUMERIC_ACCOUNT = r'(?<!\\)("account_id"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _account_text(text: Column) -> Column:
    """``account_id`` as text: strings as they are, numbers and booleans as written.

    The variant keeps a number's value, not its spelling (0.0 would read back
    as 0). So payloads with a numeric id are read again with such ids in quotes.
    """
    quoted = F.regexp_replace(text, _NUMERIC_ACCOUNT, '$1"$2"')
    written = F.from_json(quoted, "account_id string")["account_id"]
    as_variant = F.variant_get("_acc", "$", "string")
    return F.when(F.col("_acc_t").rlike(_NUMBER_TYPE), F.coalesce(written, as_variant)).otherwise(as_variant)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``outcome`` and the decoded fields to every message.

    Input: broker messages (``key``, ``value``, ``partition``, ``offset``,
    ``timestamp``, ...). Output keeps those columns and adds ``arrival`` (the
    message timestamp), ``outcome``, ``transaction_id``, ``account_id``,
    ``amount``, ``currency``, ``merchant_category``, ``timestamp`` (payload
    text; the broker timestamp is renamed ``arrival``) and ``event_time``.
    Decoded fields are null unless the outcome is ``accepted``.
    """
    text = F.col("value").cast("string")
    valid = F.when(F.is_valid_utf8(text), text)
    parsed = with_only_value(messages.withColumnRenamed("timestamp", "arrival"), valid, "_v")
    typed = parsed.select(
        "*",
        F.schema_of_variant("_v").alias("_top"),
        _field(F.col("_v"), "account_id").alias("_acc"),
        _field(F.col("_v"), "amount").alias("_amt"),
    ).select(
        "*",
        F.schema_of_variant("_acc").alias("_acc_t"),
        F.schema_of_variant("_amt").alias("_amt_t"),
        F.try_variant_get("_amt", "$", "string").try_cast("double").alias("_amt_num"),
    )
    amt_t = F.col("_amt_t")
    amt_num = F.col("_amt_num")
    finite = amt_num.isNotNull() & ~F.isnan(amt_num) & (F.abs(amt_num) != F.lit(float("inf")))
    amount_ok = amt_t.isNull() | (amt_t == "VOID") | (
        (amt_t.rlike(_NUMBER_TYPE) | ((amt_t == "STRING") & F.try_variant_get("_amt", "$", "string").rlike(DECIMAL_TEXT))) & finite
    )
    acc_t = F.col("_acc_t")
    account_ok = acc_t.isNotNull() & ~acc_t.isin("VOID") & ~acc_t.startswith("OBJECT") & ~acc_t.startswith("ARRAY")
    outcome = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("no_value"))
        .when(F.col("_v").isNotNull() & F.is_variant_null("_v"), F.lit(SKIPPED))
        .when(F.col("_v").isNull() | ~F.col("_top").startswith("OBJECT"), F.lit("malformed"))
        .when(~account_ok, F.lit("bad_account"))
        .when(~amount_ok, F.lit("bad_amount"))
        .otherwise(F.lit(ACCEPTED))
    )
    ok = F.col("outcome") == ACCEPTED
    payload_ts = _text(F.col("_v"), "timestamp")
    fields = typed.withColumn("outcome", outcome).select(
        *[c for c in messages.columns if c != "timestamp"],
        "arrival",
        "outcome",
        F.when(ok, _text(F.col("_v"), "transaction_id")).alias("transaction_id"),
        F.when(ok, _account_text(text)).alias("account_id"),
        F.when(ok, F.coalesce(amt_num, F.lit(0.0))).alias("amount"),
        F.when(ok, _text(F.col("_v"), "currency")).alias("currency"),
        F.when(ok, _text(F.col("_v"), "merchant_category")).alias("merchant_category"),
        F.when(ok, payload_ts).alias("timestamp"),
    ).withColumn("event_time", parse_instant(F.col("timestamp")))
    # A one-row generator over the decoded fields: filters on the outcome
    # stay above it instead of being pushed into the scan with the whole
    # parse inlined into them (which would parse every payload once per
    # reference). Raw columns pass beside the generator, so columns no
    # consumer uses are still pruned from the scan.
    raw = [c for c in messages.columns if c != "timestamp"] + ["arrival"]
    decoded = [c for c in fields.columns if c not in raw]
    return fields.select(*raw, F.inline(F.array(F.struct(*decoded))))


DECODED_COLUMNS = (
    "partition", "offset", "arrival", "transaction_id", "account_id", "amount",
    "currency", "merchant_category", "timestamp", "event_time",
)


def accepted(classified: DataFrame) -> DataFrame:
    """The accepted transactions of :func:`classify_messages`."""
    return classified.where(F.col("outcome") == ACCEPTED)


def rejected(classified: DataFrame) -> DataFrame:
    """The rejected messages with ``reason`` and the raw value bytes."""
    return classified.where(F.col("outcome").isin(*REASONS)).select(
        "partition", "offset", "arrival", F.col("outcome").alias("reason"),
        F.col("value").alias("raw_value"),
    )


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Stop the job at the first rejected message, naming its position and reason."""
    bad = F.col("outcome").isin(*REASONS)
    return classified.where(
        F.when(
            bad,
            F.raise_error(F.format_string(
                "rejected message at partition %s offset %s: %s",
                F.col("partition"), F.col("offset"), F.col("outcome"),
            )),
        ).isNull() | ~bad
    )


def decode_transactions(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed transactions, one row per accepted message.

    ``on_error="fail"`` (the default) raises at the first rejected message;
    ``"quarantine"`` drops rejected messages from this result (take them
    from :func:`rejected`). Literal-null payloads are skipped either way.
    """
    classified = classify_messages(messages)
    if on_error == "fail":
        classified = fail_on_reject(classified)
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return accepted(classified).select(*DECODED_COLUMNS, *_extra(messages))


def _extra(messages: DataFrame) -> list[str]:
    keep = {"key", "value"}
    return [c for c in messages.columns if c in keep]
