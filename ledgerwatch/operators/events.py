"""Shaping other tables into six-field transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.functions.money import round_cents
from ledgerwatch.schemas import TRANSACTION_FIELDS


def to_transactions(df: DataFrame, mapping: dict[str, Column | str | None], currency: str = "MYR") -> DataFrame:
    """Six-field transactions from any table, one row per input row.

    ``mapping`` gives a column or expression for each field. ``amount`` is
    rounded to cents; a missing ``transaction_id`` becomes a random UUID, a
    missing ``timestamp`` the query's clock, and a missing ``currency`` the
    given label. Other missing fields are null.
    """

    def col(name: str) -> Column | None:
        v = mapping.get(name)
        return F.col(v) if isinstance(v, str) else v

    defaults = {
        "transaction_id": F.expr("uuid()"),
        "currency": F.lit(currency),
        "timestamp": F.current_timestamp(),
    }
    out = []
    for name in TRANSACTION_FIELDS:
        c = col(name)
        if c is None:
            c = defaults.get(name, F.lit(None).cast("string"))
        if name == "amount":
            c = round_cents(c.cast("double"))
        elif name == "timestamp":
            c = c.cast("timestamp")
        else:
            c = c.cast("string")
        out.append(c.alias(name))
    return df.select(*out)


def normalize_events(
    events: DataFrame,
    id_col: str = "event_id",
    user_col: str = "user_id",
    value_col: str = "value",
    type_col: str = "event_type",
    time_col: str = "ts",
    currency: str = "MYR",
) -> DataFrame:
    """Six-field transactions from an event table, one per event.

    ``account_id`` is 'ACC-' and the user id zero-padded to at least three
    digits; the amount is rounded to cents; the time is read as UTC (the
    session must be in UTC, see :func:`ledgerwatch.session.configure`).
    """
    user = F.col(user_col)
    return to_transactions(events, {
        "transaction_id": F.col(id_col).cast("string"),
        "account_id": F.when(user.isNotNull(), F.format_string("ACC-%03d", user)),
        "amount": value_col,
        "merchant_category": type_col,
        "timestamp": time_col,
    }, currency=currency)
