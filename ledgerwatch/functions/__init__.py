"""Column expressions. Each takes and returns a ``Column`` and runs in the JVM."""

from ledgerwatch.functions.money import round_cents, to_money
from ledgerwatch.functions.instants import parse_instant, format_instant, hour_parts, hour_start
from ledgerwatch.functions.codec import transaction_json, utf8_text
from ledgerwatch.functions.display import money_text, seconds_text, hour_label

__all__ = [
    "round_cents", "to_money", "parse_instant", "format_instant", "hour_parts", "hour_start",
    "transaction_json", "utf8_text", "money_text", "seconds_text", "hour_label",
]
