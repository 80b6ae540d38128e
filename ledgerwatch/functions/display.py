"""Display text for the dashboard."""

from pyspark.sql import Column, functions as F

CURRENCY_LABEL = "MYR"


def money_text(amount: Column, label: str = CURRENCY_LABEL) -> Column:
    """'MYR 1,234,567.80': a currency label, comma thousands separators, two decimals."""
    return F.concat(F.lit(label + " "), F.format_number(amount, 2))


def seconds_text(ts: Column) -> Column:
    """A timestamp to the second, 'yyyy-MM-dd HH:mm:ss' (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def hour_label(hour: Column) -> Column:
    """The reporting hour as 'yyyy-MM-dd HH:00 UTC'."""
    return F.date_format(hour, "yyyy-MM-dd HH:00 'UTC'")
