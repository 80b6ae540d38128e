"""Money arithmetic with the detector's rounding rule."""

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from ledgerwatch.schemas import MONEY


def round_cents(x: Column) -> Column:
    """Round a double to cents as ``floor(x * 100 + 0.5) / 100``.

    This is Java's ``Math.round(x * 100) / 100.0``: ties go towards positive
    infinity and the double's own value decides, so 10000.005 (stored as
    10000.00499..) gives 10000.00 and raises no alert. ``F.round`` rounds the
    decimal text half up and would give 10000.01, a false alert.
    """
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def to_money(x: Column, money: DecimalType = MONEY) -> Column:
    """A double already at cents as a decimal; null when it does not fit."""
    return x.try_cast(money)
