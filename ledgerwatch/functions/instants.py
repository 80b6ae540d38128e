"""ISO-8601 instants and UTC hour keys."""

from pyspark.sql import Column, functions as F

# An ISO-8601 instant as java.time.Instant.parse accepts it: date, 'T', time
# with seconds and up to nine fraction digits, then 'Z' or a numeric offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"

MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_instant(text: Column) -> Column:
    """Text to ``timestamp`` when it is an instant with 'T' and a zone; else null.

    Text without a zone ('2026-03-04 10:00:00') or not a time ('N/A') gives
    null rather than a guess in the session zone. Fractions beyond
    microseconds are cut.
    """
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def format_instant(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds and a trailing 'Z'.

    Needs the session zone to be UTC (see :func:`ledgerwatch.session.configure`).
    """
    return F.date_format(ts, MICROS_FORMAT)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def hour_parts(ts: Column) -> list[Column]:
    """UTC year, month, day and hour of ``ts`` as integer columns."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]
