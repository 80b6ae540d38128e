"""Transaction records as JSON text and bytes."""

from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.schemas import TRANSACTION_FIELDS


def transaction_json(cols: dict[str, Column] | None = None) -> Column:
    """One JSON object with exactly the six transaction keys; nulls written as null.

    ``cols`` maps a field name to the column to write for it; fields not given
    are taken from same-named columns.
    """
    cols = cols or {}
    fields = [cols.get(name, F.col(name)).alias(name) for name in TRANSACTION_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8 text; null for null bytes."""
    return b.cast("string")


#: Text that counts as a number: decimal digits with an optional sign, point and exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def with_only_value(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """``rows`` with the JSON value that makes up the whole of ``text`` as variant ``name``, else null.

    The parser stops after the first value. So the text is read as an array's first
    element with its own hash as the second, which is lost if anything ends the
    array before it. The array has a projection of its own, so each text is parsed
    once however often the value is used.
    """
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    value = F.col("_array")
    whole = (F.try_variant_get(value, "$[1]", "bigint") == F.col("_mark")) & F.variant_get(value, "$[2]", "variant").isNull()
    parsed = rows.select("*", array.alias("_array"), mark.alias("_mark"))
    return parsed.select(*rows.columns, F.when(whole, F.variant_get(value, "$[0]", "variant")).alias(name))
