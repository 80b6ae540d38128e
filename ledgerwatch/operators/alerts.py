"""The alert table contract, identities, de-duplication, replay and merge.

Alerts are identified by account and window. Stored rows can repeat that
identity (a retried insert under a new id, or a replay with a later
detection time); the operators here either keep every row or reduce each
identity to its first row, the one with the lowest id, using an aggregate
(``min`` of a struct led by the id) rather than a window, so a hot account
is combined map-side like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DecimalType

from ledgerwatch.operators.ids import assign_ids
from ledgerwatch.schemas import ALERT_COLUMNS, ALERT_KEY, MONEY, STORED_ALERT_COLUMNS

ACCOUNT_MAX_CHARS = 20


def contract_rules(money: DecimalType = MONEY) -> list[tuple[str, Column]]:
    """Rules of the alert table, checked in this order: (name, broken when)."""
    return [
        ("account_id_null", F.col("account_id").isNull()),
        ("account_id_too_long", F.length("account_id") > ACCOUNT_MAX_CHARS),
        ("total_amount_null", F.col("total_amount").isNull()),
        ("total_amount_out_of_range", F.col("total_amount").try_cast(money).isNull()),
        ("transaction_count_null", F.col("transaction_count").isNull()),
        ("window_start_null", F.col("window_start").isNull()),
        ("window_end_null", F.col("window_end").isNull()),
    ]


def alert_identity(account: Column, start: Column, end: Column) -> Column:
    """Stable text identity of an alert: SHA-256 over account and window bounds.

    The account's length leads the hashed text and the bounds are exact
    microseconds, so two alerts get the same identity exactly when their
    account text and both bounds are equal.
    """
    text = F.concat_ws(
        "|",
        F.length(account).cast("string"),
        account,
        F.unix_micros(start).cast("string"),
        F.unix_micros(end).cast("string"),
    )
    return F.sha2(text, 256)


def _broken_rule(money: DecimalType) -> Column:
    expr = F.lit(None).cast("string")
    for name, broken in reversed(contract_rules(money)):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def conform_alerts(alerts: DataFrame, on_error: str = "fail", money: DecimalType = MONEY) -> tuple[DataFrame, DataFrame | None]:
    """Check alerts against the table contract and add ``alert_id``.

    Returns ``(accepted, rejected)``. Accepted rows keep their columns, with a
    missing ``detected_at`` set to ``window_end`` and ``total_amount`` as
    ``money``. With ``on_error="fail"`` (the default) the job stops
    at the first violation and ``rejected`` is ``None``; with
    ``"quarantine"`` violating rows are returned in ``rejected`` with a
    ``rule`` column naming the first rule they break.
    """
    checked = alerts.withColumn("rule", _broken_rule(money))
    if on_error == "fail":
        checked = checked.where(
            F.when(
                F.col("rule").isNotNull(),
                F.raise_error(F.concat(F.lit("alert breaks the table contract: "), F.col("rule"))),
            ).isNull()
        )
        rejected = None
    elif on_error == "quarantine":
        rejected = checked.where(F.col("rule").isNotNull())
    else:
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    ok = checked.where(F.col("rule").isNull())
    lead = ["id"] if "id" in alerts.columns else []
    accepted = ok.select(
        *lead,
        alert_identity(F.col("account_id"), F.col("window_start"), F.col("window_end")).alias("alert_id"),
        "account_id",
        F.col("total_amount").try_cast(money).alias("total_amount"),
        F.col("transaction_count").cast("int").alias("transaction_count"),
        "window_start",
        "window_end",
        F.coalesce("detected_at", "window_end").alias("detected_at"),
    )
    return accepted, rejected


def first_copies(stored: DataFrame, key: tuple[str, ...] = ALERT_KEY) -> DataFrame:
    """One row per alert identity: the row with the lowest id, plus ``copies``."""
    rest = [c for c in STORED_ALERT_COLUMNS if c not in key]
    first = F.min(F.struct(*[F.col(c) for c in rest])).alias("_first")
    return stored.groupBy(*key).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *[F.col(f"_first.{c}").alias(c) if c not in key else F.col(c) for c in STORED_ALERT_COLUMNS],
        "copies",
    )


def unseen_alerts(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Computed alerts whose account and window the store does not hold yet.

    The anti join reads only the store's key columns, restricted by literal
    bounds to the computed alerts' window range, so Parquet statistics (or a
    JDBC ``WHERE``) skip everything older.
    """
    lo, hi = computed.agg(F.min("window_start"), F.max("window_end")).first()
    if lo is None:
        return computed.where(F.lit(False))
    keys = stored.where(
        (F.col("window_start") >= F.lit(lo)) & (F.col("window_end") <= F.lit(hi))
    ).select(*ALERT_KEY)
    return computed.join(keys, list(ALERT_KEY), "left_anti")


def with_new_ids(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Give alerts ids after the store's largest id, in the store's column order."""
    top_id = F.lit(stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]).cast("bigint")
    return assign_ids(alerts, top_id).select("id", *ALERT_COLUMNS)


def merge_alerts(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Upsert computed alerts into stored ones, one row per account and window.

    Stored rows are first reduced to their first copy. Matched windows take the
    computed ``total_amount`` and ``transaction_count`` and keep their id and
    detection time; computed-only windows are inserted with ``detected_at``
    equal to ``window_end`` and new ids above the stored maximum; stored-only
    windows stay as they are. Running the merge again changes nothing.
    """
    base = first_copies(stored).drop("copies")
    money = stored.schema["total_amount"].dataType
    c = computed.select(
        *ALERT_KEY,
        F.col("total_amount").alias("_c_total"),
        F.col("transaction_count").alias("_c_count"),
    )
    joined = base.join(c, list(ALERT_KEY), "full_outer")
    kept = joined.where(F.col("id").isNotNull()).select(
        "id",
        "account_id",
        F.coalesce("_c_total", "total_amount").cast(money).alias("total_amount"),
        F.coalesce("_c_count", "transaction_count").cast("int").alias("transaction_count"),
        "window_start",
        "window_end",
        "detected_at",
    )
    inserted = joined.where(F.col("id").isNull()).select(
        "account_id",
        F.col("_c_total").cast(money).alias("total_amount"),
        F.col("_c_count").cast("int").alias("transaction_count"),
        "window_start",
        "window_end",
        F.col("window_end").alias("detected_at"),
    )
    return kept.unionByName(with_new_ids(inserted, stored))


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Every disagreement between stored alerts and recomputed ones.

    Matched on account and window start; stored rows sharing both are first
    reduced to the lowest id. ``status`` is ``missing`` (computed only),
    ``extra`` (stored only) or ``changed`` (both, with a different total or
    count). Agreeing pairs give no row.
    """
    key = ("account_id", "window_start")
    s = stored.groupBy(*key).agg(
        F.min(F.struct("id", "total_amount", "transaction_count")).alias("_s")
    ).select(
        *key,
        F.col("_s.id").alias("stored_id"),
        F.col("_s.total_amount").alias("stored_total"),
        F.col("_s.transaction_count").alias("stored_count"),
    )
    c = computed.select(
        *key,
        F.col("total_amount").alias("computed_total"),
        F.col("transaction_count").alias("computed_count"),
    )
    j = s.join(c, list(key), "full_outer")
    status = (
        F.when(F.col("stored_id").isNull(), F.lit("missing"))
        .when(F.col("computed_total").isNull() & F.col("computed_count").isNull(), F.lit("extra"))
        .when(
            ~F.col("stored_total").eqNullSafe(F.col("computed_total"))
            | ~F.col("stored_count").eqNullSafe(F.col("computed_count")),
            F.lit("changed"),
        )
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "account_id", "window_start", "status", "stored_id",
        F.col("stored_total").cast(MONEY).alias("stored_total"),
        F.col("computed_total").cast(MONEY).alias("computed_total"),
        F.col("stored_count").cast("int").alias("stored_count"),
        F.col("computed_count").cast("int").alias("computed_count"),
    )
