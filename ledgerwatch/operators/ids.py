"""Compact row ids without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_LOW_BITS = 33  # monotonically_increasing_id: partition index << 33 | row in partition


def assign_ids(df: DataFrame, start: Column | int, name: str = "id") -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` with no gaps.

    Each task numbers its own rows; a table of per-partition row counts (one
    row per partition, so its size is bounded by the partition count, not by
    the data) is turned into offsets and broadcast back. The rows are
    checkpointed first so that both passes see the same partitioning.
    """
    keyed = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    counts = keyed.groupBy(part.alias("_part")).agg((F.max(local) + 1).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (
        keyed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (base + F.col("_off") + local + F.lit(1)).cast("bigint"))
        .drop("_mid", "_part", "_off")
    )
