"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerwatch.llm.batches import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order and with
    repeats; links of an id to itself count for nothing. Returns ``id`` and
    ``component_id``. Alternates two steps until nothing changes: every id hands
    its larger neighbours, then its smaller ones, to its smallest neighbour. The
    table never grows, and hubs are reduced by a partial minimum before the
    shuffle.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = staged(_to_smallest(_from_larger(edges)), "links")


def _from_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()
