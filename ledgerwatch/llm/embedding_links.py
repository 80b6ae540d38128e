"""Near-duplicate vectors through a pruned neighbour graph.

Vectors are dealt to overlapping clusters. On each cluster's shard a flat graph is
built: every vector keeps near neighbours in different directions, so that greedy
steps lead anywhere. The shards' adjacency lists are united, and each shard is
searched on the united graph: a greedy walk from the medoid brings every vector to
its own surroundings, from where the search spreads over all neighbours that are
near enough. Cosines are computed only for the vectors that a search visits. A sample
of the searches is audited against all vectors of the shard; while it misses a link,
the search is repeated with a longer walk and a wider range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerwatch.llm.batches import staged
from ledgerwatch.llm.components import components

#: Vectors per shard aimed at, overlaps included, and most in one task; larger shards are compared block against block.
SHARD, MOST = 1500, 4000
#: Vectors on which cluster centres are fitted, and most centres.
SAMPLE, CENTRES = 40_000, 4096
OVERLAP = 4
DEGREE, CANDIDATES, FAR = 24, 40, 12
#: Steps of a walk, and how far below the threshold the search still spreads, at first.
WALK, MARGIN = 24, 0.02
#: Neighbours looked up at once.
VISITS = 1 << 20


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(x: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centres = x[np.random.default_rng(1).permutation(len(x))[:k]]
    for _ in range(passes):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def pruned_graph(near: np.ndarray, seed: int = 0) -> np.ndarray:
    """Up to DEGREE neighbours of each vector, -1 where there are fewer.

    ``near`` holds the cosines between all vectors of a shard. A candidate is left
    out if a neighbour already taken is closer to it than the vector itself.
    """
    n = len(near)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    own = np.argpartition(-near, k, axis=1)[:, : k + 1]
    far = np.random.default_rng(seed).integers(0, n, (n, FAR))
    own = np.concatenate([own, far], axis=1)
    value = np.take_along_axis(near, own, axis=1)
    value[own == np.arange(n)[:, None]] = -2
    order = np.argsort(-value, axis=1)
    own, value = np.take_along_axis(own, order, axis=1), np.take_along_axis(value, order, axis=1)
    open_ = value > -2
    taken, degree = np.zeros_like(open_), np.zeros(n, int)
    for j in range(own.shape[1]):
        take = open_[:, j] & (degree < DEGREE)
        taken[take, j] = True
        degree += take
        rows = np.flatnonzero(take)
        closer = near[own[rows, j][:, None], own[rows, j + 1 :]] > value[rows, j + 1 :]
        open_[rows, j + 1 :] &= ~closer
    order = np.argsort(~taken, axis=1, kind="stable")[:, :DEGREE]
    return np.where(np.take_along_axis(taken, order, axis=1), np.take_along_axis(own, order, axis=1), -1)


def range_search(
    x: np.ndarray, queries: np.ndarray, graph: tuple[np.ndarray, np.ndarray], entry: int, threshold: float, walk: int, margin: float
) -> np.ndarray:
    """Which vectors each query reaches with at least ``threshold``, as a boolean matrix.

    ``queries`` are rows of ``x``. ``graph`` holds all neighbours in one array, and where
    each vector's begin. From the entry, each walk goes on from the nearest vector not
    yet used until it meets the query itself, for ``walk`` steps at most. Then the search
    spreads from all vectors within ``margin`` of the threshold.
    """
    neighbours, first = graph
    n, rows = len(x), np.arange(len(queries))
    seen, found = np.zeros((2, len(rows), n), bool)
    # Cosines of vectors seen but not used yet.
    waiting = np.full((len(rows), n), -2, np.float32)

    def visit(row: np.ndarray, node: np.ndarray) -> None:
        value = np.einsum("ij,ij->i", x[queries[row]], x[node])
        seen[row, node], waiting[row, node], found[row, node] = True, value, value >= threshold

    def use(row: np.ndarray, node: np.ndarray) -> None:
        waiting[row, node] = -2
        count = first[node + 1] - first[node]
        ends = np.cumsum(count)
        start = 0
        while start < len(row):
            base = ends[start] - count[start]
            stop = max(start + 1, int(np.searchsorted(ends, base + VISITS, side="right")))
            part, own = slice(start, stop), count[start:stop]
            at = np.arange(own.sum()) + np.repeat(first[node[part]] - (ends[part] - own - base), own)
            new = np.zeros(seen.size, bool)
            new[np.repeat(row[part] * n, own) + neighbours[at]] = True
            visit(*np.divmod(np.flatnonzero(new & ~seen.ravel()), n))
            start = stop

    visit(rows, np.full(len(rows), entry))
    for _ in range(walk):
        row = np.flatnonzero(~seen[rows, queries])
        if not len(row):
            break
        node = waiting[row].argmax(axis=1)
        going = waiting[row, node] > -2
        use(row[going], node[going])
    while len(near := np.flatnonzero(waiting.ravel() >= threshold - margin)):
        use(*np.divmod(near, n))
    return found


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    x, ids = unit(shard["vector"]), shard["id"].to_numpy()
    graph = pruned_graph(x @ x.T)
    # Edges back from the nearest neighbours keep every vector within reach; hubs get few others.
    back = [[] for _ in ids]
    for j in range(graph.shape[1]):
        for i in np.flatnonzero(graph[:, j] >= 0):
            if j < 2 or len(back[graph[i, j]]) < DEGREE:
                back[graph[i, j]].append(ids[i])
    return pd.DataFrame({"id": ids, "next": [[*ids[g[g >= 0]], *b] for g, b in zip(graph, back)]})


def _searcher(threshold: float):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        x, ids, copies, own = unit(shard["vector"]), shard["id"].to_numpy(), shard["copies"].to_numpy(), int(shard["shard"].iloc[0])
        n = len(ids)
        linked = np.concatenate([*shard["next"], np.zeros(0, np.int64)]).astype(np.int64)
        at = np.minimum(np.searchsorted(ids, linked), n - 1)
        here = ids[at] == linked
        graph = at[here], np.cumsum([0, *here])[np.cumsum([0, *map(len, shard["next"])])]
        entry = int((x @ x.mean(axis=0)).argmax())
        # A pair that meets in several shards counts in the first of them only.
        earlier = {}
        for i, keys in enumerate(shard["shards"]):
            for key in keys:
                if key < own:
                    earlier.setdefault(key, []).append(i)
        met = np.zeros((n, len(earlier)), np.float32)
        for k, members in enumerate(earlier.values()):
            met[members, k] = 1
        audit, walk, margin = np.arange(0, n, 16), WALK, MARGIN
        # Cosines right at the threshold can differ in their last digit between the two ways.
        true = x[audit] @ x.T >= threshold + 1e-9
        while margin < 2 and (true & ~range_search(x, audit, graph, entry, threshold, walk, margin)).any():
            walk, margin = walk * 2, margin * 2
        links, group = np.zeros(n, np.int64), np.arange(n)
        for k in range(0, n, 500):
            queries = np.arange(k, min(k + 500, n))
            found = range_search(x, queries, graph, entry, threshold, walk, margin)
            found[np.arange(len(queries)), queries] = True
            # All that a vector is linked with is one group, named after its smallest id.
            for members in (np.flatnonzero(row) for row in found[found.sum(axis=1) > 1]):
                met_groups = np.unique(group[members])
                if len(met_groups) > 1:
                    group[np.isin(group, met_groups)] = met_groups[0]
            found[np.arange(len(queries)), queries] = False
            if earlier:
                found &= met[queries] @ met.T == 0
            links[queries] = found @ copies
        return pd.DataFrame({"id": ids, "n_links": links, "low": ids[group]})

    return search


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Vectors of equal label linked by a cosine of ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether the row is that one). Rows whose label is null or whose vector is null,
    empty, zero or holds null or non-finite values link with nothing; so do vectors
    of different length.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = plain.filter(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    # Equal vectors count as one with copies.
    classes = staged(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sized = classes.withColumn("room", F.xxhash64("label", F.size("vector")))

    largest = sized.groupBy("room", F.size("vector").alias("size")).count().agg(F.max("count")).first()[0] or 0
    k = 1 if largest <= SHARD else min(CENTRES, math.ceil(largest * OVERLAP / SHARD))
    centres: dict[int, np.ndarray] = {}
    if k > 1:
        share = min(1.0, SAMPLE / sized.count())
        sample = sized.filter(F.pmod(F.xxhash64("id"), F.lit(2**32)) < int(share * 2**32)).select("vector").toPandas()
        for size, group in sample.groupby(sample["vector"].map(len)):
            centres[size] = fit_centres(unit(group["vector"]), k)

    @F.pandas_udf("array<int>")
    def nearest(column: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(column), index=column.index)
        for size, group in column.groupby(column.map(len)):
            if size in centres:
                x = unit(group)
                best = np.argsort(-(x @ centres[size].T), axis=1)[:, :OVERLAP]
                out[group.index] = pd.Series(best.tolist(), index=group.index)
        return out

    dealt = sized.withColumn("cluster", nearest("vector"))
    dealt = staged(dealt.select("id", "vector", "copies", F.transform("cluster", lambda c: F.xxhash64("room", c)).alias("clusters")), "clusters")
    member = dealt.select("id", F.explode("clusters").alias("cluster"))
    crowd = member.groupBy("cluster").agg(F.ceil(F.count("*") / (MOST / 2)).cast("int").alias("blocks"))
    blocks = F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    member = member.join(crowd, "cluster").select("id", "cluster", own.alias("own"), other.alias("other"))
    member = member.select("id", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("shard"))
    shards = member.groupBy("id").agg(F.sort_array(F.collect_set("shard")).alias("shards"))
    dealt = staged(dealt.select("id", "vector", "copies").join(shards, "id"), "shards")

    spread = dealt.select("id", "vector", F.explode("shards").alias("shard"))
    edges = spread.groupBy("shard").applyInPandas(_build, "id bigint, next array<bigint>")
    graph = edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("next"))
    full = dealt.join(graph, "id").withColumn("shard", F.explode("shards"))
    found = staged(full.groupBy("shard").applyInPandas(_searcher(threshold), "id bigint, n_links bigint, low bigint"), "links")

    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, "id", "left")
    by_class = classes.join(links, "id").select(
        "label", "vector", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked = usable.join(by_class, ["label", "vector"]).select("id", "n_links", "component_id")
    return plain.select("id").join(linked, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
