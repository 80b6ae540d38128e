"""Exact top results of many queries over all texts, with length buckets of impact vectors.

A text's vector holds the impact of each of its terms that any query has, a query's
vector the weights of its terms; a text's score is their inner product. Each task
reads its vectors from the longest to the shortest in buckets, and keeps the best
results so far of every query:

* by the Cauchy-Schwarz inequality no text of a bucket can reach a query's worst
  result once the product of both lengths is below it, so the query skips the bucket;
* inside a bucket the coordinates of the query's heaviest terms are multiplied out,
  and the length of what is left bounds the rest;
* the survivors are scored anew in 64-bit integers.

Bounds are widened by more than floating point can err, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerwatch.llm.batches import slices, staged, text_buffer
from ledgerwatch.llm.words import LOWER, mix, prefix_sums, range_hashes

#: Queries searched for at once, and characters of them; their terms and weights are sent to every task.
QUERY_BLOCK, QUERY_CHARACTERS = 1000, 1 << 22
#: Texts in a bucket and cells of its table of impacts, at most.
BUCKET, CELLS = 1024, 1 << 22
#: The heaviest terms of a query, whose coordinates are multiplied out.
FOCUS = 12
#: Widening of every bound, relative.
SLACK = 1e-9

INSIDE = np.ones(256, bool)
INSIDE[:0x30] = INSIDE[0x3A:0x41] = INSIDE[0x5B:0x61] = INSIDE[0x7B:0x80] = False


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of several texts, and the first term of each text.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = INSIDE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return range_hashes(prefix_sums(LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


@dataclass
class Queries:
    """A block of queries: their ids, the distinct terms of all, sorted, and each one's places among these."""

    ids: list[int | None]
    terms: np.ndarray
    own: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        hashes, first = term_hashes(*text_buffer(pa.array([r.text for r in rows], pa.string())))
        terms = np.unique(hashes)
        own = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
        return cls([r.id for r in rows], terms, own)


def _counted(docs: DataFrame, queries: Queries) -> DataFrame:
    """Every text's number of terms, and its query terms with their frequencies."""
    terms = queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = term_hashes(*text_buffer(part.column("text")))
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                at = np.searchsorted(terms, hashes)
                known = terms[np.minimum(at, len(terms) - 1)] == hashes if len(terms) else np.zeros(len(at), bool)
                pairs, counts = np.unique(row[known] * len(terms) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (pairs % max(len(terms), 1), counts)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first), pa.int64()), *lists], ["id", "n", "terms", "tf"])

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, tf array<int>")


@dataclass
class Corpus:
    """Texts with a term, all their terms, and the integer weight of every query term."""

    n_texts: int
    n_terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, queries: Queries) -> Corpus:
        n_texts, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(queries.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
            held[term] = n  # one row per distinct term of a block of queries
        return cls(n_texts, n_terms, np.floor(1000 * np.log((2 * n_texts + 2) / (2 * held + 1))).astype(np.int64))

    def impacts(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        m = 100 - 90 + (90 * n * self.n_texts) // max(self.n_terms, 1)
        return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


VECTOR = "id bigint, length double, terms array<int>, impacts array<int>"


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and where each row begins."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _vectors(counted: DataFrame, corpus: Corpus) -> DataFrame:
    """Impact vectors of the texts that have a query term, with their lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = _flat(batch.column("terms"))
            tf, _ = _flat(batch.column("tf"))
            sizes = np.diff(offsets)
            impacts = corpus.impacts(tf.astype(np.int64), np.repeat(batch.column("n").to_numpy(), sizes))
            length = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), impacts.astype(float) ** 2, len(sizes)))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (terms, impacts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(length), *lists], ["id", "length", "terms", "impacts"])

    return counted.filter("size(terms) > 0").mapInArrow(run, VECTOR)


class _Search:
    """The best ``k`` texts of every query of a block, while buckets come in by descending length."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.k, self.weights = k, weights
        self.heavy, self.light = [], []
        for own in queries.own:
            by_weight = own[np.argsort(-weights[own], kind="stable")]
            self.heavy.append(by_weight[:FOCUS])
            self.light.append(by_weight[FOCUS:])
        self.rest = np.array([np.linalg.norm(weights[light]) for light in self.light])
        self.lengths = np.array([np.linalg.norm(weights[own]) for own in queries.own])
        self.best: list[list[tuple]] = [[] for _ in queries.ids]
        self.worst = np.ones(len(queries.ids), np.int64)

    def bucket(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, impacts: np.ndarray, offsets: np.ndarray) -> None:
        near = np.flatnonzero(self.lengths * lengths.max() * (1 + SLACK) >= self.worst)
        if not len(near):
            return
        used, at = np.unique(terms, return_inverse=True)
        row_of = np.zeros(len(self.weights), np.int64)  # row 0 stays empty, for terms that the bucket lacks
        row_of[used] = np.arange(1, len(used) + 1)
        table = np.zeros((len(used) + 1, len(ids)))
        table[at + 1, np.repeat(np.arange(len(ids)), np.diff(offsets))] = impacts
        squares = lengths**2 * (1 + SLACK)
        for q in near:
            rows = table[row_of[self.heavy[q]]]
            left = np.sqrt(np.maximum(squares - (rows**2).sum(0), 0))
            bound = self.weights[self.heavy[q]].astype(float) @ rows + self.rest[q] * left
            survivors = np.flatnonzero(bound * (1 + SLACK) + 1 >= self.worst[q])
            if len(survivors):
                own = np.concatenate([self.heavy[q], self.light[q]])
                own = own[row_of[own] > 0]
                # Impacts are whole numbers below 2**20, which doubles hold exactly.
                exact = table[np.ix_(row_of[own], survivors)].astype(np.int64)
                self._offer(q, ids[survivors], self.weights[own] @ exact)

    def _offer(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.worst[q])
        if len(good) > self.k:
            good = good[np.lexsort((ids[good], -scores[good]))[: self.k]]
        merged = sorted(self.best[q] + [(-int(s), int(i)) for s, i in zip(scores[good], ids[good])])[: self.k]
        self.best[q] = merged
        if len(merged) == self.k:
            self.worst[q] = max(1, -merged[-1][0])


RESULT = "query int, item_id bigint, doc_id bigint, score bigint"


def _search(vectors: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The best ``k`` texts of every query within each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(queries, corpus.weights, k)
        rows = min(BUCKET, max(1, CELLS // max(len(queries.terms), 1)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                terms, offsets = _flat(part.column("terms"))
                search.bucket(part.column("id").to_numpy(), part.column("length").to_numpy(), terms, _flat(part.column("impacts"))[0], offsets)
        found = [(q, queries.ids[q], i, -s) for q, best in enumerate(search.best) for s, i in best]
        columns = zip(zip(*found) if found else [()] * 4, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["query", "item_id", "doc_id", "score"])

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(run, RESULT)


def search_texts(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """The ``k`` highest-scoring texts of every query.

    ``items`` has ``item_column`` and ``text_column`` too. Each row of ``items`` is a
    query of its own; they are searched for in blocks of ``QUERY_BLOCK``. A text scores
    the sum, over the query's distinct terms, of the term's weight, which falls with the
    number of texts that hold it, times its impact, which grows with its frequency in
    the text and falls with the text's length. Null and empty texts match nothing; rows
    of ``docs`` with a null id are counted but not returned.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above
    0, equal ones by ascending id.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.range(0).selectExpr("id item_id", "cast(id as int) rank", "id doc_id", "id score")
    for queries in _blocks(items.select(F.col(item_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))):
        counted = staged(_counted(texts, queries), "terms")
        corpus = Corpus.of(counted, queries)
        best = _search(_vectors(counted.filter("id is not null"), corpus), queries, corpus, k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = best.withColumn("rank", rank).filter(F.col("rank") <= k)
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found


def _blocks(items: DataFrame) -> Iterator[Queries]:
    rows, size = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row.text or "")
        if len(rows) == QUERY_BLOCK or size > QUERY_CHARACTERS:
            yield Queries.of(rows)
            rows, size = [], 0
    if rows:
        yield Queries.of(rows)
