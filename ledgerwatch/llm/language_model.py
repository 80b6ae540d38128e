"""Language-model scores from a subword lattice.

A text's probability is the product over its words of the marginal over all ways
to write the word in pieces of a fixed vocabulary. The vocabulary's own scores
are the starting point; one pass of expectation-maximisation over the word
counts of all training documents fits the piece probabilities to the corpus.
The lattice of a word seen in training has one more arc, the whole word, weighted
by its count; pieces and whole words share the probability as in Witten-Bell
smoothing. The same counts give a smoothed word unigram as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.llm.batches import long_lists, slices, staged, text_buffer
from ledgerwatch.llm.lattice import WordScores, expected_uses, read_pieces, reestimated
from ledgerwatch.llm.words import find_words

#: Words whose counts every task holds in memory (12 bytes each); the counts of all others are joined.
FREQUENT = 1 << 19
LN10 = math.log(10)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``: ``word`` binary, ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                words = find_words(*text_buffer(part.column("text")))
                _, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                data = words.data.tobytes()
                own = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("count"))


def fit_pieces(counts: DataFrame, vocabulary: str, passes: int = 1) -> np.ndarray:
    """Natural-log piece probabilities fitted to a table of ``word`` and ``count``."""
    pieces = read_pieces(vocabulary)
    log_p = pieces.scores

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, uses = read_pieces(vocabulary), 0
        for batch in batches:
            words = find_words(*text_buffer(batch.column("word")), lower=False)
            uses += expected_uses(own, words, batch.column("count").to_numpy(), log_p)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(np.atleast_1d(uses)[used], pa.float64())], ["piece", "uses"])

    for _ in range(passes):
        found = counts.select("word", "count").mapInArrow(expect, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(pieces.size)
        uses[found["piece"]] = found["uses"]
        log_p = reestimated(uses, pieces.scores, 1000)
    return log_p


def score_texts(
    docs: DataFrame, held_out: Column, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text, learning from the rows where ``held_out`` is false.

    Words are runs of bytes other than ASCII white space, with A-Z lowered; each
    text ends with one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    add-one word unigram) and ``score`` (the lattice model), both as log10 of the
    text's probability. A null text is an empty one: only its end token counts.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    train = plain.filter(~F.col("held_out"))
    counts = staged(count_words(train).mapInArrow(_with_key, "key bigint, word binary, count bigint"), "word-counts")
    n_ends = train.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n_all, n_distinct = n_words + n_ends, distinct + (n_ends > 0)
    floor = n_all + n_distinct + 1

    log_p = fit_pieces(counts, vocabulary)
    top = _frequent(counts).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((top["key"].to_numpy(), top["count"].to_numpy(), log_p))
    end_base = math.log10((n_ends + 1) / floor)
    end_share = (n_ends + 1) / (n_all + 2)
    word_share = math.log10((1 - end_share) / (n_words + max(distinct, 1)))
    log_distinct = math.log(max(distinct, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, own = shared.value
        words_of = WordScores(read_pieces(vocabulary), own[:, None])
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words = find_words(*text_buffer(part.column("text")))
                key, first = words.hashes.view(np.int64), words.first
                at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
                count = np.where(hit, seen[at], 0) if len(keys) else np.zeros(len(key), np.int64)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
                base = sums(np.where(hit, np.log10((count + 1) / floor), 0))
                rare = np.concatenate([[0], np.cumsum(~hit)])[first]
                pieces = words_of(words)[:, 0] + log_distinct
                whole = np.logaddexp(np.log(np.maximum(count, 1)), pieces)
                lattice = sums(np.where(hit, whole, 0) / LN10) + np.diff(first) * word_share
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("held_out"),
                        pa.array(np.diff(first) + 1, pa.int64()),
                        pa.array(sums(hit) + int(n_ends > 0), pa.int64()),
                        pa.array(base + end_base),
                        pa.array(lattice + math.log10(end_share)),
                        long_lists(key[~hit], rare),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(pieces[~hit])),
                    ],
                    ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "pieces"],
                )

    kind = plain.schema["id"].dataType.simpleString()
    scored = staged(
        plain.mapInArrow(score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>, pieces array<double>"),
        "scores",
    )
    rare = scored.select("id", F.explode(F.arrays_zip("rare", "pieces")).alias("word")).select("id", F.col("word.rare").alias("key"), "word.pieces")
    rare = rare.join(counts.select("key", "count"), "key", "left")
    rare = rare.groupBy("id").agg(
        F.sum(F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(floor)))).alias("more_base"),
        F.sum(F.when(F.col("count").isNull(), F.col("pieces") / LN10).otherwise(F.log10(F.col("count") + F.exp("pieces")))).alias("more_score"),
        F.count("count").alias("known"),
    )
    return scored.join(rare, "id", "left").select(
        F.col("id").alias("doc_id"),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, ``FREQUENT`` at most, cut where a class of similar counts begins."""
    band = F.floor(16 * F.log2("count")).cast("int")
    room, lowest = FREQUENT, None
    for value, n in counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():  # a thousand bands at most
        room -= n
        if room < 0:
            break
        lowest = value
    return counts.filter(F.lit(False) if lowest is None else band >= lowest).select("key", "count")


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words = find_words(*text_buffer(batch.column("word")), lower=False)
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes.view(np.int64)), *batch.columns], ["key", "word", "count"])
