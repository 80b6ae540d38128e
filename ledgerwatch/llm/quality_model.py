"""Quality classifier trained without labels of its own.

Simple heuristics vote on every document: good, bad or no opinion. They overlap
and err, so expectation-maximisation over the counts of all vote patterns
estimates how each of them votes on good and on bad documents, and from that the
probability that a document is good. These probabilities train a linear scorer on
hashed text features, which also judges documents that no heuristic covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerwatch.llm.batches import add_columns, slices, text_buffer
from ledgerwatch.llm.words import U, find_words, mix, prefix_sums, range_hashes

#: About how many documents the linear scorer is trained on.
TRAINING_DOCUMENTS = 8_000
FEATURES = 1 << 14
KEEP_FROM = 0.5

# Bytes by kind: lower and upper case, digit, white space, part of a longer character; others stay themselves.
KIND = np.arange(256, dtype=np.int64)
for _k, _range in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)), (4, (9, 10, 11, 12, 13, 32)), (5, range(128, 256))):
    KIND[list(_range)] = _k

#: (name, share from which a document is bad, share up to which it is good); between them there is no opinion.
HEURISTICS = (
    ("upper_case", 0.6, 0.3),  # of the letters A-Z
    ("symbols", 0.3, 0.05),  # characters of SYMBOLS per word
    ("odd_endings", 0.3, 0.1),  # words that end in one of SYMBOLS
    ("stutter", 0.2, 0.05),  # words equal to the one before
    ("few_words", 0.5, 0.2),  # shortfall of distinct words against what a text of this length has
    ("repeated_lines", 0.3, 0.0),  # lines equal to an earlier one
)
SYMBOLS = np.frombuffer(b"#*$%&<>|!@^~=+_", np.uint8)
GROWTH = 0.85  # distinct words grow at least as the number of words to this power


@dataclass
class Measured:
    """Of several texts: shares behind the heuristics, and hashed features by text."""

    shares: np.ndarray
    n_words: np.ndarray
    feature: np.ndarray
    text: np.ndarray


def measure(data: np.ndarray, offsets: np.ndarray) -> Measured:
    words = find_words(data, offsets, lower=False)
    per_text = lambda x, at=offsets: np.diff(np.concatenate([[0], np.cumsum(x)])[at]).astype(float)
    ratio = lambda a, b: a / np.maximum(b, 1)
    n_words = np.diff(words.first)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    again = np.zeros(len(text_of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    kinds = KIND[data]
    upper, lower = per_text(kinds == 2), per_text(kinds == 1)
    symbol = np.isin(data, SYMBOLS)
    distinct = np.unique(mix(words.hashes + text_of.astype(U)), return_index=True)[1]
    distinct = np.bincount(text_of[distinct], minlength=len(n_words))

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    ends = np.append(breaks[1:], len(data)) if len(breaks) else breaks
    ends = ends - ((ends > breaks) & (data[np.maximum(ends - 1, 0)] == 10) if len(data) else 0)
    full = ends - breaks > 1
    line, owner = range_hashes(prefix_sums(data), breaks[full], ends[full]), np.searchsorted(offsets, breaks[full], side="right") - 1
    _, first = np.unique(mix(line + owner.astype(U)), return_index=True)
    n_lines = np.bincount(owner, minlength=len(n_words))[: len(n_words)]
    n_distinct = np.bincount(owner[first], minlength=len(n_words))[: len(n_words)]

    shares = np.stack(
        [
            ratio(upper, upper + lower),
            ratio(per_text(symbol), n_words),
            ratio(per_text(symbol[words.ends - 1], words.first), n_words),
            ratio(per_text(again, words.first), n_words),
            1 - ratio(distinct, n_words**GROWTH),
            ratio(n_lines - n_distinct, n_lines),
        ],
        axis=1,
    )
    # Features: kinds of three bytes in a row, and whether a word repeats the one before.
    padded = np.concatenate([kinds, [4, 4]])
    grams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).astype(U)
    feature = (mix(np.concatenate([grams, (again + 1).astype(U) << U(32)])) % U(FEATURES)).astype(np.int64)
    return Measured(shares, n_words, feature, np.concatenate([np.repeat(np.arange(len(n_words)), np.diff(offsets)), text_of]))


def votes(shares: np.ndarray) -> np.ndarray:
    """Votes per text and heuristic: 0 good, 1 bad, 2 no opinion."""
    bad, good = (np.array([h[k] for h in HEURISTICS]) for k in (1, 2))
    return np.where(shares >= bad, 1, np.where(shares <= good, 0, 2))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation."""
    good = np.where((patterns == 1).any(axis=1), 0.1, 0.9)
    for _ in range(passes):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for k in range(patterns.shape[1]):
            on_good = np.bincount(patterns[:, k], counts * good, 3) + 1
            on_bad = np.bincount(patterns[:, k], counts * (1 - good), 3) + 1
            log_odds = log_odds + np.log(on_good / on_good.sum() / (on_bad / on_bad.sum()))[patterns[:, k]]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_scorer(row: np.ndarray, feature: np.ndarray, value: np.ndarray, target: np.ndarray, passes: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features with probabilities as targets."""
    weights, bias = np.zeros(FEATURES), 0.0
    speed, memory = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    balance = np.where(target > 0.5, 0.5 / max((target > 0.5).sum(), 1), 0.5 / max((target <= 0.5).sum(), 1))
    for _ in range(passes):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[feature] * value, len(target)) + bias, -30, 30)))
        error = (guess - target) * balance
        slope = np.bincount(feature, error[row] * value, FEATURES) + 1e-6 * weights
        speed, memory = 0.9 * speed + 0.1 * slope, memory + slope**2
        weights -= speed / np.sqrt(memory)
        bias -= error.sum()
    return weights, bias


def fit_quality(docs: DataFrame, id_column: str, text_column: str) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear scorer.

    Votes are gathered from all texts. The scorer is trained on about
    TRAINING_DOCUMENTS of them, picked by the hash of their id.
    """
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(*text_buffer(part.column("text")))
                pattern = votes(found.shares) @ 3 ** np.arange(len(HEURISTICS))
                yield pa.RecordBatch.from_arrays([pa.array(pattern[found.n_words > 0], pa.int64())], ["pattern"])

    counted = plain.mapInArrow(vote, "pattern bigint").groupBy("pattern").count().toPandas()
    patterns = counted["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    total = int(counted["count"].sum())
    good = dict(zip(counted["pattern"], fit_label_model(patterns, counted["count"].to_numpy(float)))) if total else {}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(*text_buffer(part.column("text")))
                pattern = votes(found.shares) @ 3 ** np.arange(len(HEURISTICS))
                pair, n = np.unique(found.text * FEATURES + found.feature, return_counts=True)
                row, feature = np.divmod(pair, FEATURES)
                share = n / np.bincount(found.text, minlength=part.num_rows)[row]
                cut = np.searchsorted(row, np.arange(part.num_rows + 1))
                ok = np.flatnonzero(found.n_words > 0)
                yield pa.RecordBatch.from_pydict(
                    {"target": [good[p] for p in pattern[ok]], "feature": [feature[cut[k] : cut[k + 1]] for k in ok], "share": [share[cut[k] : cut[k + 1]] for k in ok]},
                    schema=pa.schema([("target", pa.float64()), ("feature", pa.list_(pa.int64())), ("share", pa.list_(pa.float64()))]),
                )

    part = min(1.0, TRAINING_DOCUMENTS / max(total, 1))
    sample = plain.filter(F.pmod(F.xxhash64("id"), F.lit(2**32)) < int(part * 2**32))
    rows = sample.mapInArrow(featured, "target double, feature array<bigint>, share array<double>").toArrow()
    sizes = rows["feature"].combine_chunks().value_lengths().to_numpy() if rows.num_rows else np.zeros(0, int)
    flat = lambda c: np.asarray(rows[c].combine_chunks().flatten()) if rows.num_rows else np.zeros(0, int)
    return fit_scorer(np.repeat(np.arange(len(sizes)), sizes), flat("feature"), flat("share"), rows["target"].to_numpy())


def _scorer(weights: np.ndarray, bias: float, text_column: str):
    def score(part: pa.RecordBatch) -> list[pa.Array]:
        found = measure(*text_buffer(part.column(text_column)))
        size = np.bincount(found.text, minlength=part.num_rows)
        mean = np.bincount(found.text, weights[found.feature], part.num_rows) / np.maximum(size, 1)
        return [pa.array(np.where(found.n_words > 0, 1 / (1 + np.exp(-np.clip(mean + bias, -30, 30))), 0.0))]

    return score


def classify_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text from 0 (bad) to 1 (good).

    Returns ``doc_id``, ``score`` and ``kept``. A text that is null or has no word
    scores 0.
    """
    score = _scorer(*fit_quality(docs, id_column, text_column), "text")
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return add_columns(plain, "text", score, {"score": "double"}).withColumn("kept", F.col("score") >= KEEP_FROM)


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is classified as good, unchanged."""
    score = _scorer(*fit_quality(docs, id_column, text_column), text_column)
    scored = add_columns(docs, text_column, score, {"_quality": "double"}, keep_text=True)
    return scored.filter(F.col("_quality") >= KEEP_FROM).select(*docs.columns)
