"""Ranked search against scoring every text for every query. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerwatch.llm import ranked_search
from ledgerwatch.llm.ranked_search import search_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_texts, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * np.log((2 * n_texts + 2) / (2 * held[t] + 1))) for t in held}
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * c.total() * n_texts) // n_terms
            score = sum(weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def corpus(rng, n):
    """Texts of a skewed vocabulary and very different lengths, with copies and odd rows."""
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "ÉTÉ", "été", "x1y", "日本"]
    odds = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, odds, k=int(rng.lognormvariate(3.5, 1.2)))) for _ in range(n)]
    return texts + texts[:20] + [None, "", " .,;", "w0 " * 40_000 + "w399", "W1-W2_w3"]


def test_results_equal_scoring_every_text(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 30)
    rng = random.Random(2)
    texts = corpus(rng, 3000)
    docs = [(None if k == 5 else k // 2 if k < 40 else k, t) for k, t in enumerate(texts)]
    items = [(k, " ".join(rng.choice(texts[:3000]).split()[:40])) for k in range(60)]
    items += [(60, None), (61, "unheard of"), (62, "w0"), (None, "w7 w9 w7"), (63, texts[2])]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id bigint, text string, terms string, score int")
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((tuple(r) for r in search_texts(table.repartition(3), queries, 10).collect()), key=str)
    assert got == brute_force(docs, items, 10)


def test_long_vectors_close_buckets_for_later_ones():
    """A query stops looking once no shorter vector can reach its worst result."""
    queries = ranked_search.Queries([7], np.arange(2, dtype=np.uint64), [np.array([0, 1])])
    search = ranked_search._Search(queries, np.array([10, 5]), k=1)
    one = lambda i, a, b: (np.array([i]), np.array([math.hypot(a, b)]), np.array([0, 1]), np.array([a, b]), np.array([0, 2]))
    search.bucket(*one(1, 900, 400))
    assert search.best == [[(-11000, 1)]]
    offered = []
    search._offer = lambda *a: offered.append(a)
    search.bucket(*one(2, 700, 300))
    search.bucket(*one(3, 500, 850))
    assert not offered
    search.bucket(*one(4, 950, 300))
    assert len(offered) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "")], "item_id bigint, text string")
    assert search_texts(docs.limit(0), items).count() == 0
    assert search_texts(docs, items.limit(0)).count() == 0
    assert [(r.item_id, r.rank, r.doc_id) for r in search_texts(docs.union(docs), items).collect()] == [(1, 1, 1), (1, 2, 1)]
    assert search_texts(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
