"""Language identification with segmentation-marginalised unigrams.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A text's likelihood in a language is the product over its words of
the sum over all their segmentations, found by a forward recursion for all
languages at once; Bayes' rule turns the likelihoods into a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.llm.batches import add_columns, slices, text_buffer
from ledgerwatch.llm.lattice import WordScores, expected_uses, read_pieces, reestimated
from ledgerwatch.llm.words import find_words

#: About how many labelled documents of each language its piece probabilities are fitted to.
TRAINING_DOCUMENTS = 5_000
UNKNOWN = "und"


def fit_languages(labelled: DataFrame, vocabulary: str, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log shares, and log piece probabilities with a column for each.

    ``labelled`` has ``id``, ``text`` and a non-null ``lang``. Every language in it is
    learned, at the cost of one number per piece of the vocabulary. From languages
    with more than ``documents`` rows, about that many, with the smallest id hashes,
    are used. The languages' shares are those of all rows.
    """
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    large = {lang: int(documents / n * 2**32) for lang, n in sizes.items() if n > documents}
    if large:
        limit = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("lang")]
        labelled = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(2**32)) < F.coalesce(limit, F.lit(2**32)))
    pieces = read_pieces(vocabulary)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, uses = read_pieces(vocabulary), {}
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    rows = part.filter(pc.equal(part.column("lang"), lang))
                    words = find_words(*text_buffer(rows.column("text")))
                    _, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                    words.starts, words.ends = words.starts[at], words.ends[at]
                    uses[lang] = uses.get(lang, 0) + expected_uses(own, words, n, own.scores)
        for lang, found in uses.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "piece": used, "uses": found[used]})

    found = labelled.select("text", "lang").mapInArrow(expect, "lang string, piece bigint, uses double")
    found = found.groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
    share = np.array([sizes[lang] for lang in langs], float)
    uses = np.zeros((pieces.size, len(langs)))
    rows = found.toPandas()
    uses[rows["piece"].astype(int), np.searchsorted(np.array(langs, object), rows["lang"].to_numpy(object)).astype(int)] = rows["uses"]
    everywhere = reestimated(uses.sum(axis=1), pieces.scores, 1000) if langs else pieces.scores
    log_p = np.stack([reestimated(uses[:, k], everywhere, 1000) for k in range(len(langs))], axis=1) if langs else uses
    return langs, np.log(share / share.sum()), log_p


def _predictor(docs: DataFrame, learn_from: Column, vocabulary: str, id_column: str, text_column: str, lang_column: str):
    """A function that adds the predicted language and its probability."""
    labelled = docs.filter(learn_from & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    langs, prior, log_p = fit_languages(labelled, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(log_p)
    cache: list[WordScores] = []

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column(text_column)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not langs:
            return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))]
        if not cache:
            cache.append(WordScores(read_pieces(vocabulary), shared.value, 1 << 19))
        words = find_words(*text_buffer(column))
        sums = np.concatenate([np.zeros((1, len(langs))), np.cumsum(cache[0](words), axis=0)])[words.first]
        total = np.diff(sums, axis=0) + prior
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        best = [langs[k] if ok else UNKNOWN for k, ok in zip(total.argmax(axis=1), letters)]
        return [pa.array(best), pa.array(np.where(letters, score, 0.0))]

    return predict


def identify_languages(
    docs: DataFrame,
    held_out: Column,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Predict every text's language, learning from rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the posterior
    probability of that language. Texts that are null or have no letter get
    ``und`` and 0, as does everything when no row has a language to learn from.
    """
    predict = _predictor(docs, ~held_out, vocabulary, id_column, text_column, lang_column)
    plain = docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), F.col(text_column).alias(text_column))
    return add_columns(plain, text_column, predict, {"lang_pred": "string", "score": "double"})


def keep_identified(
    docs: DataFrame, vocabulary: str, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with probability ``least`` or more, unchanged.

    Where no row says its language there is nothing to judge by, and all rows stay.
    """
    predict = _predictor(docs, F.lit(True), vocabulary, id_column, text_column, lang_column)
    found = add_columns(docs, text_column, predict, {"_lang": "string", "_share": "double"}, keep_text=True)
    if docs.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).isEmpty():
        return docs
    return found.filter((F.col("_lang") != UNKNOWN) & (F.col("_share") >= least)).select(*docs.columns)
