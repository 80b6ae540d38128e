"""Which languages are learned. All texts and languages are made up for the test."""

import os

from pyspark.sql import functions as F

from ledgerwatch.llm.language_id import fit_languages, identify_languages

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_language_is_learned_however_many_there_are(spark):
    # Each language repeats a word of its own.
    words = [a + b + c for a in "bdfgklm" for b in ("an", "or", "it", "el", "us", "im", "ock") for c in ("er", "ing", "on", "al", "ist", "y")][:270]
    docs = spark.createDataFrame([(k, " ".join([word] * 500), f"l{k:03}") for k, word in enumerate(words)], "doc_id bigint, text string, lang string")
    got = identify_languages(docs, F.lit(False), VOCABULARY).join(docs, "doc_id")
    assert got.filter("lang_pred = lang").count() == 270


def test_rare_languages_are_not_sampled_away(spark):
    rows = [(i, "the river runs to the sea", "en") for i in range(400)] + [(1000, "der fluss", "de")]
    langs, share, log_p = fit_languages(spark.createDataFrame(rows, "id bigint, text string, lang string"), VOCABULARY, documents=20)
    assert langs == ["de", "en"] and log_p.shape[1] == 2
    assert abs(2.718281828**share[0] - 1 / 401) < 1e-6
