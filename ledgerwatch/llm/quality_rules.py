"""Quality rules and importance of texts, with DataFrame expressions only.

Rules on length and repetition reject texts outright. The others are judged by how
much more likely their n-grams are in trusted documents than in the corpus as a
whole: words and word pairs are hashed into buckets, both sides give a smoothed
multinomial over the buckets, and a text's mean log-likelihood ratio is held
against a fixed threshold. Every document gets the same verdict whatever the
order or partitioning of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 14
#: Mean log-likelihood ratio per n-gram below which a text is unlike the trusted ones.
THRESHOLD = -0.1
WINDOW = 8
#: Bits of the map that tells most untrusted documents apart; 64 of them make a row.
MAP_BITS = 1 << 25


def _size(items: str | Column) -> Column:
    return F.size(items).cast("bigint")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _measured(texts: DataFrame) -> DataFrame:
    """Counts behind the rules. Each step names what several expressions of the next one use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(_without(line, WHITE)) > 0)
    worded = texts.select(
        "id",
        _size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("n_words"),
        F.length(_without(text, WHITE)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        _hashed(text).alias("hashes"),
    )
    windows = F.when(
        F.size("hashes") > WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
        ),
    )
    windowed = worded.select(
        "id", "n_words", "word_chars", "n_symbols", "hashes",
        (_size("lines") - _size(F.array_distinct("lines"))).alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window pay for sorting them.
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
    )
    sorted_ = windowed.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "hashes", placed.alias("placed"))
    same = lambda x, i, other: F.coalesce(x["w"] == F.get("placed", i + other)["w"], F.lit(False))
    repeated = F.filter("placed", lambda x, i: same(x, i, 1) | (F.when(i > 0, same(x, i, -1)).otherwise(False)))
    starts = sorted_.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, start: F.struct((start + WINDOW).alias("end"), (a["n"] + start + WINDOW - F.greatest(a["end"], start)).alias("n")),
        lambda a: a["n"],
    )
    return starts.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        "hashes",
    )


def _hashed(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _grams(hashes: str) -> Column:
    """Buckets of all words and word pairs."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pairs)


def split_by_map(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that may be among ``ids``, and those that surely are not, without a shuffle of ``docs``.

    Hashed ids set bits of a map, which is broadcast. Its size is bounded, so the more
    ids there are, the more other documents may be among them.
    """
    placed = lambda rows: rows.withColumn("_bit", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MAP_BITS)))
    row, place = F.shiftright("_bit", 6), (F.col("_bit") % 64).cast("int")
    bits = placed(ids).select(row.alias("_row"), place.alias("_place")).groupBy("_row").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    found = placed(docs).withColumn("_row", row).join(F.broadcast(bits), "_row", "left")
    maybe = F.coalesce(F.getbit("_bits", place), F.lit(0)) == 1
    return found.where(maybe).select(*docs.columns), found.where(~maybe).select(*docs.columns)


def mark_trusted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``text`` and ``trusted`` of every document; ``ids`` has each trusted ``doc_id`` once."""
    maybe, others = split_by_map(docs, ids)
    joined = maybe.join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    return joined.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).union(others.select("text", F.lit(False)))


def log_ratios(texts: DataFrame) -> list[float]:
    """Per bucket the log of its probability in trusted texts over that in all texts.

    ``texts`` has ``text`` and a boolean ``trusted``. Both counts start at one.
    """
    hashed = texts.select("trusted", _hashed(F.coalesce("text", F.lit(""))).alias("hashes"))
    counts = hashed.select("trusted", F.explode(_grams("hashes")).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("trusted")
    )
    raw, trusted = [1] * BUCKETS, [1] * BUCKETS
    for bucket, n, m in counts.collect():  # BUCKETS rows at most
        raw[bucket] += n
        trusted[bucket] += m
    shift = math.log(sum(raw)) - math.log(sum(trusted))
    return [math.log(t) - math.log(r) + shift for t, r in zip(trusted, raw)]


def judge_quality(docs: DataFrame, trusted: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, rule outcome and verdict for every text, as ``judge_by_ratios`` returns them.

    ``trusted`` is a condition on ``docs`` that marks the trusted documents.
    """
    marked = docs.select(F.col(text_column).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    return judge_by_ratios(docs, log_ratios(marked), id_column, text_column)


def judge_by_ratios(docs: DataFrame, log_ratio: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, rule outcome and verdict for every text, given the log ratio of each bucket.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words inside
    eight-word windows found at least twice in the text), ``base_failed`` (fewer
    than 20 words, or more than 30 % repeated), ``importance`` (mean log ratio per
    n-gram) and ``kept``. A null text has no words, so it fails.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ratios = F.array(*[F.lit(x) for x in log_ratio])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = _measured(texts).withColumn("grams", _grams("hashes"))
    total = F.aggregate("grams", F.lit(0.0), lambda a, bucket: a + F.get(ratios, bucket))
    scored = scored.withColumn("importance", F.when(F.size("grams") > 0, total / F.size("grams")))
    return scored.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        "importance",
        (~failed & F.coalesce(F.col("importance") >= THRESHOLD, F.lit(False))).alias("kept"),
    )
