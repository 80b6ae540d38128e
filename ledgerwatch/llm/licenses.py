"""License notices in texts, with DataFrame expressions only.

Phrases that name a license are found where their words stand. Reworded or
wrapped notices are found by an exact set-similarity join of text blocks with
notice templates: a block belongs to a template when it holds at least 85 % of the
template's distinct words. Words are ordered by their frequency in all documents,
rarest first, so a block can only belong to a template if the two share one of the
template's few rarest words (prefix filter), have enough template words at all
(length filter), and have enough of them left behind the first shared one
(positional filter). Only what passes these is compared in full. The templates are
constants, so every row is joined where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A block holds BLOCK words, and the next one starts half a block later. So every
#: notice of up to half a block, which all templates are, lies in one block whole.
BLOCK = 64
#: Percentage of a template's distinct words that a block must hold.
CONTAINMENT = 85

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Operative words of public license notices, each with its label.
TEMPLATES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution international license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "licensed under cc by nd"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal public domain dedication"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "no part of this publication may be reproduced or transmitted in any form or by any means without prior written permission of the publisher"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


@dataclass
class Template:
    """A template's distinct words as frequency ranks, ascending, and how many a block must hold."""

    label: str
    ranks: list[int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        return self.ranks[: len(self.ranks) - self.needed + 1]

    def column(self) -> Column:
        return F.struct(
            F.lit(self.label).alias("label"), F.lit(self.ranks).alias("ranks"), F.lit(self.needed).alias("needed"), F.lit(self.prefix).alias("prefix")
        )


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_column), F.lit(""))), F.lit(WORD), F.lit(0))


def words_by_frequency(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` from the rarest to the most frequent word, by the documents that hold it.

    ``words`` has one column of word arrays. One row per word of the vocabulary reaches the driver.
    """
    held = words.select(F.explode(F.array_intersect(F.col(words.columns[0]), F.lit(vocabulary))).alias("word"))
    counts = {row.word: row.n for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _ranked(templates: list[tuple[str, str]], order: list[str]) -> list[Template]:
    rank = {word: k for k, word in enumerate(order, 1)}
    out = []
    for label, text in templates:
        ranks = sorted(rank[word] for word in set(re.findall(WORD, text)))
        out.append(Template(label, ranks, -(-CONTAINMENT * len(ranks) // 100)))
    return out


def _starts(phrase: str) -> Column:
    """Places among ``spots`` where the phrase's words stand consecutively."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        found = F.get("words", i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found &= F.coalesce(F.get("words", i + k) == part, F.lit(False))
        return found

    return F.filter("spots", stands)


def _matches(templates: list[Template]) -> Column:
    """Pairs of a block in ``blocks`` and a template that it holds: first word, label and containment."""

    def passes(ranks: Column, t: Column) -> Column:
        needed, n = t["needed"], F.size(ranks)
        shared = F.array_min(F.array_intersect(F.slice(ranks, 1, F.greatest(n - needed + 1, F.lit(0))), t["prefix"]))
        behind = F.least(F.size(t["ranks"]) - F.array_position(t["ranks"], shared), n - F.array_position(ranks, shared))
        return (n >= needed) & shared.isNotNull() & (behind + 1 >= needed) & (F.size(F.array_intersect(ranks, t["ranks"])) >= needed)

    def held(block: Column) -> Column:
        return F.transform(
            F.filter(F.array(*[t.column() for t in templates]), lambda t: passes(block["ranks"], t)),
            lambda t: F.struct(
                block["first_word"].alias("first_word"),
                t["label"].alias("label"),
                (F.size(F.array_intersect(block["ranks"], t["ranks"])) / F.size(t["ranks"])).alias("containment"),
            ),
        )

    return F.flatten(F.transform("blocks", held))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License phrases and notices of every text.

    Words are runs of letters, digits and characters beyond ASCII, in lower case; a
    null text has none. ``templates`` has pairs of a label and a notice of at most
    half a block of words. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (the first and last such place, from 0, or null), ``base_labels``
    (of the phrases), ``labels`` (of phrases and notices), ``score`` (the greatest
    containment of a notice found, else 0) and ``notices`` (the blocks found).
    """
    vocabulary = sorted({word for _, text in templates for word in re.findall(WORD, text)})
    texts = docs.select(F.col(id_column).alias("doc_id"), _words(text_column).alias("words"))
    order = words_by_frequency(texts.select("words"), vocabulary)
    ranked = _ranked(templates, order)
    rare = {order[rank - 1] for t in ranked for rank in t.prefix}
    marks = sorted(rare | {phrase.split()[0] for phrase in PHRASES})

    spots = F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(marks), i)))
    marked = texts.select("doc_id", "words", F.size("words").cast("bigint").alias("n_words"), spots.alias("spots"))

    half = BLOCK // 2
    numbers = F.transform("spots", lambda i: F.floor(i / half).cast("int"))
    numbers = F.array_distinct(F.concat(numbers, F.filter(F.transform(numbers, lambda b: b - 1), lambda b: b >= 0)))

    def block(number: Column) -> Column:
        ranks = F.transform(F.slice("words", number * half + 1, BLOCK), lambda word: F.array_position(F.lit(order), word))
        ranks = F.array_sort(F.array_distinct(F.filter(ranks, lambda rank: rank > 0)))
        return F.struct((number * half).alias("first_word"), ranks.cast("array<int>").alias("ranks"))

    starts = [_starts(phrase) for phrase in PHRASES]
    cut = marked.select(
        "doc_id", "n_words",
        F.array(*starts).alias("starts"),
        F.transform(numbers, block).alias("blocks"),
    )
    base = F.array_compact(F.array(*[F.when(F.size(F.get("starts", F.lit(k))) > 0, label) for k, label in enumerate(PHRASES.values())]))
    found = cut.select("doc_id", "n_words", F.flatten("starts").alias("places"), base.alias("base"), _matches(ranked).alias("notices"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.col("notices.label"))).alias("labels"),
        F.coalesce(F.array_max(F.col("notices.containment")), F.lit(0.0)).alias("score"),
        "notices",
    )
