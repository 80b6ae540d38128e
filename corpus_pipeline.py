"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All but the last return the columns
of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.batches import staged
from ledgerwatch.llm.language_id import keep_identified
from ledgerwatch.llm.near_text import keep_first_copies
from ledgerwatch.llm.packing import pack_documents
from ledgerwatch.llm.quality_model import keep_good
from ledgerwatch.llm.queries import tokenizer_file
from ledgerwatch.llm.repeats import without_repeats
from ledgerwatch.session import table_path

#: Bytes of a repeated passage. Fifty words of English take more, nearly always.
PASSAGE = 240


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs, tokenizer_file("piece_bpe_32k.model"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_copies(docs)


def no_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return without_repeats(docs, length=PASSAGE)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "stage")
    return docs
