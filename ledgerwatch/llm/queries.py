"""The operators applied to a folder of ``<table>.parquet`` tables.

Tokenizer and vocabulary files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerwatch.llm.embedding_links import near_duplicate_vectors
from ledgerwatch.llm.language_id import identify_languages
from ledgerwatch.llm.language_model import score_texts
from ledgerwatch.llm.licenses import scan_licenses
from ledgerwatch.llm.near_text import near_duplicates
from ledgerwatch.llm.packing import pack_documents
from ledgerwatch.llm.page_text import extract_main_text
from ledgerwatch.llm.piece_codec import code_digests
from ledgerwatch.llm.quality_model import classify_quality
from ledgerwatch.llm.quality_rules import judge_by_ratios, log_ratios, mark_trusted
from ledgerwatch.llm.ranked_search import search_texts
from ledgerwatch.llm.repeats import repeat_digests
from ledgerwatch.session import table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_column: str, of: int, which: int = 2) -> Column:
    """Whether a row falls into one of ``of`` folds by the CRC-32 of its id in decimal."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % of == which


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, with the component each belongs to."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents, with the component each belongs to."""
    return near_duplicates(_table(spark, root, "documents"))


def coded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document encoded into pieces and decoded again."""
    return code_digests(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules with the documents labelled good and not toxic as the trusted ones."""
    good = _table(spark, root, "labels").filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    docs = _table(spark, root, "documents").select("doc_id", "text")
    # Only the n-gram counts need the labels; the verdicts are given without a join.
    return judge_by_ratios(docs, log_ratios(mark_trusted(docs, good)))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores, with one document in seven held out of training."""
    return score_texts(_table(spark, root, "documents"), fold("doc_id", 7), tokenizer_file("piece_bpe_32k.model"))


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by the classifier trained on heuristic votes."""
    return classify_quality(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages, with one document in four held out of training."""
    return identify_languages(_table(spark, root, "documents"), fold("doc_id", 4), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    return repeat_digests(_table(spark, root, "documents"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find items that leaked into the corpus."""
    return search_texts(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
