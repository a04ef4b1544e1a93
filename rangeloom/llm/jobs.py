"""The corpus jobs over a folder of Parquet tables.

Every job takes the Spark session and the folder, reads whole tables and returns
a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rangeloom.llm import (
    alignment,
    decontamination,
    lines,
    mixing,
    overlap,
    passages,
    pseudonyms,
    quality,
    simhash,
    toxicity,
    warc,
)
from rangeloom.sources.scratch import new_location

#: The key of the pseudonyms in :func:`pseudonymised_documents`; give your own to keep them secret.
PSEUDONYM_KEY = "documents"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles are linked at 4 or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, radius=4)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats or nearly repeats."""
    return lines.without_repeated_lines(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    return warc.archive_and_read(_table(spark, folder, "pages"), new_location(spark, "warc"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document has."""
    return passages.repeated_passages(_table(spark, folder, "documents"), width=50)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), PSEUDONYM_KEY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stems from benchmark items."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that all languages get equal shares of the tokens."""
    return mixing.mixing_rates(_table(spark, folder, "documents")).drop("text_key")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on each document.

    ``tokenizers`` is the folder of their files; by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return alignment.align(
        _table(spark, folder, "documents"),
        (files / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (files / "piece_bpe_32k.model").read_bytes(),
    )


def documents_sharing_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return overlap.similar_documents(_table(spark, folder, "documents"), words=5, percent=80)
