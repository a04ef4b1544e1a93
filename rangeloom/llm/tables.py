"""Intermediate tables and row identity shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeloom.sources.scratch import new_location


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart texts under one id; null and the empty text share one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def join_by_text(docs: DataFrame, facts: DataFrame, how: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join facts about documents back to all columns of ``docs``.

    ``facts`` holds ``doc_id``, ``text_key`` (see :func:`text_key`) and further
    columns, whose names ``docs`` must not have. Null ids match each other.
    """
    own_id, own_key = spare_name(docs, "_fact_id"), spare_name(docs, "_fact_key")
    renamed = facts.withColumnsRenamed({"doc_id": own_id, "text_key": own_key})
    same = docs[id_col].eqNullSafe(renamed[own_id]) & (text_key(docs[text_col]) == renamed[own_key])
    joined = docs.join(renamed, same, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(own_id, own_key)
