"""Removal of repeated and nearly repeated lines.

Two lines that differ in one character or one word share a deletion variant: the
same string is left when at most that character or word is deleted from each.
Every line therefore emits its variants as hashed keys. A word counts only if it
makes up at most a quarter of its line, so the edits allowed grow with the line,
and all lines with equal keys are near each other. They are compared with the
earliest of them only, and what is left of both lines is verified to be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeloom.llm.tables import join_by_text, spare_name, stored, text_key

#: Up to this many hashes of lines (16 bytes each) are broadcast; beyond, Spark picks the join.
BROADCAST_LINES = 4_000_000
#: A line may differ from another in a word of up to one such part of its characters.
WORD_PART = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
# The inverse of an odd number modulo 2**64.
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def deletion_keys(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what deletions leave of ``line``, and what each of them deletes.

    That is the number of a character, -2 less the number of a word, or -1 for the
    whole line, which comes last. Words stand between single spaces and go with
    one of these. All hashes come from one running sum, in time proportional to
    the length.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = len(codes)
    powers = np.ones((2, n + 1), np.uint64)
    powers[0, 1:], powers[1, 1:] = _ODD, _INVERSE
    powers, inverses = np.multiply.accumulate(powers, axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(codes + np.uint64(1)) * powers[:-1], dtype=np.uint64)))
    spaces = np.flatnonzero(codes == 32)
    begins, ends = np.append(0, spaces + 1), np.append(spaces, n)
    words = np.flatnonzero((ends - begins) * WORD_PART <= n) if len(spaces) else np.zeros(0, np.int64)
    # The last word goes with the space before it.
    first = np.concatenate((np.arange(n), begins[words] - (words == len(spaces)), [n]))
    size = np.concatenate((np.ones(n, np.int64), (ends - begins)[words] + 1, [0]))
    # Behind the gap every character moves up, so its power drops by the size of the gap.
    left = sums[first] + (sums[-1] - sums[first + size]) * inverses[size]
    return _mixed(left ^ _mixed((n - size).astype(np.uint64))), np.concatenate((np.arange(n), -2 - words, [-1]))


def _without(line: Column, at: Column) -> Column:
    """What the deletion ``at`` (see :func:`deletion_keys`) leaves of ``line``."""
    words = F.filter(F.split(line, " "), lambda _, i: i != -2 - at)
    character = F.concat(F.substr(line, F.lit(1), at), F.substr(line, at + 2))
    return F.when(at == -1, line).when(at >= 0, character).otherwise(F.array_join(words, " "))


def _half_keys(line: Column, count: Column) -> Column:
    """Keys of which two lines that differ in one character or word share at least one; ``count`` is the number of words.

    The difference leaves the first or the second half of the words of the line
    with fewer words as it is. A line may be that one or have one word more, hence
    two counts. With one or two words, halves of the characters are needed too.
    """
    size = F.char_length(line)
    keys = []
    for fewer in (count, F.greatest(count - 1, F.lit(1))):
        half = F.greatest(F.floor(fewer / 2).cast("int"), F.lit(1))
        rest = F.greatest(fewer - half, F.lit(1))
        keys.append(F.xxhash64(F.lit("first words"), F.call_function("substring_index", line, F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("last words"), F.call_function("substring_index", line, F.lit(" "), -rest)))
    halves = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        halves.append(F.xxhash64(F.lit("head"), F.substr(line, F.lit(1), half)))
        halves.append(F.xxhash64(F.lit("tail"), F.substr(line, size - (shorter - half) + 1)))
    return F.array_distinct(F.when(count > 2, F.array(*keys)).otherwise(F.array(*keys, *halves)))


def _document_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``doc_id``, ``text_key``, ``line_no`` from 0, ``line`` and its digest ``line_key``."""
    lines = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumn("line_key", F.unhex(F.md5(F.col("line").cast("binary"))))


def _half_rows(lines: DataFrame) -> DataFrame:
    """``line_hash`` and ``half`` for each of the keys of every line."""
    # The count is a column of its own, so each line is searched for spaces once.
    counted = lines.select("line", (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("count"))
    return counted.select(F.xxhash64("line").alias("line_hash"), F.explode(_half_keys(F.col("line"), F.col("count"))).alias("half"))


def _likely_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines, ``line_key`` and ``line``, that share a half with a different line.

    All others have no near repeat, so they need no variants.
    """
    halves = _half_rows(lines)
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a <> b").select("half")
    hashes = stored(halves.join(shared, "half", "left_semi").select("line_hash").distinct(), "likely-line-hashes")
    if hashes.count() <= BROADCAST_LINES:
        hashes = F.broadcast(hashes)
    likely = lines.withColumn("line_hash", F.xxhash64("line")).join(hashes, "line_hash", "left_semi")
    return likely.select("line_key", "line").distinct()


def _variants(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit ``(line_key, first, variant, at)`` for every deletion; see :func:`deletion_keys`."""
    for batch in rows:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            keys, at = zip(*(deletion_keys(line) for line in part.column("line").to_pylist()))
            own = pa.array(np.repeat(np.arange(len(part)), [len(k) for k in keys]))
            columns = [part.column("line_key").take(own), part.column("first").take(own)]
            columns += [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(at).astype(np.int32))]
            yield pa.record_batch(columns, ["line_key", "first", "variant", "at"])


def _near_repeats(likely: DataFrame) -> DataFrame:
    """The ``line_key`` of every line in ``likely`` that is near one with a smaller ``first``."""
    place = likely.schema["first"].dataType.simpleString()
    emitted = likely.select("line_key", "line", "first").mapInArrow(_variants, f"line_key binary, first {place}, variant long, at int")
    # Few variants meet another one; the rest leave after a single shuffle.
    met = emitted.withColumn("n", F.count("*").over(Window.partitionBy("variant"))).where("n > 1").drop("n")
    keyed = stored(met, "line-variants")
    # Lines that agree without their character or word at the same place differ in that only, so the
    # earliest of them stands for all. A whole line lacks a character or word of those it is a variant of.
    earliest = F.min_by(F.struct("line_key", "at"), "first").alias("partner")
    cut, whole = keyed.where("at <> -1"), keyed.where("at = -1")
    replaced = cut.groupBy("variant", "at").agg(F.count("*").alias("n"), earliest).where("n > 1").drop("n")
    pairs = (
        cut.join(replaced, ["variant", "at"])
        .select("line_key", "at", "partner")
        .union(whole.join(cut.groupBy("variant").agg(earliest), "variant").select("line_key", "at", "partner"))
        .union(cut.join(whole.select("variant", F.struct("line_key", "at").alias("partner")), "variant").select("line_key", "at", "partner"))
        .select("line_key", "at", F.col("partner.line_key").alias("partner"), F.col("partner.at").alias("near_at"))
        .where("line_key <> partner")
        .dropDuplicates(["line_key", "partner"])
    )
    partners = likely.select(F.col("line_key").alias("partner"), F.col("line").alias("near"), F.col("first").alias("before"))
    same = _without(F.col("line"), F.col("at")) == _without(F.col("near"), F.col("near_at"))
    return pairs.join(likely, "line_key").join(partners, "partner").where((F.col("before") < F.col("first")) & same).select("line_key").distinct()


def repeated_lines(docs: DataFrame, min_near_chars: int = 20) -> DataFrame:
    """The numbers, from 0, of the lines that repeat an earlier one: ``doc_id``, ``text_key``, ``dropped``.

    Lines are ordered by document id (rows without one come last) and then by
    their place in the text. A line is dropped if an equal line comes before it.
    Lines of at least ``min_near_chars`` characters are also dropped if such a
    line before them, kept or not, differs in one inserted, deleted or replaced
    character, or in one such word that makes up at most a quarter of its line. Blank lines stay. Documents that lose nothing are left out.
    """
    lines = _document_lines(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no")
    placed = lines.select("line_key", place.alias("place"))
    firsts = stored(placed.groupBy("line_key").agg(F.min("place").alias("first")), "first-lines")
    likely = stored(_likely_lines(lines.where(F.char_length("line") >= min_near_chars)).join(firsts, "line_key"), "likely-lines")
    near = _near_repeats(likely).withColumn("near", F.lit(True))
    kept = firsts.join(near, "line_key", "left")
    dropped = placed.join(kept, "line_key").where("near OR place <> first")
    return dropped.groupBy("place.doc_id", "place.text_key").agg(F.collect_list("place.line_no").alias("dropped"))


def without_repeated_lines(docs: DataFrame, min_near_chars: int = 20) -> DataFrame:
    """The rows of ``docs`` without the lines that :func:`repeated_lines` names.

    All rows and columns stay; a text whose lines were all said before becomes
    empty, and ``n_chars``, if there is such a column, is counted anew. Null texts
    stay null. Rows that repeat an id with the same text are one document and
    lose the same lines.
    """
    name = spare_name(docs, "dropped_lines")
    joined = join_by_text(docs, repeated_lines(docs, min_near_chars).withColumnRenamed("dropped", name), "left")
    split = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(name))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n"))
    result = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
    return result.drop(name)
