"""Documents that share most of their word n-grams.

The overlaps of all documents are the product of the document by n-gram matrix
with its transpose. It is sparse and computed in blocks: n-grams are the columns
and sit in different partitions, the documents that hold a common n-gram are cut
into blocks of rows, and the counts of a pair are added up over the columns.
What the sizes of two sets say about their largest possible overlap keeps most
of the matrix out of the product:

* A document with too many n-grams that nobody else has cannot reach the wanted
  similarity, whatever it is compared with.
* With all n-grams in one order, rarest first, two similar sets meet in their
  first few ones. The common ones, which most pairs share, never enter.
* Marks of a few hundred bits bound from below in how many n-grams two sets
  differ. Pairs that differ in more than their sizes allow are not emitted.
* A pair is dropped when the counts so far and what is left of the smaller set
  do not reach the needed overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rangeloom.llm.components import connected_components
from rangeloom.llm.tables import stored

#: Bytes of text hashed at once; a longer text is taken whole.
HASHED_BYTES = 2_000_000
#: Rows of one block of the product.
BLOCK_ROWS = 1_000
#: So many eighths of the n-grams, chosen by their hash, are counted over all documents.
COUNTED = 3
#: Bits that mark the keys whose rows are looked for; 8 MB, however many keys there are.
KEY_BITS = 1 << 26
#: 64-bit words of a set's marks.
MARK_WORDS = 8

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.Generator(np.random.PCG64(42)).integers(0, 2**64, 256, np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[_SPACES] = 0
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them, one to one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingle_sets(text: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of runs of ``words`` words in each text, and where each text's hashes end.

    ``text`` holds the bytes of all texts, which start at ``offsets`` (the last
    one is the end). Words are separated by ASCII white space and A-Z counts as
    a-z. A text with fewer words has one hash, of all of them; without words none.
    """
    count = len(offsets) - 1
    word = ~_SPACES[text]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = word[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(count, np.int64)
    # A word's hash weighs each byte by a power of its place; the place of the word itself is divided out.
    sums = np.add.reduceat(_BYTE_VALUES[text] * _powers(_STEP, len(text)), starts)
    hashes = _mixed(sums * _powers(pow(_STEP, -1, 2**64), len(text))[starts])

    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    doc = np.repeat(np.arange(count), n_shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + bounds[doc]
    end = bounds[doc + 1]
    total = np.zeros(len(doc), np.uint64)
    for k, weight in enumerate(_powers(0xD6E8FEB86659FD93, words)):
        inside = at + k < end
        total[inside] += hashes[at[inside] + k] * weight
    shingles = _mixed(total)
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.cumsum(np.bincount(doc[new], minlength=count))


def parity_marks(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each set a row of bits; each n-gram flips one of them.

    What two sets share flips the same bits in both. So the bits in which their
    marks differ are at most as many as the n-grams that only one of them has.
    """
    starts = np.concatenate(([0], ends[:-1]))
    filled = np.flatnonzero(ends > starts)
    marks = np.zeros((len(ends), MARK_WORDS), np.uint64)
    if len(filled):
        bits = np.uint64(1) << (grams >> np.uint64(6) & np.uint64(63))
        words = (grams >> np.uint64(12)) % np.uint64(MARK_WORDS)
        for word in range(MARK_WORDS):
            marks[filled, word] = np.bitwise_xor.reduceat(bits * (words == word), starts[filled])
    return marks


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + HASHED_BYTES, "right")) - 1)
        yield start, end
        start = end


def with_shingles(docs: DataFrame, words: int, eighths: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n, set_key, marks, grams)`` per row of ``docs``.

    ``n`` is the size of the text's set of shingles and ``set_key`` a hash of
    the set, null if it is empty. ``grams`` holds the hashes in the set; or only
    so many ``eighths`` of all possible ones, and then ``marks`` is empty.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            column = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            _, ends, data = column.buffers()
            offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            for i, j in _chunks(offsets):
                grams, ends = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], words)
                sizes = np.diff(ends, prepend=0)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(grams ^ np.uint64(_STEP)))))
                keys = _mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
                marks = parity_marks(grams, ends)[:, : 0 if eighths < 8 else MARK_WORDS]
                if eighths < 8:
                    kept = (grams & np.uint64(7)) < eighths
                    ends = np.concatenate(([0], np.cumsum(kept)))[ends]
                    grams = grams[kept]
                lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(grams.view(np.int64)))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "n": pa.array(sizes.astype(np.int64)),
                        "set_key": pa.array(keys, mask=sizes == 0),
                        "marks": pa.array(marks.view(np.int64).tolist(), pa.list_(pa.int64())),
                        "grams": lists,
                    }
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {kind}, n long, set_key long, marks array<long>, grams array<long>")


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the only column of ``keys``, and a few others; null is a key too.

    Every task gets a bitmap of the keys' hashes, whose size is bounded, so that
    wide rows are found without being shuffled. An exact join can follow.
    """
    block_bits = 8 * 4096  # what one bitmap of Spark holds

    def place(column: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
        return F.floor(slot / block_bits), slot % block_bits

    block, bit = place(keys.columns[0])
    marked = keys.select(block.alias("_block"), bit.alias("_bit")).repartition("_block")
    bitmaps = marked.groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    block, bit = place(key)
    byte = F.conv(F.hex(F.substr("_bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_block", block).join(F.broadcast(bitmaps), "_block")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def _sets_with_partners(sets: DataFrame, counted: DataFrame, percent: int) -> DataFrame:
    """The distinct sets ``(set_key, n, doc_id)`` that may have a partner; ``doc_id`` is one document that has the set.

    A set can miss at most ``100 - percent`` percent of its n-grams in its
    partner, so those that no other set has must not be more than that.
    ``counted`` holds the n-grams that are looked at.
    """
    distinct = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("n").alias("n"), F.min("doc_id").alias("doc_id"))
    owners = counted.select("set_key", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
    alone = owners.where("set_key = other").groupBy("set_key").agg(F.count("*").alias("alone"))
    return distinct.join(alone, "set_key", "left").where(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")).drop("alone")


def _first_grams(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each set, as many as a partner cannot miss all of: ``(gram, key, n, marks, place)``.

    ``place`` is the n-gram's place in its set, from 0 on. N-grams that only one
    set has come first, and are left out.
    """
    grams = sets.select("set_key", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    found = grams.join(shared, "gram")
    by_set = Window.partitionBy("set_key")
    # Counted from the end of the set, since the n-grams left out come first.
    placed = found.withColumn("left", F.count("*").over(by_set) - F.row_number().over(by_set.orderBy("sets", "gram")) + 1)
    first = placed.join(sets.select("set_key", "n", "marks"), "set_key").where(100 * F.col("left") >= percent * F.col("n"))
    return first.select("gram", F.col("set_key").alias("key"), "n", "marks", (F.col("n") - F.col("left")).alias("place"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs (a, b)`` whose sets are similar, by their exact overlap.

    A set that many pairs start with is copied, so that each copy meets at most
    a bounded number of them.
    """
    pairs = stored(pairs, "pairs")
    load = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = pairs.join(load, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    left = (
        rows_with_keys(sets.select("set_key", "grams"), "set_key", pairs.select("a"))
        .join(load, F.col("set_key") == F.col("a"))
        .select("a", F.col("grams").alias("grams_a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    )
    right = rows_with_keys(sets.select(F.col("set_key").alias("b"), F.col("grams").alias("grams_b")), "b", pairs.select("b"))
    both = dealt.join(left, ["a", "block"]).join(right, "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.select("a", "b", common.alias("common"), (F.size("grams_a") + F.size("grams_b")).alias("sizes")).where(
        100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))
    ).select("a", "b")


def _apart(x: str, y: str) -> Column:
    """The number of bits in which the marks of two rows differ."""
    return sum((F.bit_count(F.col(f"{x}.marks")[i].bitwiseXOR(F.col(f"{y}.marks")[i])) for i in range(MARK_WORDS)), F.lit(0))


def _may_be_similar(percent: int, x: str, y: str) -> Column:
    """Whether two rows' sizes and marks allow their sets to be similar."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    sizes_fit = 100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)
    return sizes_fit & ((100 + percent) * _apart(x, y) <= (100 - percent) * (n_x + n_y))


def _links_to_leaders(firsts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between each set and the closest leader that it shares an n-gram with, by their marks.

    An n-gram has two leaders: the most typical of its sets (in a set with few
    n-grams of its own, shared ones have an early place) and one that differs from
    n-gram to n-gram.
    """
    row = [F.col(c) for c in ("key", "n", "marks")]
    typical = F.min(F.struct(F.col("place").cast("long").alias("rank"), *row)).alias("typical")
    other = F.min(F.struct(F.xxhash64("gram", "key").alias("rank"), *row)).alias("other")
    leaders = firsts.groupBy("gram").agg(typical, other).select("gram", F.explode(F.array("typical", "other")).alias("y"))
    met = firsts.select("gram", F.struct(*row).alias("x")).join(leaders, "gram").where((F.col("x.key") != F.col("y.key")) & _may_be_similar(percent, "x", "y"))
    closest = met.groupBy(F.col("x.key").alias("b")).agg(F.min(F.struct(_apart("x", "y").alias("apart"), F.col("y.key").alias("key"))).alias("lead"))
    return _similar(closest.select(F.col("lead.key").alias("a"), "b"), sets, percent)


def _links_across(firsts: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share an n-gram but are in different groups so far.

    Sets of one group need no comparison. Of two sets in different groups at
    least one is outside the n-gram's largest group, so only those start a pair.
    """
    labelled = stored(
        firsts.join(groups, F.col("key") == F.col("node"), "left").select("gram", "key", "n", "marks", "place", F.coalesce("component", "key").alias("part")),
        "first-grams",
    )
    parts = labelled.groupBy("gram", "part").agg(F.count("*").alias("members"))
    mixed = (
        parts.groupBy("gram")
        .agg(F.max(F.struct("members", "part")).alias("most"), F.sum("members").alias("members"))
        .where("members > most.members")
        .select("gram", F.col("most.part").alias("largest"), F.ceil((F.col("members") - F.col("most.members")) / BLOCK_ROWS).alias("blocks"))
    )
    rows = labelled.join(mixed, "gram")
    x = rows.where("part <> largest").withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).alias("x")
    y = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("y")
    once = (F.col("y.part") == F.col("y.largest")) | (F.col("x.key") < F.col("y.key"))
    fits = _may_be_similar(percent, "x", "y")
    met = x.join(y, ["gram", "block"]).where((F.col("x.part") != F.col("y.part")) & once & fits)
    counted = met.groupBy(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).agg(
        F.count("*").alias("common"),
        F.first(F.col("x.n") + F.col("y.n")).alias("sizes"),
        # After the last common n-gram seen, each set has this many left.
        F.min(F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) - 1).alias("left"),
    )
    possible = counted.where((100 + percent) * (F.col("common") + F.col("left")) >= percent * F.col("sizes"))
    return _similar(possible.select("a", "b"), sets, percent)


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents whose sets of ``words``-word shingles are linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest id that links lead to. Groups are
    transitive. A text with fewer words is one shingle; null texts and texts
    without words have an empty set, are linked with nothing and keep their own
    id. Repeated rows stay repeated; rows with a null id take part, and get a
    null ``component_id`` only if nothing in their group has an id.

    Documents with equal sets are compared once. First every set is compared with
    one that leads the sets of an n-gram, which joins large groups of near copies;
    then only pairs across the groups found are left. Shingles and sets are told
    apart by 64-bit hashes.
    """
    # The n-grams counted take about as much room as the texts, so they are made where they are needed and not stored.
    sets = stored(with_shingles(docs, words, 0, id_col, text_col).select("doc_id", "n", "set_key"), "sets")
    counted = with_shingles(docs, words, COUNTED, id_col, text_col)
    able = stored(_sets_with_partners(sets, counted, percent), "sets-with-partners")
    texts = rows_with_keys(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", able.select("doc_id"))
    whole = with_shingles(texts, words).select("set_key", "n", "marks", "grams")
    whole = stored(whole.join(able.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "whole-sets")

    firsts = stored(_first_grams(whole, percent), "first-grams")
    led = stored(_links_to_leaders(firsts, whole, percent), "links")
    groups = stored(connected_components(led), "groups")
    across = stored(_links_across(firsts, groups, whole, percent), "links")
    groups = connected_components(led.union(across))

    labelled = groups.withColumnRenamed("node", "set_key")
    least = sets.groupBy("set_key").agg(F.min("doc_id").alias("least")).where("set_key IS NOT NULL")
    labelled = stored(least.join(labelled, "set_key", "left").select("set_key", "least", F.coalesce("component", "set_key").alias("component")), "groups")
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
