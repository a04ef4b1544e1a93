"""Near-duplicate documents by SimHash fingerprints.

A fingerprint summarises the word shingles of a text in 64 bits; texts that
differ in few places differ in few bits. Fingerprints are compared bit-sliced:
64 of them lie side by side as 64 bit planes, one machine word each, so one
bitwise operation advances 64 distances at once. Distances are kept in
carry-save counters, and a block is dropped as soon as all of its distances
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.components import connected_components
from rangeloom.llm.tables import join_by_text, spare_name, stored, text_key

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number; 0 without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit a byte, which keeps the additions narrow.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, text_key, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(fps.view(np.int64))], ["doc_id", "text_key", "fp"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"), text.cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {kind}, text_key long, fp long")


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the label trees of the linked members ``a[i]`` and ``b[i]``."""
    while True:
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b)[apart], np.minimum(of_a, of_b)[apart])
        while not np.array_equal(labels, further := labels[labels]):
            labels = further


def _within_radius(planes: np.ndarray, fps: np.ndarray, word: np.ndarray, alive: np.ndarray, radius: int):
    """Compare ``fps[i]`` with the 64 members in ``word[i]``.

    ``alive`` marks the members to compare with. Returns the rows that still
    have members within ``radius``, and those members as bit masks.
    """
    levels = max(1, radius.bit_length())
    start = (1 << levels) - 1 - radius  # one difference more than the radius overflows the counter
    rows = np.arange(len(fps))
    everywhere = ~np.uint64(0)
    count = [np.full(len(fps), everywhere if start >> k & 1 else 0, np.uint64) for k in range(levels)]

    def add(carry: np.ndarray, level: int, alive: np.ndarray) -> np.ndarray:
        for k in range(level, levels):
            count[k], carry = count[k] ^ carry, count[k] & carry
        return alive & ~carry

    for bit in range(0, BITS, 3):
        differ = [planes[b][word] ^ (-(fps >> np.uint64(b) & np.uint64(1))) for b in range(bit, min(bit + 3, BITS))]
        differ += [np.zeros_like(alive)] * (3 - len(differ))
        x, y, z = differ
        # A full adder turns three bits into a sum and a carry.
        alive = add(x ^ y ^ z, 0, alive)
        alive = add((x & y) | (z & (x ^ y)), 1, alive)
        if bit % 12 == 9:
            keep = np.flatnonzero(alive)
            if len(keep) < 0.7 * len(alive):
                rows, alive, fps, word = rows[keep], alive[keep], fps[keep], word[keep]
                count = [c[keep] for c in count]
    keep = np.flatnonzero(alive)
    return rows[keep], alive[keep]


def link_members(bucket: np.ndarray, fps: np.ndarray, radius: int, chunk: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints that lie within ``radius`` inside each bucket.

    ``bucket`` is sorted. The links returned join the same fingerprints as all
    pairs within the radius would, but there are fewer of them than members.
    """
    firsts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(firsts, len(bucket)))
    alone = np.repeat(sizes == 1, sizes)
    if alone.all():
        return fps[:0], fps[:0]
    fps, sizes = fps[~alone], sizes[sizes > 1]
    words = -(-sizes // 64)  # each bucket fills whole words
    first_word = np.cumsum(words) - words
    rank = np.arange(len(fps)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slot = np.repeat(first_word, sizes) * 64 + rank
    member = np.full(int(words.sum()) * 64, -1, np.int64)
    member[slot] = np.arange(len(fps))

    def packed(flags: np.ndarray) -> np.ndarray:
        at = np.zeros(len(member), np.uint8)
        at[slot] = flags
        return np.packbits(at, bitorder="little").view("<u8")

    planes = [packed(fps >> np.uint64(b) & np.uint64(1)) for b in range(BITS)]
    filled = packed(np.ones(len(fps), np.uint8))
    own = slot // 64
    ahead = np.repeat(first_word + words, sizes) - own  # words from the own one to the bucket's end
    labels = np.arange(len(fps))
    until = np.cumsum(ahead)
    at = 0
    while at < len(fps):
        end = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + chunk, "right")))
        span = ahead[at:end]
        query = np.repeat(np.arange(at, end), span)
        word = np.arange(len(query)) - np.repeat(np.cumsum(span) - span, span) + own[query]
        later = np.where(word == own[query], ~np.uint64(0) << (slot[query] % 64).astype(np.uint64) << np.uint64(1), ~np.uint64(0))
        # Shifting by 63 and then by 1 leaves no member after the last one of a word.
        rows, hits = _within_radius(planes, fps[query], word, filled[word] & later, radius)
        if len(rows):
            row, lane = np.nonzero(np.unpackbits(hits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            labels = _join_labels(labels, query[rows[row]], member[word[rows[row]] * 64 + lane])
        at = end
    linked = np.flatnonzero(labels != np.arange(len(fps)))
    return fps[linked], fps[labels[linked]]


def _key_masks(radius: int) -> list[int]:
    """Bit masks of which one must agree whenever two fingerprints differ in at most ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks; two of them stay untouched
    by any ``radius`` differences, so every pair of blocks is a key.
    """
    cuts = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``fp`` within ``radius`` bits."""
    signed = [m - (1 << BITS) if m >> 63 else m for m in _key_masks(radius)]
    keyed = fps.select("fp", F.posexplode(F.array([F.col("fp").bitwiseAND(F.lit(m)) for m in signed])))
    bucketed = keyed.select(F.xxhash64("pos", "col").alias("bucket"), "fp")

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(bucket: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            a, b = link_members(bucket, fp.view(np.uint64), radius)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in rows:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += len(batch)
            if size >= 200_000 and held[0][0][0] != held[-1][0][-1]:
                bucket, fp = (np.concatenate(x) for x in zip(*held))
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                yield linked(bucket[:whole], fp[:whole])
                held, size = [(bucket[whole:], fp[whole:])], len(bucket) - whole
        if size:
            yield linked(*(np.concatenate(x) for x in zip(*held)))

    return bucketed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp`` and its group's smallest fingerprint and smallest document, ``first``."""
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Ordered by id, rows without one last.
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = prints.groupBy("fp").agg(F.min(document).alias("least"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    labelled = stored(
        distinct.join(groups, "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("component")),
        "fingerprint-groups",
    )
    firsts = labelled.groupBy("component").agg(F.min("least").alias("first"))
    return prints.join(labelled.join(firsts, "component").select("fp", "first"), "fp")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked at ``radius`` or fewer differing bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of the group.
    Groups are transitive. Null and empty texts have fingerprint zero and form
    a group like any other; repeated rows stay repeated; rows with a null id
    take part and get a null ``component_id`` only if nothing in their group has
    an id. Documents with equal fingerprints are compared once.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, radius)
    fingerprint_text = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint_text, F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, that with the smallest id, with its own columns."""
    firsts = _grouped(docs, "doc_id", "text", shingle_words, radius).select("first.doc_id", "first.text_key").distinct()
    kept = join_by_text(docs, firsts, "left_semi")
    name = spare_name(docs, "text_key")
    # Rows may repeat an id together with its text.
    return kept.withColumn(name, text_key(F.col("text"))).dropDuplicates(["doc_id", name]).drop(name)
