"""Alignment of two tokenizers over a corpus.

Every text is encoded by both tokenizers. Wherever a token of each ends at the
same byte, the text is cut; tokens that share a piece are linked. How many
documents link a pair of ids tells which tokens of the second vocabulary stand
for a token of the first.

Most pieces hold one token of each side with the same bytes. For them the id on
the second side follows from the id on the first, so they are counted in one
vector over the first vocabulary. Only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import stored

#: At most this many pairs of ids are common enough to be sent to all tasks.
COMMON_PAIRS = 200_000
#: Characters encoded at once.
ENCODED_CHARS = 1_000_000
#: Bits of a token id. A pair of ids takes twice as many, the first id in the upper half.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
PAIR_MASK = (1 << 2 * ID_BITS) - 1
#: Where byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class TokenizerPair:
    """A byte-level BPE tokenizer (a ``tokenizers`` JSON) and a ``sentencepiece`` model, with the bytes of their ids.

    The first one's ids are also its merge order, so ``tiktoken`` gives the same
    ids from the same file in a quarter of the time.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_level_json)
        special = {t["id"]: t["content"] for t in described["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        first = {i: b for b, i in ranks.items()} | {i: t.encode() for i, t in special.items()}
        second = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)])
            if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.get_piece_size())
        ]
        self.first_bytes = np.array([first.get(i, b"") for i in range(1 + max(first))], object)
        self.second_bytes = np.array(second, object)
        ids = {b: i for i, b in reversed(list(enumerate(second)))}
        #: For each id of the first vocabulary the id of the second with the same bytes, or -1.
        self.same = np.array([ids.get(b, -1) for b in self.first_bytes], np.int64)
        self.first_sizes, self.second_sizes = (
            np.fromiter(map(len, side), np.int64, len(side)) for side in (self.first_bytes, self.second_bytes)
        )
        # How ids are written in a digest: inside their list, and at its end.
        marks = [(self.first_bytes, ","), (self.first_bytes, "|"), (self.second_bytes, ","), (self.second_bytes, ";")]
        self.written = np.array([f"{i}{mark}" for side, mark in marks for i in range(len(side))], object)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts on both sides, one text after another, and how many each text has.

        A text has none if a side does not give back the bytes of a space and the text.
        """
        whole = [b" " + t.encode() if t else b"" for t in texts]
        first = [self.first.encode_ordinary(" " + t) if t else [] for t in texts]
        second = self.second.encode(texts, num_threads=1)
        sides = []
        intact = np.ones(len(texts), bool)
        for ids, vocabulary in ((first, self.first_bytes), (second, self.second_bytes)):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            ids = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
            tokens = vocabulary[ids].tolist()
            ends = np.cumsum(counts)
            intact &= [b"".join(tokens[i:j]) == w for i, j, w in zip((ends - counts).tolist(), ends.tolist(), whole)]
            sides.append((ids, counts))
        return tuple(x for ids, counts in sides for x in (ids[np.repeat(intact, counts)], counts * intact))


def _totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and the sum of ``weights`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[at], np.add.reduceat(weights[order], at) if len(at) else weights


def _within(groups_a: np.ndarray, groups_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of rows with the same group; both sides are sorted and hold the same groups."""
    first, last = np.searchsorted(groups_b, groups_a, "left"), np.searchsorted(groups_b, groups_a, "right")
    sizes = last - first
    left = np.repeat(np.arange(len(groups_a)), sizes)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[left]


def _lists(rows: np.ndarray, count: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """``values`` as one list per row; ``rows`` is sorted."""
    ends = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind))


def link_texts(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """Counts, digest and distinct links of each text, as columns."""
    a, n_a, b, n_b = pair.encode(texts)
    n = len(texts)
    ends_a, ends_b = np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b])
    cuts = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]  # both sides end together
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    doc_a = np.repeat(np.arange(n), n_a)
    doc_of = np.zeros(len(cuts), np.int64)
    doc_of[group_a] = doc_a
    size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))

    single = (size_a == 1) & (size_b == 1)
    one_a, one_b = a[single[group_a]], b[single[group_b]]
    one_doc = doc_of[single]
    equal = pair.same[one_a] == one_b
    # Inside a longer piece equal ids are counted together before they are paired.
    many_a, many_b = ~single[group_a], ~single[group_b]
    key_a, ca = _totals(group_a[many_a] << ID_BITS | a[many_a], np.ones(many_a.sum(), np.int64))
    key_b, cb = _totals(group_b[many_b] << ID_BITS | b[many_b], np.ones(many_b.sum(), np.int64))
    ia, ib = key_a & ID_MASK, key_b & ID_MASK
    left, right = _within(key_a >> ID_BITS, key_b >> ID_BITS)
    docs = np.concatenate([one_doc, doc_of[key_a[left] >> ID_BITS]])
    firsts, seconds = np.concatenate([one_a, ia[left]]), np.concatenate([one_b, ib[right]])
    times = np.concatenate([np.ones(len(one_a), np.int64), ca[left] * cb[right]])
    equal = np.concatenate([equal, pair.same[ia[left]] == ib[right]])

    same, same_times = _totals((docs << ID_BITS | firsts)[equal], times[equal])
    odd, odd_times = _totals(((docs << ID_BITS | firsts) << ID_BITS | seconds)[~equal], times[~equal])
    same_doc, odd_doc = same >> ID_BITS, odd >> 2 * ID_BITS

    # The written form: in each piece the ids of the first side, then those of the second.
    va, vb = len(pair.first_bytes), len(pair.second_bytes)
    last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
    codes = np.concatenate([a + va * last_a, 2 * va + b + vb * last_b])
    words = pair.written[codes[np.argsort(np.concatenate([group_a, group_b]), kind="stable")]].tolist()
    stops = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
    digests = [
        hashlib.sha256("".join(words[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(stops, stops[1:])
    ]
    groups = np.bincount(doc_of, minlength=n)
    links = np.bincount(doc_of, weights=size_a * size_b, minlength=n).astype(np.int64)
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(groups),
        "n_links": pa.array(links),
        "groups_sha256": pa.array(digests, pa.string()),
        "same_ids": _lists(same_doc, n, same & ID_MASK, pa.int32()),
        "same_times": _lists(same_doc, n, same_times, pa.int64()),
        "odd_pairs": _lists(odd_doc, n, odd & PAIR_MASK, pa.int64()),
        "odd_times": _lists(odd_doc, n, odd_times, pa.int64()),
    }


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of bounded length; a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > ENCODED_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def linked_documents(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with both tokenizers and link their tokens; the result is stored.

    ``same_ids`` are the linked ids of the first side whose partner has the same
    bytes, ``odd_pairs`` the other linked pairs (first id in the upper half); both
    come with how often they are linked. ``row`` numbers the rows.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_level_json, piece_model))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files.value)
        row = TaskContext.get().partitionId() << 40
        for batch in rows:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for i, j in _slices(texts):
                columns = link_texts(pair, texts[i:j])
                numbers = pa.array(np.arange(row, row + j - i))
                row += j - i
                yield pa.record_batch({"row": numbers, "doc_id": batch.column(0).slice(i, j - i), **columns})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "same_ids array<int>, same_times array<long>, odd_pairs array<long>, odd_times array<long>"
    )
    return stored(rows.mapInArrow(batches, schema), "linked-documents")


def token_links(linked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """In how many documents each pair of ids is linked.

    Returns ``(a, n)`` for the pairs with equal bytes, at most one row per id of
    the first vocabulary, and ``(a, pair, n)`` for all others.
    """

    def vectors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in rows:
            more = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.record_batch({"a": pa.array(used), "n": pa.array(counts[used].astype(np.int64))})

    same = linked.select("same_ids").mapInArrow(vectors, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pairs = linked.select(F.explode("odd_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return same, pairs.select(F.shiftright("pair", ID_BITS).alias("a"), "pair", "n")


def align(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well two tokenizers agree on each document.

    ``byte_level_json`` is the text of a ``tokenizers`` file and ``piece_model``
    the content of a ``sentencepiece`` model. The first encodes a space and the
    text, the second the text, to which it adds that space itself.

    Returns one row per row of ``docs``: ``doc_id``; the tokens of both sides
    (``n_a``, ``n_b``); the pieces between common token ends (``n_groups``); all
    pairs of tokens in one piece (``n_links``); how many of these are the most
    frequent partner of their first id, ties included (``n_best``); the sum over
    the links of how many documents link their ids (``count_sum``); and a digest
    of the pieces (``groups_sha256``).

    A text that is null or empty, or that a tokenizer does not give back byte for
    byte, has no tokens: its counts are 0 and its digest is empty. Repeated rows
    count as documents of their own, and rows without an id like any other.

    The counts of ids with equal bytes and of the :data:`COMMON_PAIRS` most
    common other pairs are sent to all tasks. Each pair left is rare, so joining
    the rest on the pair has no hot key.
    """
    spark = docs.sparkSession
    linked = linked_documents(docs, byte_level_json, piece_model, id_col, text_col)
    same, pairs = token_links(linked)
    pairs = stored(pairs, "token-pairs")
    same_rows = same.toPandas()  # one row per id of the first vocabulary at most
    best_rows = pairs.groupBy("a").agg(F.max("n").alias("n")).toPandas()
    size = 1 + int(max(same_rows["a"].max() if len(same_rows) else 0, best_rows["a"].max() if len(best_rows) else 0))
    same_count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    same_count[same_rows["a"]] = same_rows["n"]
    best[best_rows["a"]] = best_rows["n"]
    best = np.maximum(best, same_count)
    # Fewer than COMMON_PAIRS pairs can each hold more than this share of all links.
    limit = (pairs.agg(F.sum("n")).first()[0] or 0) // COMMON_PAIRS
    common = pairs.where(F.col("n") > limit).select("pair", "n").toPandas().sort_values("pair")
    counts = spark.sparkContext.broadcast((same_count, best, common["pair"].to_numpy(), common["n"].to_numpy()))

    def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_count, best, common_pair, common_n = counts.value

        def add(doc: np.ndarray, ids: np.ndarray, n: np.ndarray, times: np.ndarray) -> None:
            np.add.at(total, doc, n * times)
            np.add.at(highest, doc, times * (n == best[ids]))

        for batch in rows:
            row, same_ids, same_times, odd_pairs, odd_times = batch.columns
            total, highest = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            ids = same_ids.flatten().to_numpy()
            add(same_ids.value_parent_indices().to_numpy(), ids, same_count[ids], same_times.flatten().to_numpy())
            doc, pair = odd_pairs.value_parent_indices().to_numpy(), odd_pairs.flatten().to_numpy()
            times = odd_times.flatten().to_numpy()
            at = np.searchsorted(common_pair, pair)
            found = at < len(common_pair)
            found[found] = common_pair[at[found]] == pair[found]
            add(doc[found], pair[found] >> ID_BITS, common_n[at[found]], times[found])
            yield pa.record_batch(
                {
                    "row": row,
                    "total": pa.array(total),
                    "highest": pa.array(highest),
                    "pairs": _lists(doc[~found], len(batch), pair[~found], pa.int64()),
                    "times": _lists(doc[~found], len(batch), times[~found], pa.int64()),
                }
            )

    summed = stored(
        linked.select("row", "same_ids", "same_times", "odd_pairs", "odd_times").mapInArrow(
            sums, "row long, total long, highest long, pairs array<long>, times array<long>"
        ),
        "common-links",
    )
    best_of = spark.createDataFrame([(int(i), int(best[i])) for i in np.flatnonzero(best)], "a long, best long")
    rare_pairs = pairs.where(F.col("n") <= limit).join(F.broadcast(best_of), "a")
    rare = (
        summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        .join(rare_pairs, "pair")
        .select("row", (F.col("n") * F.col("times")).alias("total"), F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("highest"))
    )
    sums_of = summed.select("row", "total", "highest").union(rare).groupBy("row").agg(F.sum("total").alias("count_sum"), F.sum("highest").alias("n_best"))
    return linked.join(sums_of, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
