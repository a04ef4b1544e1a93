"""Removal of passages that an earlier document already has, byte for byte.

The corpus is cut into shards, files of whole documents. Every string of
``width`` bytes holds an anchor: the k-gram with the smallest hash inside it.
Equal strings have equal anchors, so only strings whose anchor occurs in two
documents can be repeated. They form runs that share one anchor. Shards send
messages about them to buckets, which look after some anchors each:

1. which anchors they have; the buckets tell which ones another shard has too;
2. hashes of the runs with such anchors. A run that equals an earlier one is
   repeated throughout, and one whose anchor has no other content needs no sorting;
3. the text of the other runs, once per content. These are sorted in suffix arrays.

So little text leaves its shard, however often a passage occurs. In the arrays:

- suffixes are ordered by Larsson-Sadakane refinement, which doubles the length
  compared in each step and sorts only the groups that are still tied;
- common prefixes of neighbours follow from Kasai's bound: one byte further on
  in the text, a common prefix is at most one byte shorter;
- the sorted strings of several arrays are matched by binary search.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import stored
from rangeloom.sources.scratch import new_location

GRAM = 16
#: Bytes of text in a shard, and in one suffix array.
SHARD_BYTES = 4 << 20
ARRAY_BYTES = 2 << 20
#: Small anchors share an array up to about this size, whose numbers fit a processor's cache.
PACK_BYTES = 1 << 18
_BLOCK = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def anchored_runs(text: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``width`` bytes into runs with the same anchor.

    ``ends`` are the ends of the documents in ``text``. Returns the first start
    of each run, the start after its last, and the hashes of the anchor and of all
    bytes of the run. Strings that cross documents belong to no run.
    """
    gram = min(GRAM, width)
    grams = width - gram + 1  # k-grams inside a string
    size = _BLOCK + width
    up, down = _powers(_ODD, size), _powers(_INVERSE, size)
    low = np.uint64((1 << 18) - 1)
    inside = np.ones(max(0, len(text) - width + 1), bool)
    for end in ends:  # a string that starts less than ``width`` bytes before an end leaves the document
        inside[max(0, end - width + 1) : end] = False
    found = []
    for at in range(0, len(inside), _BLOCK):
        part = text[at : at + _BLOCK + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)  # the hash of any substring follows from these
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        hashes = _mixed((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1])
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < grams:
            least = np.minimum(least[: len(least) - (grams - span)], least[grams - span :])
        anchor = (least & low).astype(np.int64)
        valid = inside[at : at + len(anchor)]
        change = np.ones(len(anchor) + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
        cuts = np.flatnonzero(change)
        keep = valid[cuts[:-1]]
        first, stop = cuts[:-1][keep], cuts[1:][keep]
        content = _mixed((sums[stop + width - 1] - sums[first]) * down[first] + (stop - first).astype(np.uint64))
        found.append((first + at, stop + at, hashes[anchor[first]], content))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a big-endian number; zeros follow the text."""
    padded = np.concatenate((text, np.zeros(80, np.uint8)))
    return np.ndarray((len(text) + 72,), ">u8", padded.data, strides=(1,))


def suffix_order(text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sort all positions of ``text`` by the bytes from there to the end of their string.

    ``end[i]`` is the end of the string that holds position i. Strings end in a
    zero byte, which occurs nowhere else; an earlier string's end sorts first.
    """
    n = len(text)
    left = np.minimum(end - np.arange(n), 8).astype(np.uint64)
    shift = (np.uint64(8) - left) * np.uint64(8)
    first = np.where(left > 0, _words(text)[:n].astype(np.uint64) >> np.minimum(shift, np.uint64(63)) << shift, 0)
    order = np.argsort(first, kind="stable")
    key = first[order]
    new = np.concatenate(([True], key[1:] != key[:-1])) | (text[order] == 0)  # the ends are in their order already
    rank = np.empty(n, np.int64)
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    slots = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in groups that are still tied
    known = 8
    while len(slots):
        tied = order[slots]
        key = rank[tied] * n + rank[np.minimum(tied + known, end[tied])]
        sort = np.argsort(key)
        order[slots], key = tied[sort], key[sort]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        heads = np.flatnonzero(new)
        rank[order[slots]] = np.repeat(slots[heads], np.diff(np.append(heads, len(slots))))
        slots = slots[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def _extend(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Lengths, up to ``limit``, of the common prefixes at ``a`` and ``b``; ``known`` bytes are known to agree."""
    length = known.copy()
    live = np.flatnonzero(length < limit)
    while len(live):
        differ = (words[a[live] + length[live]] ^ words[b[live] + length[live]]).astype(np.uint64)
        # Clearing the bit below the highest one keeps the conversion from rounding up.
        highest = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1] - 1
        length[live] += np.where(differ == 0, 8, 7 - highest // 8)
        live = live[(differ == 0) & (length[live] < limit[live])]
    return np.minimum(length, limit)


def common_prefixes(text: np.ndarray, end: np.ndarray, order: np.ndarray, stride: int = 8) -> np.ndarray:
    """Common prefix of each suffix in ``order`` and the one before it, within their strings.

    Every ``stride``-th position of the text is compared from its first byte. The
    positions behind it start from what Kasai's bound leaves of that prefix.
    """
    words = _words(text)
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    places = np.arange(len(text))
    limit = np.minimum(end - places, end[before] - before)
    limit[order[0]] = 0
    at = places[::stride]
    sampled = _extend(words, at, before[at], np.zeros(len(at), np.int64), limit[at])
    bound = np.repeat(sampled, stride)[: len(text)] - places % stride
    return _extend(words, places, before, np.clip(bound, 0, limit), limit)[order]


class SortedStrings:
    """All strings of ``width`` bytes in some runs, sorted, with the earliest document of each."""

    def __init__(self, runs: list[bytes], docs: np.ndarray, width: int) -> None:
        sizes = np.fromiter(map(len, runs), np.int64, len(runs)) + 1
        # UTF-8 has no byte 255, so adding one frees zero for the ends.
        self.text = np.frombuffer(b"\xff".join(runs) + b"\xff", np.uint8) + np.uint8(1)
        stops = np.cumsum(sizes) - 1
        end = np.repeat(stops, sizes)
        order = suffix_order(self.text, end)
        same = common_prefixes(self.text, end, order) >= width
        group = np.cumsum(~same) - 1
        full = end[order] - order >= width
        places, group = order[full], group[full]
        self.width, self.places = width, places
        self.docs = np.repeat(docs, sizes)[places]
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else group
        self.group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(group))))
        self.heads = places[heads]
        self.earliest = np.minimum.reduceat(self.docs, heads) if len(heads) else self.docs
        self.words = _words(self.text)

    def merge(self, other: SortedStrings) -> None:
        """Take over earlier documents of equal strings in ``other``, found by binary search."""
        offsets = [*range(0, self.width - 7, 8), *([self.width - 8] if self.width % 8 else [])]
        first = other.words[other.heads].astype(np.uint64)
        wanted = self.words[self.heads].astype(np.uint64)
        low, high = np.searchsorted(first, wanted, "left"), np.searchsorted(first, wanted, "right")
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less, equal = np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for offset in offsets:
                a, b = other.words[other.heads[middle] + offset], self.words[self.heads[open_] + offset]
                less |= equal & (a < b)
                equal &= a == b
            hit = open_[equal]
            self.earliest[hit] = np.minimum(self.earliest[hit], other.earliest[middle[equal]])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(equal, low[open_], np.where(less, high[open_], middle))

    def repeated(self) -> np.ndarray:
        """A flag per byte of the text: a string starts there that an earlier document has."""
        flags = np.zeros(len(self.text), bool)
        flags[self.places] = self.docs > self.earliest[self.group]
        return flags


def repeated_starts(
    runs: list[bytes], docs: np.ndarray, width: int, array_bytes: int = ARRAY_BYTES, anchors: np.ndarray | None = None
) -> list[np.ndarray]:
    """For each run, the starts whose ``width`` bytes also start in a run of a smaller document.

    ``anchors`` holds the anchor of each run, equal ones side by side. Equal
    strings have equal anchors, so an array takes whole anchors until it is full
    and needs no other array. Only the runs of an anchor with more than
    ``array_bytes`` are spread over several arrays, which are matched pairwise.
    """
    sizes = np.fromiter(map(len, runs), np.int64, len(runs)) + 1
    begins = np.cumsum(sizes) - sizes
    new = np.zeros(len(runs), bool)
    new[:1] = True
    if anchors is not None:
        new[1:] = anchors[1:] != anchors[:-1]
    heads, anchor = np.flatnonzero(new), np.cumsum(new) - 1
    large = np.add.reduceat(sizes, heads)[anchor] > array_bytes
    inside = begins - begins[heads][anchor]
    # Runs that may hold equal strings form a family; its pieces become arrays.
    family = np.where(large, anchor, -1 - (begins - inside) // PACK_BYTES)
    piece = np.where(large, inside // array_bytes, 0)
    found: list[np.ndarray] = []
    for members in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(family)) + 1):
        parts = np.split(members, np.flatnonzero(np.diff(piece[members])) + 1)
        arrays = [SortedStrings([runs[i] for i in part], docs[part], width) for part in parts]
        for one in arrays:
            for other in arrays:
                if one is not other:
                    one.merge(other)
        for part, array in zip(parts, arrays):
            flags, at = array.repeated(), 0
            for i in part:
                found.append(flags[at : at + len(runs[i]) - width + 1])
                at += len(runs[i]) + 1
    return found


def _by_bucket(anchor: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """For each bucket, the places of its anchors in ``anchor``."""
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    sort = np.argsort(bucket, kind="stable")
    parts = np.split(sort, np.flatnonzero(np.diff(bucket[sort])) + 1) if len(sort) else []
    return {int(bucket[part[0]]): part for part in parts}


class Shard:
    """Whole documents in one file, and what the buckets answered about their runs.

    ``answers`` holds packed flags by step and bucket. They follow the order in
    which the shard's message of that step names its anchors or runs; a missing
    answer stands for unset flags.
    """

    def __init__(self, folder: str, name: str, width: int, buckets: int, answers: dict[tuple[str, int], bytes]) -> None:
        store, base = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{base}/{name}") as source:
            self.table = pq.read_table(source)
        texts = [t.as_buffer() for t in self.table["text"]]
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.width, self.buckets, self.answers = width, buckets, answers
        self.first, self.stop, self.anchor, self.content = anchored_runs(self.text, self.ends, width)
        self.doc = self.table["place"].to_numpy()[np.searchsorted(self.ends, self.first, "right")]

    def _answered(self, step: str, anchor: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The flags of all ``anchor`` places one after another; each place has ``size`` of them."""
        begins = np.cumsum(size) - size
        flags = np.zeros(int(size.sum()), bool)
        for bucket, part in _by_bucket(anchor, self.buckets).items():
            if packed := self.answers.get((step, bucket)):
                span = size[part]
                at = np.repeat(begins[part] - (np.cumsum(span) - span), span) + np.arange(int(span.sum()))
                flags[at] = np.unpackbits(np.frombuffer(packed, np.uint8), count=len(at)).astype(bool)
        return flags

    def anchors(self) -> dict[int, bytes]:
        """The message of the first step: 32 bits of every anchor."""
        distinct = np.unique(self.anchor)
        return {b: distinct[part].astype(np.uint32).tobytes() for b, part in _by_bucket(distinct, self.buckets).items()}

    def _keep_shared(self) -> None:
        """Keep the runs whose anchor two documents have; ``group`` numbers equal ones, ``earliest`` is one per group."""
        distinct, which = np.unique(self.anchor, return_inverse=True)
        shared = self._answered("anchors", distinct, np.ones(len(distinct), np.int64))
        sort = np.lexsort((self.doc, which))
        same = which[sort][1:] == which[sort][:-1]
        shared[which[sort][1:][same & (self.doc[sort][1:] != self.doc[sort][:-1])]] = True
        keep = shared[which]
        for name in ("first", "stop", "anchor", "content", "doc"):
            setattr(self, name, getattr(self, name)[keep])
        sort = np.lexsort((self.doc, self.content, self.anchor))
        a, c = self.anchor[sort], self.content[sort]
        new = np.ones(len(sort), bool)
        new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
        self.earliest = sort[new]
        self.group = np.empty(len(sort), np.int64)
        self.group[sort] = np.cumsum(new) - 1

    def contents(self) -> dict[int, bytes]:
        """The message of the second step: hashes and earliest document of each different run."""
        self._keep_shared()
        anchor, content, doc = (x[self.earliest] for x in (self.anchor, self.content, self.doc))
        facts = np.stack([anchor.view(np.int64), content.view(np.int64), doc])
        return {b: facts[:, part].tobytes() for b, part in _by_bucket(anchor, self.buckets).items()}

    def _settle(self) -> None:
        """Tell groups that an earlier document repeats throughout from those whose bytes must be compared."""
        self._keep_shared()
        anchor = self.anchor[self.earliest]
        self.repeated, contested = self._answered("contents", anchor, np.full(len(anchor), 2)).reshape(-1, 2).T
        self.open = np.flatnonzero(contested & ~self.repeated)

    def texts(self) -> dict[int, bytes]:
        """The message of the third step: the runs whose bytes must be compared."""
        self._settle()
        pick = self.earliest[self.open]
        facts = np.stack([self.anchor[pick].view(np.int64), self.doc[pick], self.stop[pick] - self.first[pick]])
        out = {}
        for bucket, part in _by_bucket(self.anchor[pick], self.buckets).items():
            at = pick[part]
            runs = [self.text[a:b].tobytes() for a, b in zip(self.first[at], self.stop[at] + self.width - 1)]
            out[bucket] = b"".join([len(part).to_bytes(8, "little"), facts[:, part].tobytes(), *runs])
        return out

    def covered(self) -> np.ndarray:
        """A flag per byte: it lies in a repeated string."""
        self._settle()
        sizes = self.stop - self.first
        group_size = sizes[self.earliest]
        offsets = np.cumsum(group_size) - group_size
        flags = np.repeat(self.repeated, group_size)
        compared = np.zeros(len(group_size), bool)
        compared[self.open] = True
        flags[np.repeat(compared, group_size)] = self._answered("texts", self.anchor[self.earliest[self.open]], group_size[self.open])
        own = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        later = self.doc > self.doc[self.earliest][self.group]
        repeated = np.repeat(later, sizes) | flags[own + np.repeat(offsets[self.group], sizes)]
        starts = (own + np.repeat(self.first, sizes))[repeated]
        change = np.zeros(len(self.text) + 1, np.int32)
        change[starts] += 1  # every start occurs once
        change[starts + self.width] -= 1
        return np.cumsum(change[:-1]) > 0

    def report(self, removed: np.ndarray, columns: list[str]) -> pa.RecordBatch:
        """What is left of each document."""
        begins = self.ends - np.diff(self.ends, prepend=0)
        n_removed, n_spans, hashes, kept = [], [], [], []
        for begin, end in zip(begins.tolist(), self.ends.tolist()):
            gone = removed[begin:end]
            left = self.text[begin:end][~gone].tobytes()
            n_removed.append(end - begin - len(left))
            n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            hashes.append(hashlib.sha256(left).hexdigest())
            if "kept" in columns:
                kept.append(left)
        ids = self.table["doc_id"].combine_chunks()
        values = [ids, pa.array(self.ends - begins), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(hashes)]
        return pa.record_batch(values + ([pa.array(kept, pa.binary())] if "kept" in columns else []), columns)


def _shared_anchors(messages: list[bytes], width: int) -> list[np.ndarray]:
    """A flag per anchor: another shard has it too. A rare chance match only costs a comparison."""
    keys = [np.frombuffer(m, np.uint32) for m in messages]
    merged = np.concatenate(keys)
    sort = np.argsort(merged, kind="stable")
    same = merged[sort][1:] == merged[sort][:-1]
    flags = np.zeros(len(merged), bool)
    flags[sort[1:][same]] = flags[sort[:-1][same]] = True
    return np.split(flags, np.cumsum([len(k) for k in keys])[:-1])


def _equal_runs(messages: list[bytes], width: int) -> list[np.ndarray]:
    """Two flags per run: an earlier document has an equal one; its anchor has other contents as well."""
    facts = [np.frombuffer(m, np.int64).reshape(3, -1) for m in messages]
    anchor, content, doc = np.concatenate(facts, axis=1)
    sort = np.lexsort((doc, content, anchor))
    a, c = anchor[sort], content[sort]
    fresh = np.ones(len(sort) + 1, bool)  # a new anchor
    fresh[1:-1] = a[1:] != a[:-1]
    new = fresh[:-1].copy()  # a new run
    new[1:] |= c[1:] != c[:-1]
    equal = np.cumsum(new) - 1
    heads = fresh[:-1][new]
    alone = heads & np.append(heads[1:], True)
    flags = np.empty((len(sort), 2), bool)
    flags[sort, 0] = doc[sort] > doc[sort[new]][equal]
    flags[sort, 1] = ~alone[equal]
    return [f.ravel() for f in np.split(flags, np.cumsum([f.shape[1] for f in facts])[:-1])]


def _repeated_strings(messages: list[bytes], width: int) -> list[np.ndarray]:
    """A flag per start in each run: the string there also starts in an earlier document."""
    facts, runs = [], []
    for message in messages:
        count = int.from_bytes(message[:8], "little")
        facts.append(np.frombuffer(message, np.int64, 3 * count, 8).reshape(3, -1))
        ends = 8 + 24 * count + np.cumsum(facts[-1][2] + width - 1)
        runs += [message[a:b] for a, b in zip([8 + 24 * count, *ends[:-1].tolist()], ends.tolist())]
    anchor, doc, _ = np.concatenate(facts, axis=1)
    sort = np.lexsort((doc, anchor))
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(runs)
    for i, flags in zip(sort.tolist(), repeated_starts([runs[i] for i in sort], doc[sort], width, anchors=anchor[sort])):
        found[i] = flags
    ends = np.cumsum([f.shape[1] for f in facts]).tolist()
    return [np.concatenate(found[a:b]) for a, b in zip([0, *ends[:-1]], ends)]


#: What shards tell the buckets, step by step, and how a bucket finds its answers.
STEPS = {"anchors": _shared_anchors, "contents": _equal_runs, "texts": _repeated_strings}


def _write_shards(docs: DataFrame, folder: str) -> DataFrame:
    """Write the texts into shards below ``folder`` and return their names.

    The names are stored before anything reads the shards, so files of lost or
    repeated tasks are never used.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)

        def flush(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            store.create_dir(base, recursive=True)
            name = f"{secrets.token_hex(16)}.parquet"
            with store.open_output_stream(f"{base}/{name}") as out:
                pq.write_table(pa.Table.from_batches(held), out, compression="zstd", use_dictionary=False)
            return pa.record_batch([pa.array([name])], ["shard"])

        held, size = [], 0
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) for t in batch.column("text")])
            at = 0
            while at < len(batch):
                done = sizes[at - 1] if at else 0
                end = min(len(batch), int(np.searchsorted(sizes, done + SHARD_BYTES - size)) + 1)
                held.append(batch.slice(at, end - at))
                size += int(sizes[end - 1] - done)
                at = end
                if size >= SHARD_BYTES:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    # Rows without an id come after all others.
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", place.alias("place"), text.alias("text"))
    return stored(rows.mapInArrow(write, "shard string"), "shards")


def repeated_passages(docs: DataFrame, width: int = 50, with_kept: bool = False) -> DataFrame:
    """Remove every byte inside a string of ``width`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes and are judged as they came, not by what is left of
    them. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept_sha256`` and, if asked for, ``kept``: the remaining bytes.
    Null texts are empty. Rows without an id count as later than all others; rows
    with equal ids do not affect each other.
    """
    folder = new_location(docs.sparkSession, "passages")
    names = _write_shards(docs, folder)
    count = names.count()
    tasks = max(1, min(count, 20_000))
    # In a large corpus a bucket serves more text, or the messages would become many and tiny.
    buckets = max(1, min(count, 200), count // 16)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
        for batch in batches:
            for name, answers in zip(*(c.to_pylist() for c in batch.columns)):
                yield name, Shard(folder, name, width, buckets, {(a["step"], a["bucket"]): a["flags"] for a in answers})

    def tell(step: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard in shards(batches):
            messages = getattr(shard, step)()
            packed = [pa.compress(m, "zstd", asbytes=True) for m in messages.values()]
            columns = [pa.array(list(messages), pa.int64()), pa.array([name] * len(messages), pa.string())]
            columns += [pa.array(map(len, messages.values()), pa.int64()), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["bucket", "shard", "size", "message"])

    def answer(step: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, told in groupby(rows, itemgetter(0)):
            _, names, sizes, packed = zip(*told)
            found = STEPS[step]([pa.decompress(m, size, "zstd", asbytes=True) for m, size in zip(packed, sizes)], width)
            flags = [(name, np.packbits(f).tobytes()) for name, f in zip(names, found) if f.any()]
            columns = [pa.array([x[0] for x in flags], pa.string()), pa.array([step] * len(flags), pa.string())]
            columns += [pa.array([bucket] * len(flags), pa.int64()), pa.array([x[1] for x in flags], pa.binary())]
            yield pa.record_batch(columns, ["shard", "step", "bucket", "flags"])

    # A row without flags keeps the shards that get no answer.
    known = names.selectExpr("shard", "'' AS step", "0L AS bucket", "CAST(NULL AS BINARY) AS flags")

    def informed() -> DataFrame:
        answers = F.collect_list(F.struct("step", "bucket", "flags")).alias("answers")
        return known.groupBy("shard").agg(answers).repartition(tasks)

    for step in STEPS:
        told = informed().mapInArrow(partial(tell, step), "bucket long, shard string, size long, message binary")
        answers = told.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(answer, step), known.schema)
        # Answers are small: dealt by shard, they land in few files.
        known = known.union(stored(answers.repartition("shard"), f"repeated-{step}"))

    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    kinds |= {"kept_sha256": "string"} | ({"kept": "binary"} if with_kept else {})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in shards(batches):
            yield shard.report(shard.covered(), list(kinds))

    return informed().mapInArrow(remove, ", ".join(f"{k} {v}" for k, v in kinds.items()))
