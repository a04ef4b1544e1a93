"""Hard negatives for contrastive training.

A hard negative of an anchor and a positive is a row with another label that
scores nearly as high as the positive. To find it without scoring every pair,
each vector is cut into segments and their means and deviations are stored. The
inner product over a segment is its length times the product of the means, plus
or minus at most the product of the deviations. Pairs whose bounds lie outside
the wanted scores are dropped, first over few long segments, then over more
short ones; only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeloom.llm.tables import stored

#: Segments per vector, level by level.
LEVELS = (4, 16)
#: Anchors searched for in one pass over the rows; their vectors are sent to all tasks.
ANCHOR_BLOCK = 4096
#: Anchors and rows compared at once inside a task.
TILE = (512, 4096)


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, scaled by the root of the segment's length.

    With this scale, two vectors' inner product is the product of their means,
    plus or minus at most the product of their deviations. The last segments may
    be shorter than the others, or empty.
    """
    width = max(1, -(-vectors.shape[1] // segments))
    padded = np.zeros((len(vectors), segments * width))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    means = parts.mean(axis=2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
    return means * np.sqrt(width), deviations


def prepared_vectors(rows: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """The rows that take part, with whole-number vectors and the summaries of their segments; stored."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    single = (
        usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.xxhash64(label_col).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    width = usable.agg(F.max(F.size(vector_col))).first()[0] or 1

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            lists = batch.column(2)
            vectors = np.zeros((len(batch), width))
            at = lists.value_parent_indices().to_numpy()
            starts = np.searchsorted(at, np.arange(len(batch)))
            vectors[at, np.arange(len(at)) - starts[at]] = np.floor(scale * lists.flatten().to_numpy())
            summaries = np.hstack([part for k in LEVELS for part in segment_summaries(vectors, k)])
            columns = {"id": batch.column(0), "label": batch.column(1), "anchor": batch.column(3)}
            for name, values in (("vector", vectors), ("summary", summaries)):
                columns[name] = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            columns["square"] = pa.array((vectors**2).sum(axis=1))
            yield pa.record_batch(columns)

    schema = "id long, label long, anchor boolean, vector array<double>, summary array<double>, square double"
    return stored(single.mapInArrow(batches, schema), "vectors")


class _Rows:
    """Vectors of some rows with their ids, labels and summaries, as arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, kind: type):
        def matrix(name: str) -> np.ndarray:
            column = batch.column(name)
            column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            return column.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)

        self.ids, self.labels = (np.asarray(batch.column(name)) for name in ("id", "label"))
        self.vectors, self.summaries = matrix("vector").astype(kind), matrix("summary")

    def part(self, at: slice) -> _Rows:
        rows = object.__new__(_Rows)
        rows.__dict__ = {name: values[at] for name, values in self.__dict__.items()}
        return rows


def scored_pairs(
    anchors: _Rows, rows: _Rows, allowed: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The allowed pairs that score from ``low`` to ``high`` (one value per anchor): anchor, row, score."""
    pairs = None  # None as long as most pairs are alive: then whole matrices are multiplied

    def product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x @ y.T if pairs is None else np.einsum("ij,ij->i", x[pairs[0]], y[pairs[1]])

    def between(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        at = (slice(None), None) if pairs is None else pairs[0]
        return (most >= low[at]) & (least <= high[at])

    start = 0
    for segments in LEVELS:
        means, deviations = slice(start, start + segments), slice(start + segments, start + 2 * segments)
        start += 2 * segments
        centre = product(anchors.summaries[:, means], rows.summaries[:, means])
        spread = product(anchors.summaries[:, deviations], rows.summaries[:, deviations])
        spread += 1 + 1e-12 * (np.abs(centre) + spread)  # rounding
        possible = between(centre - spread, centre + spread)
        if pairs is not None:
            pairs = tuple(p[possible] for p in pairs)
            continue
        allowed = allowed & possible
        if np.count_nonzero(allowed) < allowed.size // 16:
            pairs = np.nonzero(allowed)
    scores = product(anchors.vectors, rows.vectors)
    wanted = between(scores, scores)
    if pairs is None:
        pairs = np.nonzero(allowed & wanted)
        return *pairs, scores[pairs].astype(np.int64)
    return pairs[0][wanted], pairs[1][wanted], scores[wanted].astype(np.int64)


class _Best:
    """The first ``k`` rows of each group by falling score, then by id."""

    def __init__(self, groups: int, k: int):
        self.scores = np.full((groups, k), np.iinfo(np.int64).min)
        self.ids = np.full((groups, k), np.iinfo(np.int64).max)

    def add(self, group: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.scores[group, -1], self.ids[group, -1]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        group, scores, ids = group[better], scores[better], ids[better]
        if not len(group):
            return
        k = self.scores.shape[1]
        changed = np.unique(group)
        group = np.concatenate([np.repeat(changed, k), group])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, ~scores, group))  # ~ turns the order round and cannot overflow
        first = np.searchsorted(group[order], changed)
        at = order[first[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[at], ids[at]

    def rows(self) -> pa.RecordBatch:
        group, slot = np.nonzero(self.ids < np.iinfo(np.int64).max)
        return pa.record_batch({"slot": pa.array(group), "id": pa.array(self.ids[group, slot]), "score": pa.array(self.scores[group, slot])})


def _search(vectors: DataFrame, anchors: pa.Table, kind: type, k: int, windows: np.ndarray | None) -> DataFrame:
    """The ``k`` best rows for each slot: ``(slot, rank, id, score)``.

    Without ``windows`` a slot is an anchor, and rows with its label are searched.
    Otherwise ``windows`` holds the lowest and highest score of several slots per
    anchor, and rows with other labels are searched.
    """
    sent = vectors.sparkSession.sparkContext.broadcast((anchors, windows))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        anchors = _Rows(anchors, kind)
        slots = 1 if windows is None else windows.shape[1]
        best = _Best(len(anchors.ids) * slots, k)
        for batch in rows:
            for i in range(0, len(batch), TILE[1]):
                part = _Rows(batch.slice(i, TILE[1]), kind)
                for j in range(0, len(anchors.ids), TILE[0]):
                    some = anchors.part(slice(j, j + TILE[0]))
                    n = len(some.ids)
                    reached = best.scores[j * slots : (j + n) * slots, -1].reshape(n, slots)
                    same = some.labels[:, None] == part.labels
                    if windows is None:
                        low, high = reached[:, 0], np.full(n, np.iinfo(np.int64).max)
                        a, r, score = scored_pairs(some, part, same & (some.ids[:, None] != part.ids), low, high)
                        best.add(j + a, score, part.ids[r])
                        continue
                    ranges = windows[j : j + n]
                    low = np.maximum(ranges[:, :, 0], reached)
                    a, r, score = scored_pairs(some, part, ~same, low.min(axis=1), ranges[:, :, 1].max(axis=1))
                    for slot in range(slots):
                        fits = (low[a, slot] <= score) & (score <= ranges[a, slot, 1])
                        best.add((j + a[fits]) * slots + slot, score[fits], part.ids[r[fits]])
        yield best.rows()

    found = vectors.select("id", "label", "vector", "summary").mapInArrow(batches, "slot long, id long, score long")
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Mine the hard negatives of the rows that ``is_anchor`` selects.

    Each component ``x`` becomes ``floor(scale * x)``, and a score is the inner
    product of two such vectors. An anchor's positives are its best ``positives``
    other rows with the same label. For each of them the best ``negatives`` rows
    with another label are returned that score no more than the positive and at
    least ``low_percent`` percent of it. Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or with a component that is null or not finite, take no part. Of rows
    that share an id one counts. A shorter vector is filled up with zeros.
    Raises if scores could be too large for a long.

    The anchors are taken in blocks; every block is one pass over all rows for
    the positives and one for the negatives.
    """
    spark = rows.sparkSession
    vectors = prepared_vectors(rows, is_anchor, id_col, vector_col, label_col, scale)
    count, largest = vectors.agg(F.count(F.when(F.col("anchor"), 1)), F.max("square")).first()
    if (largest or 0) >= 2**62:
        raise ValueError("the vectors are too long: their scores do not fit a 64-bit number")
    kind = np.float64 if (largest or 0) < 2**52 else np.int64
    blocks = -(-count // ANCHOR_BLOCK)
    found = []
    for block in range(blocks):
        mine = F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        anchors = vectors.where(mine).select("id", "label", "vector", "summary").toArrow()
        matches = _search(vectors, anchors, kind, positives, None).toPandas()  # at most `positives` per anchor
        at = matches["slot"].to_numpy(), matches["rank"].to_numpy() - 1
        score, positive = np.zeros((len(anchors), positives), np.int64), np.zeros((len(anchors), positives), np.int64)
        windows = np.tile(np.array([1, 0]), (len(anchors), positives, 1))  # a missing positive has an empty window
        score[at], positive[at] = matches["score"], matches["id"]
        windows[at] = np.stack([[-(-low_percent * int(s) // 100) for s in score[at]], score[at]], axis=1).reshape(-1, 2)
        ids = np.repeat(np.asarray(anchors.column("id")), positives)
        slots = spark.createDataFrame(
            pa.table({"slot": np.arange(len(ids)), "anchor_id": ids, "positive_id": positive.ravel(), "positive_score": score.ravel()})
        )
        best = _search(vectors, anchors, kind, negatives, windows).join(F.broadcast(slots), "slot")
        found.append(
            stored(
                best.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
                "negatives",
            )
        )
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
