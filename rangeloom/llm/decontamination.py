"""Removal of training documents that contain benchmark items.

Benchmark texts are cut into windows of 13 normalised words. A set of short
hashes, one per window, is broadcast; every word position of the corpus probes
it, and the few positions that hit are verified against the windows themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import join_by_text, stored, text_key

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
#: Up to this many window hashes (16 bytes each) are broadcast; beyond, the word positions are shuffled to them.
BROADCAST_WINDOWS = 4_000_000


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _window_key(words: Column, at: Column, size: Column) -> Column:
    """A hash of a window's length and of its first, middle and last word."""
    middle = F.get(words, at + F.floor(size / 2).cast("int"))
    return F.xxhash64(size, F.get(words, at), middle, F.get(words, at + size - 1))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the benchmark: ``key``, ``size``, ``window`` and the ``items`` that have it.

    An item with fewer words than a window is one window; one without words has none.
    """
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("w")).where("size(w) > 0")
    size = F.least(F.size("w"), F.lit(window_words))
    placed = words.withColumn("size", size).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("w") - F.col("size"))))
    return (
        placed.select(
            "item_id",
            "size",
            _window_key(F.col("w"), F.col("at"), F.col("size")).alias("key"),
            F.array_join(F.slice("w", F.col("at") + 1, F.col("size")), " ").alias("window"),
        )
        .groupBy("key", "size", "window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _covered(spans: Column) -> Column:
    """How many word positions the ``(at, size)`` spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def extend(seen: Column, span: Column) -> Column:
        end = span["at"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["at"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), start, extend, lambda seen: seen["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents with benchmark windows: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the ``items`` found."""
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    # A window has between 1 and ``window_words`` words, so there are few sizes.
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    keys = windows.select("key").distinct()
    words = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), normalised_words(F.col("text")).alias("w"))
    places = words.select("*", F.posexplode("w").alias("at", "_word")).drop("_word")
    if len(sizes) == 1:
        places = places.withColumn("size", F.lit(sizes[0]))
    else:
        places = places.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    keyed = places.where("at + size <= size(w)").withColumn("key", _window_key(F.col("w"), F.col("at"), F.col("size")))
    if keys.count() <= BROADCAST_WINDOWS:
        hits = keyed.join(F.broadcast(keys), "key", "left_semi")
    else:
        # Positions travel without their words; the few that hit are taken back to the text.
        spots = (
            keyed.drop("w")
            .join(keys, "key", "left_semi")
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
            .agg(F.collect_set(F.struct("at", "size")).alias("spots"))
        )
        same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
        hits = words.join(spots, same).select("doc_id", "text_key", "w", F.inline("spots"))
    likely = hits.select(
        "doc_id",
        "text_key",
        F.size("w").cast("long").alias("n_words"),
        "at",
        "size",
        F.array_join(F.slice("w", F.col("at") + 1, F.col("size")), " ").alias("window"),
    )
    return (
        likely.join(windows.select("size", "window", "items"), ["size", "window"])
        .groupBy("doc_id", "text_key")
        .agg(
            F.first("n_words").alias("n_words"),
            F.collect_set(F.struct("at", "size")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select("doc_id", "text_key", "n_words", _covered(F.col("spans")).alias("n_hit"), "items")
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words belong to benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Report per row of ``docs`` how much of it stems from the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside windows), ``n_items``,
    ``items_sha256`` (of the sorted item ids, joined by commas) and
    ``contaminated``. Null and empty texts have no words and are clean. Repeated
    rows get equal results; items without an id count as hits but not as items.
    """
    hits = benchmark_hits(docs, benchmark, window_words).drop("n_words")
    sizes = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.size(normalised_words(F.col("text"))).cast("long").alias("n_words")
    )
    found = hits.withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    joined = sizes.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    ids = F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    hits = benchmark_hits(docs, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    return join_by_text(docs, hits.select("doc_id", "text_key"), "left_anti")
