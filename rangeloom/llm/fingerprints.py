"""Document fingerprints that can be updated in place.

A text is a multiset of paragraphs. Every paragraph is hashed to a wide vector,
and a fingerprint is the sum of these vectors, each element modulo a power of
two. The order of the paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.

A vector has two parts. The first eight elements are hashed from the whole
paragraph; they tell different texts apart. The others count the paragraph's
word pairs, each with a hashed sign in a hashed element, so that the angle
between two fingerprints estimates how much text they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_PARTS = 8
SKETCH_PARTS = 64
DIGEST_MODULUS = 1 << 32
SKETCH_MODULUS = 1 << 24
#: Two sketch elements share one double while they are summed; both stay exact.
_SHARED = 1 << 26


def with_fingerprints(texts: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Replace the text of every row by its fingerprint, an array of 72 numbers.

    The other columns, which must be groupable, are returned as they are. Null
    and empty texts are one empty paragraph. Repeated rows stay repeated.
    """
    keys = ["_row", *(c for c in texts.columns if c != text_col)]
    rows = texts.withColumn("_row", F.monotonically_increasing_id())
    paragraphs = rows.select(*keys, F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("_text"))
    words = paragraphs.select(*keys, F.md5(F.col("_text").cast("binary")).alias("_digest"), F.split("_text", " ").alias("_words"))
    pairs = words.select("*", F.posexplode("_words").alias("_at", "_word")).select(
        *keys, "_digest", "_at", F.xxhash64("_word", F.get("_words", F.col("_at") + 1)).alias("_pair")
    )
    first = F.col("_at") == 0  # the paragraph as a whole counts once
    wide = [F.xxhash64("_digest", F.lit(i)) for i in range(DIGEST_PARTS // 2)]
    halves = [half for h in wide for half in (h.bitwiseAND(F.lit(DIGEST_MODULUS - 1)), F.shiftrightunsigned(h, 32))]
    digest = [F.sum(F.when(first, half).otherwise(F.lit(0))).alias(f"_d{i}") for i, half in enumerate(halves)]
    pairs = pairs.select(
        *keys,
        "_digest",
        "_at",
        F.shiftrightunsigned("_pair", 1).bitwiseAND(F.lit(SKETCH_PARTS // 2 - 1)).cast("int").alias("_element"),
        (
            F.when(F.col("_pair").bitwiseAND(F.lit(1)) == 0, F.lit(1.0)).otherwise(F.lit(float(_SHARED)))
            * F.when(F.col("_pair") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        ).alias("_step"),
    )
    sketch = [
        F.sum(F.when(F.col("_element") == i, F.col("_step")).otherwise(F.lit(0.0))).alias(f"_s{i}")
        for i in range(SKETCH_PARTS // 2)
    ]
    sums = pairs.groupBy(*keys).agg(*digest, *sketch)
    elements = [F.col(f"_d{i}") % DIGEST_MODULUS for i in range(DIGEST_PARTS)]
    for i in range(SKETCH_PARTS // 2):
        high = F.round(F.col(f"_s{i}") / _SHARED)
        elements += [F.pmod(x.cast("long"), F.lit(SKETCH_MODULUS)) for x in (F.col(f"_s{i}") - high * _SHARED, high)]
    return sums.select(*keys[1:], F.array(*elements).alias(out))


def _modulus(place: Column) -> Column:
    return F.when(place < DIGEST_PARTS, F.lit(DIGEST_MODULUS)).otherwise(F.lit(SKETCH_MODULUS))


def insert(fingerprint: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs behind ``added`` have been inserted."""
    return F.transform(F.arrays_zip(fingerprint.alias("a"), added.alias("b")), lambda x, i: F.pmod(x["a"] + x["b"], _modulus(i)))


def delete(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint after the paragraphs behind ``removed`` have been deleted."""
    return F.transform(F.arrays_zip(fingerprint.alias("a"), removed.alias("b")), lambda x, i: F.pmod(x["a"] - x["b"], _modulus(i)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    digits = lambda x, i: F.lpad(F.lower(F.hex(x)), F.when(i < DIGEST_PARTS, F.lit(8)).otherwise(F.lit(6)), F.lit("0"))
    return F.array_join(F.transform(fingerprint, digits), "")


def likeness(one: Column, other: Column) -> Column:
    """How much text two fingerprints share, from 0 to 1; 1 only for equal ones.

    This is the cosine of the angle between the sketches. Unrelated texts come
    out near 0, with a standard error of about an eighth.
    """

    def signed(x: Column) -> Column:
        return F.when(x >= SKETCH_MODULUS // 2, x - SKETCH_MODULUS).otherwise(x).cast("double")

    def dot(x: Column, y: Column) -> Column:
        sketches = (F.slice(c, DIGEST_PARTS + 1, SKETCH_PARTS) for c in (x, y))
        return F.aggregate(F.zip_with(*sketches, lambda a, b: signed(a) * signed(b)), F.lit(0.0), lambda total, a: total + a)

    size = F.sqrt(dot(one, one) * dot(other, other))
    cosine = F.when(size > 0, dot(one, other) / size).otherwise(F.lit(0.0))
    return F.when(one == other, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(cosine, F.lit(0.999999))))
