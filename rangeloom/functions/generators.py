"""Column generators for synthetic loader rows.

Every generator maps an integer key column (a generated ID or the key of any
existing table) to a native Spark expression, so generation runs inside
whole-stage codegen, needs no shuffle and prunes away when a column is not
selected. Random values come from a keyed hash of ``(seed, tag, key,
position)`` instead of a stateful random generator, which makes every value
repeatable and independent of partitioning, retries and executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distinct hash tags keep the random streams of different generators apart.
TAG_RANDOMISED = 1
TAG_RANDOM_STRING = 2
TAG_PAD = 3

# Longest string built as one unrolled expression; longer strings are built
# from 64-letter chunks through a higher-order function. Both give a position
# the same letter.
_UNROLLED_LETTERS = 64


def _lit_long(value: int) -> Column:
    return F.lit(int(value)).cast("long")


def stream_key(seed: int | Column, tag: int) -> Column:
    """A 64-bit value naming one random stream ``(seed, tag)``, the same for a seed given as a number or as a column."""
    return F.xxhash64(seed.cast("long") if isinstance(seed, Column) else _lit_long(seed), _lit_long(tag))


def keyed_hash(seed: int | Column, tag: int, *keys: Column | str) -> Column:
    """Signed 64-bit hash of ``(seed, tag, keys...)``, repeatable on every run.

    The first key is XOR-ed with the stream constant of ``(seed, tag)``, a
    bijection, so each stream hashes distinct inputs and every hash takes
    only the keys as inputs (smaller generated code than hashing the seed
    and tag as extra inputs).
    """
    first, *rest = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(first.cast("long").bitwiseXOR(stream_key(seed, tag)), *rest)


def keyed_hash63(seed: int | Column, tag: int, *keys: Column | str) -> Column:
    """Non-negative 63-bit form of :func:`keyed_hash`."""
    return F.shiftrightunsigned(keyed_hash(seed, tag, *keys), 1)


def as_key(key: Column | str) -> Column:
    """An integer key column as BIGINT."""
    return (F.col(key) if isinstance(key, str) else key).cast("long")


def _size(n: int | Column, what: str, positive: bool) -> Column:
    """Batch size as a BIGINT column; literal sizes are checked on the driver."""
    if isinstance(n, Column):
        return n.cast("long")
    if n == 0 or (positive and n < 0):
        raise ValueError(f"{what} values need a {'positive' if positive else 'non-zero'} batch size")
    return _lit_long(n)


def clustered(key: Column | str, n: int | Column) -> Column:
    """``(key - 1) / n`` as a fraction narrowed to FLOAT; it rises with the key and never wraps."""
    size = _size(n, "clustered", positive=False)
    return ((as_key(key) - F.lit(1)) / size.cast("double")).cast("float")


def scattered(key: Column | str, n: int | Column) -> Column:
    """``abs(key - (1 mod n))`` narrowed to FLOAT: ``key - 1``, or ``key`` when ``n = 1``.

    ``1 mod n`` is the floored modulo, so it never wraps the key around ``n``.
    """
    size = _size(n, "scattered", positive=False)
    return F.abs(as_key(key) - F.pmod(F.lit(1).cast("long"), size)).cast("float")


def randomised(key: Column | str, n: int | Column, seed: int | Column = 42) -> Column:
    """Repeatable whole number in ``[0, n - 1]`` stored as FLOAT.

    A uniform draw from ``[0, n]`` folds ``n`` onto 0, so 0 has probability
    ``2 / (n + 1)`` and every other value ``1 / (n + 1)``. A null key gives null.
    """
    size = _size(n, "randomised", positive=True)
    draw = F.pmod(keyed_hash63(seed, TAG_RANDOMISED, as_key(key)), size + F.lit(1))
    return F.when(as_key(key).isNotNull(), (draw % size).cast("float"))


def _letter_indexes(key: Column, seed: int | Column, count: int, block: Column | None) -> list[Column]:
    """``count`` uniform draws from ``[0, 52)``, two per 64-bit hash.

    Each draw maps a 32-bit half of a hash to ``(half * 52) >> 32``, which is
    uniform to within ``52 / 2**32`` and needs no division.
    """
    draws = []
    mixed = key.bitwiseXOR(stream_key(seed, TAG_RANDOM_STRING))
    for h in range((count + 1) // 2):
        position = _lit_long(h) if block is None else block * F.lit(_UNROLLED_LETTERS // 2) + F.lit(h)
        hashed = F.xxhash64(mixed, position)
        halves = [hashed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(hashed, 32)]
        for half in halves[: count - 2 * h]:
            draws.append(F.shiftrightunsigned(half * F.lit(52), 32))
    return draws


def _letters_from_indexes(indexes: list[Column]) -> Column:
    """Render letter indexes in ``[0, 52)`` as a string of ASCII letters.

    Base64 writes sextets 0-25 as ``A-Z`` and 26-51 as ``a-z``. The indexes
    are laid out as consecutive sextets of a bit stream held in 64-bit words
    (a sextet may straddle two words), each word becomes its 8 big-endian
    bytes (through 16 hex digits), and base64 of the bytes spells the
    letters: a handful of operations per row instead of one string operation
    per letter.
    """
    count = len(indexes)
    words = -(-(6 * count) // 64)
    parts: list[list[Column]] = [[] for _ in range(words)]
    for k, idx in enumerate(indexes):
        first_bit = 6 * k
        j = first_bit // 64
        end_bit = first_bit + 6
        if end_bit <= 64 * (j + 1):
            parts[j].append(F.shiftleft(idx, 64 * (j + 1) - end_bit))
        else:
            high = 64 * (j + 1) - first_bit
            low = 6 - high
            parts[j].append(F.shiftright(idx, low))
            parts[j + 1].append(F.shiftleft(idx.bitwiseAND(F.lit((1 << low) - 1)), 64 - low))
    packed = []
    for group in parts:
        word = group[0]
        for part in group[1:]:
            word = word.bitwiseOR(part)
        packed.append(F.lpad(F.hex(word), 16, "0"))
    encoded = F.base64(F.unhex(F.concat(*packed)))
    return F.substr(encoded, F.lit(1), F.lit(count))


def random_string(key: Column | str, length: int = 50, seed: int | Column = 42) -> Column:
    """``length`` letters drawn uniformly from ``a-z`` and ``A-Z``.

    A letter depends on the seed, the key and its position only, so a longer
    string begins with the shorter one. A null key gives null.
    """
    if length < 0:
        raise ValueError("random string length must not be negative")
    if length == 0:
        return F.lit("")
    k = as_key(key)
    if length <= _UNROLLED_LETTERS:
        return F.when(k.isNotNull(), _letters_from_indexes(_letter_indexes(k, seed, length, None)))
    chunks = (length + _UNROLLED_LETTERS - 1) // _UNROLLED_LETTERS
    built = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(chunks - 1)),
            lambda c: _letters_from_indexes(
                _letter_indexes(k, seed, _UNROLLED_LETTERS, c.cast("long"))
            ),
        ),
        "",
    )
    return F.when(k.isNotNull(), F.substr(built, F.lit(1), F.lit(length)))


def padded_id(key: Column | str, chars: str = " ", width: int = 50, seed: int = 42) -> Column:
    """``max(0, width - 1 - key)`` pad characters followed by the key's decimal digits.

    The pad shrinks with the key's value, not its digit count. With one pad
    character the value is fixed; with several, each pad position is drawn
    uniformly from ``chars`` by the keyed hash of ``(seed, key, position)``.
    """
    if not chars:
        raise ValueError("pad characters must not be empty")
    k = as_key(key)
    pad_len = F.greatest(F.lit(width - 1) - k, F.lit(0))
    if len(chars) == 1:
        pad = F.repeat(F.lit(chars), pad_len.cast("int"))
    else:
        pad = F.when(pad_len == 0, F.lit("")).otherwise(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(1).cast("long"), pad_len),
                    lambda i: F.substr(
                        F.lit(chars),
                        F.pmod(keyed_hash63(seed, TAG_PAD, k, i), F.lit(len(chars))).cast("int") + 1,
                        F.lit(1),
                    ),
                ),
                "",
            )
        )
    return F.concat(pad, k.cast("string"))


def filler(chars: str = "x", length: int = 50) -> Column:
    """The whole of ``chars`` repeated ``length`` times, the same on every row."""
    if length < 0:
        raise ValueError("filler length must not be negative")
    return F.lit(chars * length)
