"""Pseudonyms for personal data that keep its format.

Numbers, dates and addresses are found by pattern, validated, and replaced by a
keyed permutation of themselves within their own format: a card number becomes
another valid card number, a date another date. Equal values get equal
pseudonyms in every document, so records stay linked, and different values never
collide. The permutation is a Feistel network; whoever holds the key could
invert it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A repeated group is possessive where it can be long: Java then loops over it instead of nesting one call per turn.
EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
US_NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_MAIL_NAME = r"[\w.+%-]*+@"
# A group of digits that is not the beginning of a date, an address, a US number or a mail address.
_FOUR = rf"\d{{4}}(?!\d|-\d\d-\d\d|{_MAIL_NAME})"
_THREE = rf"\d{{3}}(?!\d|\.\d|-\d\d-\d|{_MAIL_NAME})"
#: The sizes of the groups in which cards are written, besides groups of four.
CARD_SIZES = ((4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (6, 13))
_CARDS = "|".join("[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in CARD_SIZES)
#: Four or more groups of four digits: a card number, perhaps between other numbers of four digits.
CARD_GROUPS = rf"{_FOUR}(?:[ -]{_FOUR}){{3}}(?:[ -](?!(?:{_CARDS})(?!\d)){_FOUR})*+(?:[ -]{_THREE})?"
CARD = rf"(?<![\d-])(?:{CARD_GROUPS}|(?:{_CARDS}|\d{{13,19}})(?!\d))"
#: How many digits follow the country code, where all numbers of a country have equally many.
PHONE_DIGITS = {"1": 10, "7": 10, "27": 9, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "45": 8, "47": 8, "48": 9, "61": 9, "91": 10, "351": 9}
_NO_OTHER = f"(?!{'|'.join((EMAIL, IPV4, DATE, US_NUMBER, CARD))})"
_FIXED = "|".join(rf"{code}(?:[ .-]?\(0\))?(?:[ .-]?{_NO_OTHER}\(?\d\)?){{{n}}}(?!\d)" for code, n in PHONE_DIGITS.items())
# Elsewhere the length varies, and a number goes on as long as groups of two to four digits follow.
_VARYING = rf"\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?{_NO_OTHER}\d{{2,4}}(?:[ .-]?{_NO_OTHER}\d{{2,4}}){{1,4}}(?!\d)"
PHONE = rf"(?<![\w+])\+(?:{_FIXED}|{_VARYING})"
PERSONAL = "|".join((EMAIL, IPV4, DATE, PHONE, US_NUMBER, CARD))
ROUNDS = 8
#: 1 January 1900 to 31 December 2099 are 73,049 = 17 * 4,297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def _prf(key: str, round_no: int, value: Column) -> Column:
    """64 pseudo-random hexadecimal digits."""
    return F.sha2(F.concat(F.lit(f"{key}|{round_no}|"), value), 256)


def _number(digits: Column, first: Column | int, count: int) -> Column:
    """The number written by ``count`` hexadecimal digits."""
    return F.conv(F.substr(digits, F.lit(first) if isinstance(first, int) else first, F.lit(count)), 16, 10).cast("long")


def _rounds(pair: Column, left, right) -> Column:
    """Run a Feistel network over the halves ``a`` and ``b``.

    ``left(r, a, b)`` gives the new ``a`` from round, ``a`` and ``b``; ``right`` the new ``b``.
    Wrapping the pair into a one-element array evaluates each round once.
    """

    def turn(r: int, p: Column) -> Column:
        if r % 2 == 0:
            return F.struct(left(r, p["a"], p["b"]).alias("a"), p["b"].alias("b"))
        return F.struct(p["a"].alias("a"), right(r, p["b"], p["a"]).alias("b"))

    pairs = F.array(pair)
    for r in range(ROUNDS):
        pairs = F.transform(pairs, partial(turn, r))
    return pairs


def permute_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the numbers ``(a, b)`` below ``sizes``; a struct of the new ones."""

    def moved(size: int):
        return lambda r, own, other: (own + _number(_prf(key, r, other.cast("string")), 1, 12)) % size

    return _rounds(F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), moved(sizes[0]), moved(sizes[1]))[0]


def permute_characters(value: Column, key: str) -> Column:
    """Permute the digits and ASCII letters of ``value``; other characters stay.

    Each round shifts the characters of one half by amounts derived from the
    other half. A digit stays a digit, and a letter keeps its case.
    """
    middle = F.floor(F.length(value) / 2).cast("int")

    def shifted(r: int, own: Column, other: Column) -> Column:
        stream = _prf(key, r, other)

        def move(char: Column, i: Column) -> Column:
            code = F.ascii(char)

            def turned(first: int, size: int) -> Column:
                return F.char(F.lit(first) + (code - first + _number(stream, (i % 16) * 4 + 1, 4)) % size)

            return (
                F.when(code.between(48, 57), turned(48, 10))
                .when(code.between(65, 90), turned(65, 26))
                .when(code.between(97, 122), turned(97, 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(own, ""), move), "")

    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    pairs = _rounds(halves, shifted, shifted)
    return F.transform(pairs, lambda p: F.concat(p["a"], p["b"]))[0]


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits; valid card numbers have a multiple of ten."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: F.ascii(c) - 48)
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 1, v * 2 - F.when(v > 4, 9).otherwise(0)).otherwise(v))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v)


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the new check digit."""
    moved = permute_characters(F.substr(value, F.lit(1), F.length(value) - 1), key)
    numbers = F.regexp_replace(moved, r"\D", "")
    return F.concat(moved, ((10 - luhn_sum(F.concat(numbers, F.lit("0"))) % 10) % 10).cast("string"))


def _grouped_cards(value: Column, key: str) -> Column:
    """Replace the valid card numbers among groups of four digits; other groups stay.

    A last group of three digits belongs to the card only if the sixteen digits before it are no valid number.
    """

    def valid(part: Column) -> Column:
        return luhn_sum(F.regexp_replace(part, r"\D", "")) % 10 == 0

    def step(groups: Column, state: Column, i: Column) -> Column:
        ahead = F.array_join(F.slice(groups, i + 1, F.lit(6)), "")
        short, long = F.substr(ahead, F.lit(1), F.lit(19)), F.substr(ahead, F.lit(1), F.lit(24))  # 23 characters only at the end
        size = (
            F.when(state["skip"] > 0, 0)
            .when((F.length(short) == 19) & valid(short), 4)
            .when((F.length(long) == 23) & valid(long), 5)
            .otherwise(1)
        )
        new = (
            F.when(size == 0, "")
            .when(size == 4, F.concat(_card(short, key), F.substr(ahead, F.lit(20), F.lit(1))))
            .when(size == 5, _card(long, key))
            .otherwise(groups[i])
        )
        skip = F.when(size == 0, state["skip"] - 1).otherwise(size - 1)
        # Each step copies the text it adds to, so a full part is put aside.
        full = F.length(state["text"]) > 1000
        done = F.when(full, F.concat(state["done"], F.array(state["text"]))).otherwise(state["done"])
        text = F.when(full, new).otherwise(F.concat(state["text"], new))
        return F.struct(done.alias("done"), text.alias("text"), skip.alias("skip"))

    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("text"), F.lit(0).alias("skip"))

    def replaced(groups: Column) -> Column:
        steps = F.sequence(F.lit(0), F.size(groups) - 1)
        return F.aggregate(steps, start, partial(step, groups), lambda end: F.concat(F.array_join(end["done"], ""), end["text"]))

    # Inside a lambda the groups are split off once, not at every step.
    return F.transform(F.array(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), 0)), replaced)[0]


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date"))
    moved = permute_pair(F.floor(day / DAY_PARTS[1]), day % DAY_PARTS[1], DAY_PARTS, key)
    shifted = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAY_PARTS[1] + moved["b"]).cast("int"))
    return F.date_format(shifted, "yyyy-MM-dd")


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    moved = permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), (1 << 16, 1 << 16), key)
    return F.concat_ws(".", *(x.cast("string") for half in ("a", "b") for x in (F.shiftright(moved[half], 8), moved[half] % 256)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``PERSONAL``; a value that fails validation stays.

    Mail addresses keep their domain, phone numbers their country code. Card
    numbers must pass the Luhn check, dates must exist.
    """
    digits = F.regexp_replace(value, r"\D", "")
    name = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(permute_characters(name, key), F.substr(value, F.length(name) + 1)))
        .when(value.startswith("+"), F.concat(country, permute_characters(F.substr(value, F.length(country) + 1), key)))
        .when(value.rlike(f"^{DATE}$"), F.coalesce(_date(value, key), value))
        .when(value.rlike(f"^{IPV4}$"), _address(value, key))
        .when(F.length(digits) == 9, permute_characters(value, key))
        .when(value.rlike(f"^{CARD_GROUPS}$"), _grouped_cards(value, key))
        .when(luhn_sum(digits) % 10 == 0, _card(value, key))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the personal data in every whole text.

    Returns ``doc_id``, ``text`` and ``n_replaced``. Null texts stay null and
    repeated rows repeated. The same ``key`` gives the same pseudonyms.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(PERSONAL), 0)
    # Most texts hold neither a digit nor a mail address and skip the patterns.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "found", F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast("array<string>"))
    )
    new = rows.withColumn("new", F.transform("found", lambda value: pseudonym(value, key)))
    between = F.split(text, PERSONAL, -1)
    whole = F.array_join(F.zip_with(between, "new", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda differs: differs))
    return new.select("doc_id", F.when(F.size("found") > 0, whole).otherwise(text).alias("text"), changed.alias("n_replaced"))
