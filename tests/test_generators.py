"""Generator columns: golden rows, ranges, distributions and independence from partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from rangeloom.functions import generators as G
from rangeloom.functions.timefmt import format_utc
from rangeloom.operators.batch import BatchError, generate_batch, typed_batch, id_range


def _batch(spark, start, n, parts):
    return typed_batch(id_range(spark, start, n, parts), n).orderBy("ID").collect()


def test_golden_rows(spark):
    rows = {r.ID: r for r in _batch(spark, 1, 100, 3)}
    expected = {1: (0.0, 0.0, 48), 2: (0.01, 1.0, 47), 9: (0.08, 8.0, 40), 10: (0.09, 9.0, 39), 48: (0.47, 47.0, 1), 49: (0.48, 48.0, 0), 100: (0.99, 99.0, 0)}
    for i, (c, s, spaces) in expected.items():
        r = rows[i]
        assert r.CLUSTERED == pytest.approx(c, rel=1e-6)
        assert r.SCATTERED == s
        assert r.SMALL_VC == " " * spaces + str(i)
        assert r.PADDING == "x" * 50
        assert re.fullmatch(r"[A-Za-z]{50}", r.RANDOM_STRING)
        assert 0 <= r.RANDOMISED <= 99 and r.RANDOMISED == int(r.RANDOMISED)


def test_output_does_not_depend_on_partitioning(spark):
    assert _batch(spark, 1, 500, 1) == _batch(spark, 1, 500, 7)


def test_single_row_batch(spark):
    (r,) = _batch(spark, 1, 1, 1)
    assert (r.CLUSTERED, r.SCATTERED, r.RANDOMISED) == (0.0, 1.0, 0.0)


def test_float_narrowing_past_two_to_the_24(spark):
    df = spark.createDataFrame([(16_777_218,)], "k long").select(G.scattered("k", 1000).alias("s"))
    assert df.first().s == 16_777_216.0


def test_randomised_gives_zero_double_weight(spark):
    n = 4
    df = spark.range(0, 200_000, 1, 8).select(G.randomised("id", n).alias("r"))
    counts = {r.r: r["count"] for r in df.groupBy("r").count().collect()}
    assert set(counts) == {0.0, 1.0, 2.0, 3.0}
    total = sum(counts.values())
    assert counts[0.0] / total == pytest.approx(2 / (n + 1), abs=0.01)
    for v in (1.0, 2.0, 3.0):
        assert counts[v] / total == pytest.approx(1 / (n + 1), abs=0.01)


def test_seeds_change_values(spark):
    df = spark.range(1, 1001).select(G.randomised("id", 1000, 1).alias("a"), G.randomised("id", 1000, 2).alias("b"))
    assert df.where("a = b").count() < 20


def test_random_letters_uniform(spark):
    strings = spark.range(0, 20_000, 1, 8).select(G.random_string("id", 50).alias("s"))
    chars = strings.select(F.explode(F.split("s", "")).alias("c")).groupBy("c").count().collect()
    counts = {r.c: r["count"] for r in chars}
    assert set(counts) == set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    expected = 20_000 * 50 / 52
    chi2 = sum((v - expected) ** 2 / expected for v in counts.values())
    assert chi2 < 110  # 51 degrees of freedom; the 0.9999 quantile is about 100


@pytest.mark.parametrize("length", [0, 1, 7, 8, 63, 64, 65, 130])
def test_random_string_lengths(spark, length):
    rows = spark.range(1, 50).select(G.random_string("id", length).alias("s")).collect()
    assert all(len(r.s) == length and re.fullmatch(r"[A-Za-z]*", r.s) for r in rows)


def test_padded_id_with_several_characters(spark):
    rows = spark.range(0, 60).select("id", G.padded_id("id", "ab", 50).alias("p")).collect()
    for r in rows:
        pad = max(0, 49 - r.id)
        assert r.p.endswith(str(r.id)) and len(r.p) == pad + len(str(r.id))
        assert set(r.p[:pad]) <= {"a", "b"}


def test_padded_id_negative_and_zero(spark):
    rows = dict(spark.createDataFrame([(0,), (-3,)], "k long").select("k", G.padded_id("k").alias("p")).collect())
    assert rows[0] == " " * 49 + "0" and rows[-3] == " " * 52 + "-3"


def test_filler(spark):
    assert spark.range(1).select(G.filler("ab", 3).alias("f")).first().f == "ababab"
    assert spark.range(1).select(G.filler("x", 0).alias("f")).first().f == ""


def test_log_pattern_repeats_seconds(spark):
    df = spark.createDataFrame([("2026-01-05 02:17:31.250113",)], "t string").select(
        format_utc(F.to_timestamp("t")).alias("s")
    )
    assert df.first().s == "05/01/2026 02:17:31.31"


def test_bad_batches_are_rejected(spark):
    with pytest.raises(BatchError):
        generate_batch(spark, 1, -1)
    with pytest.raises(BatchError):
        generate_batch(spark, 2_147_483_647, 2)
    assert generate_batch(spark, 5, 0).count() == 0


def test_generation_stays_in_codegen_without_python(spark):
    plan = generate_batch(spark, 1, 10)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Exchange" not in plan


def test_character_counts_use_code_points(spark):
    from rangeloom.operators.audit import character_counts

    # Made-up strings: a supplementary character, an accented letter, a newline, a space and an empty string.
    df = spark.createDataFrame([("a\U0001F600bé\n a",), ("",), (None,)], "RANDOM_STRING string")
    got = {r.ch: r.occurrences for r in character_counts(df).collect()}
    assert got == {"a": 2, "\U0001F600": 1, "b": 1, "é": 1, "\n": 1, " ": 1}
