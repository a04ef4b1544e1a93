"""Validate stored rows against the generator rules of the run that wrote them.

A row's runs are the successful runs with its ``op_time`` whose ID interval
``[start_id, start_id + num_rows)`` holds its ID; their ``num_rows`` is the
row's batch size ``n``. Rules that depend on ``n`` (clustered, scattered,
randomised) are broken only if broken under every matching ``n``.

The runs are first cut into disjoint ID segments, each with the batch sizes of
the runs that hold it. A row then matches one segment at most, so one join adds
all it needs to be checked. The segments are joined on ``op_time`` and the ID's
bucket, then on the interval (see :mod:`rangeloom.operators.intervals`), so
Spark can broadcast them after checking their size at run time, or fall back to
a sort-merge join whose keys split a hot load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeloom.functions import generators as G
from rangeloom.functions.schema import LOADER_COLUMNS
from rangeloom.operators.audit import successful_runs
from rangeloom.operators.intervals import BUCKET_BITS, interval_join
from rangeloom.sources.tables import TableRef, read_table, write_table

# Rules in report order.
RULES = ["no_run", "clustered", "scattered", "randomised", "random_string", "small_vc", "padding"]

# What a valid generated string looks like: exactly 50 ASCII letters.
RANDOM_STRING_PATTERN = r"\A[A-Za-z]{50}\z"
PADDING_VALUE = "x" * 50


def _broken_for_all(sizes: Column) -> dict[str, Column]:
    """Per n-dependent rule: broken under every batch size in ``sizes`` (broken when there is none)."""
    ident = F.col("ID")
    r = F.col("RANDOMISED")
    holds = {
        "clustered": lambda n: F.col("CLUSTERED") == G.clustered(ident, n),
        "scattered": lambda n: F.col("SCATTERED") == G.scattered(ident, n),
        "randomised": lambda n: (r == F.floor(r)) & (r >= 0) & (r <= n - 1),
    }
    return {rule: ~F.coalesce(F.exists(sizes, check), F.lit(False)) for rule, check in holds.items()}


def _broken_fixed() -> dict[str, Column]:
    """Rules that do not depend on the batch size."""
    expected_vc = F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(49) - F.col("ID"), F.lit(0))), F.col("ID").cast("string"))
    return {
        "random_string": ~F.coalesce(F.col("RANDOM_STRING").rlike(RANDOM_STRING_PATTERN), F.lit(False)),
        "small_vc": ~F.coalesce(F.col("SMALL_VC") == expected_vc, F.lit(False)),
        "padding": ~F.coalesce(F.col("PADDING") == F.lit(PADDING_VALUE), F.lit(False)),
    }


def run_segments(runs: DataFrame) -> DataFrame:
    """Disjoint ID ranges ``[_from, _to)`` per ``_run_time`` with the batch sizes, ``_sizes``, of the runs that hold them.

    Runs are cut at the borders of ID buckets first, so neither the window nor
    the join below ever holds more than one bucket of a load time.
    """
    bucket = F.col("_bucket")
    pieces = (
        successful_runs(runs)
        .where(F.col("op_time").isNotNull() & F.col("start_id").isNotNull() & (F.col("num_rows") > 0))
        .select(F.col("op_time").alias("_run_time"), F.col("start_id").alias("_s"), (F.col("start_id") + F.col("num_rows")).alias("_e"), "num_rows")
        .withColumn("_bucket", F.explode(F.sequence(F.shiftright("_s", BUCKET_BITS), F.shiftright(F.col("_e") - 1, BUCKET_BITS))))
        .withColumn("_s", F.greatest("_s", F.shiftleft(bucket, BUCKET_BITS)))
        .withColumn("_e", F.least("_e", F.shiftleft(bucket + 1, BUCKET_BITS)))
    )
    cuts = pieces.select("_run_time", "_bucket", F.explode(F.array("_s", "_e")).alias("_from")).distinct()
    following = F.lead("_from").over(Window.partitionBy("_run_time", "_bucket").orderBy("_from"))
    return (
        cuts.withColumn("_to", following)
        .join(pieces, ["_run_time", "_bucket"])
        .where("_s <= _from AND _to <= _e")
        .groupBy("_run_time", "_from", "_to")
        .agg(F.collect_set("num_rows").alias("_sizes"))
    )


def rule_findings(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Every stored row with ``rules``: the array of rules it breaks, in report order."""
    joined = interval_join(df, run_segments(runs), ["op_time"], "ID", ["_run_time"], "_from", "_to", "left")
    broken = {"no_run": F.col("_sizes").isNull(), **_broken_for_all(F.col("_sizes")), **_broken_fixed()}
    rules = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]))
    return joined.select(*LOADER_COLUMNS, rules.alias("rules"))


def verify_rows(df: DataFrame, runs: DataFrame, out: TableRef) -> DataFrame:
    """Write every row with its broken rules to ``out``, partitioned into passing and failing rows.

    ``passed=false`` is the quarantine, ``passed=true`` the clean table. The
    findings are computed once and written once. Returns one row per broken
    rule per failing stored row: ``ID``, ``op_time``, ``rule``.
    """
    findings = rule_findings(df, runs).withColumn("passed", F.size("rules") == 0)
    write_table(findings, out, "errorifexists", partition_by=["passed"])
    written = read_table(df.sparkSession, out)
    return written.where(~F.col("passed")).select("ID", "op_time", F.explode("rules").alias("rule"))
