"""Invented tables that resemble a given one, for tests on production-like data.

The values of each column follow the distribution of the given column, and a
Gaussian copula keeps how columns move together: correlated normal numbers are
drawn per row and turned into values through the cumulative distributions. All
statistics are exact counts over the whole table, so the same seed gives the
same rows on any partitioning. Only they reach the driver: about ``steps``
points per column, the categories, and one number per pair of columns.
"""

from __future__ import annotations

import math
from itertools import combinations
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeloom.operators.batch import id_range
from rangeloom.operators.ordering import running_sum

MAX_CATEGORIES = 10_000
#: Ranks are whole numbers up to this one, so their sums do not depend on the order of the rows.
_RANKS = 10_000
#: Normal numbers lie within this distance of zero but for one in 10^15.
_FAR = 8.0


class Distribution(NamedTuple):
    """Points of a column's cumulative distribution: the shares of rows below each value and up to it."""

    values: np.ndarray
    below: np.ndarray
    upto: np.ndarray

    def rank(self, value: Column) -> Column:
        """The mean rank of rows with this value, from 0 to ``_RANKS``."""
        values, below, upto = self

        def find(found: pd.Series) -> pd.Series:
            at = np.minimum(np.searchsorted(values, found), len(values) - 1)
            start = np.where(values[at] == found, below[at], upto[at - 1])
            end = np.where(values[at] == found, upto[at], below[at])
            return pd.Series(np.rint((start + end) / 2 * _RANKS))

        if not len(values):
            return F.lit(None).cast("long")
        known = F.coalesce(value, F.lit(float(values[0])))
        return F.when(value.isNotNull(), F.pandas_udf(find, "double")(known).cast("long"))

    def value(self, normal: Column) -> Column:
        """The value at the rank of a normal number; between two points, one in between."""
        if not len(self.values):
            return F.lit(None).cast("double")
        inverse = NormalDist().inv_cdf
        shares = np.stack((self.below, self.upto), axis=1).ravel()
        places = np.array([inverse(p) if 0 < p < 1 else math.copysign(_FAR, p - 0.5) for p in shares.tolist()])
        values = np.repeat(self.values, 2)

        def find(drawn: pd.Series) -> pd.Series:
            return pd.Series(np.interp(drawn, places, values))

        return F.pandas_udf(find, "double")(normal)


def _number(field: T.StructField) -> Column | None:
    """The column as a DOUBLE, or None for categories. NaN and infinite values become null."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.NumericType):
        value = column.cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(field.dataType, T.DateType):
        return F.unix_date(column).cast("double")
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(column).cast("double")
    return None


def _as_type(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return F.date_from_unix_date(F.round(value).cast("int"))
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(F.round(value).cast("long"))
    return (F.round(value) if isinstance(kind, T.IntegralType) else value).cast(kind)


def distributions(numbers: DataFrame, steps: int = 1000) -> list[Distribution]:
    """The distribution of each DOUBLE column: its smallest value and those at which a further 1 / ``steps`` is reached.

    Every value that more than 1 / ``steps`` of the rows have is among them. Nulls do not count.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(numbers.columns)])
    counts = numbers.select(F.inline(cells)).where("value IS NOT NULL").groupBy("place", "value").agg(F.count("*").alias("rows"))
    summed = running_sum(counts, ["place"], ["value"], "rows", "upto")
    totals = summed.groupBy("place").agg(F.max("upto").alias("total"))
    step = lambda rows: F.floor(rows * F.lit(steps) / F.col("total"))
    points = (
        summed.join(F.broadcast(totals), "place")  # a row per column
        .withColumn("below", F.col("upto") - F.col("rows"))
        .where((F.col("below") == 0) | (step(F.col("upto")) > step(F.col("below"))))
        .select("place", "value", F.col("below") / F.col("total"), F.col("upto") / F.col("total"))
        .collect()
    )
    found = [sorted(tuple(p)[1:] for p in points if p["place"] == i) for i in range(len(numbers.columns))]
    return [Distribution(*np.array(f, float).reshape(-1, 3).T) for f in found]


def _categories(table: DataFrame, column: str, ranks: list[str]) -> tuple[list, Distribution]:
    """The categories of a column and their shares, in the order of the number column that tells them apart best."""
    sums = [F.sum(r).alias(f"s{i}") for i, r in enumerate(ranks)] + [F.count(r).alias(f"n{i}") for i, r in enumerate(ranks)]
    known = table.where(F.col(column).isNotNull())
    rows = known.groupBy(F.col(column).alias("category")).agg(F.count("*").alias("rows"), *sums).limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"column {column} has more than {MAX_CATEGORIES} categories")
    rows.sort(key=lambda r: r["category"])
    if not rows:
        return [], Distribution(*np.zeros((3, 0)))
    size = np.array([r["rows"] for r in rows], float)
    if ranks:
        means = np.array([[r[f"s{i}"] / r[f"n{i}"] if r[f"n{i}"] else _RANKS / 2 for r in rows] for i in range(len(ranks))])
        spread = ((means - (means @ size / size.sum())[:, None]) ** 2) @ size
        order = np.argsort(means[np.argmax(spread)], kind="stable")
        rows, size = [rows[i] for i in order], size[order]
    upto = np.cumsum(size) / size.sum()
    return [r["category"] for r in rows], Distribution(np.arange(len(rows), dtype=float), np.append(0, upto[:-1]), upto)


def _category_rank(column: str, categories: list, shares: Distribution) -> Column:
    ranks = dict(zip(categories, np.rint((shares.below + shares.upto) / 2 * _RANKS).tolist()))

    def find(found: pd.Series) -> pd.Series:
        return found.map(ranks).astype(float)

    return F.when(F.col(column).isNotNull(), F.pandas_udf(find, "double")(column).cast("long"))


def _mixing(ranked: DataFrame) -> np.ndarray:
    """A triangular matrix that gives independent normal numbers the rank correlations of the columns."""
    pairs = list(combinations(range(len(ranked.columns)), 2))
    sums = []
    for i, j in pairs:
        a, b = (F.col(ranked.columns[k]) for k in (i, j))
        both = a.isNotNull() & b.isNotNull()
        sums += [F.count_if(both), *(F.sum(F.when(both, x).cast("decimal(18,0)")) for x in (a, b, a * b))]
    found = ranked.agg(*[s.alias(f"s{k}") for k, s in enumerate(sums)]).first() if pairs else []
    latent = np.eye(len(ranked.columns))
    for k, (i, j) in enumerate(pairs):
        n, a, b, ab = (int(x or 0) for x in found[4 * k : 4 * k + 4])
        # Ranks that many rows share vary less; the covariance undoes what this takes from the correlation.
        rho = 12 * (n * ab - a * b) / (n * _RANKS) ** 2 if n else 0.0
        latent[i, j] = latent[j, i] = 2 * math.sin(math.pi / 6 * max(-1.0, min(1.0, rho)))
    # Correlations measured pair by pair may contradict each other slightly; take the nearest ones that do not.
    values, vectors = np.linalg.eigh(latent)
    near = (vectors * np.maximum(values, 1e-9)) @ vectors.T
    scale = np.sqrt(np.diag(near))
    return np.linalg.cholesky(near / np.outer(scale, scale))


def synthetic_twin(table: DataFrame, seed: int = 42, steps: int = 1000) -> DataFrame:
    """As many invented rows as ``table`` has, with its columns, distributions and rank correlations.

    Numbers, dates and timestamps lie within the range of their column, between
    values that occur; columns of other types repeat its categories, at most
    ``MAX_CATEGORIES``. Shares of nulls are kept, NaN and infinite values count as
    null. Rows are repeated only by chance, which is likely where no column has many values.
    """
    spark, fields = table.sparkSession, table.schema.fields
    # Columns go by position, so that names cannot clash.
    source = table.select(*[(F.col(f"`{f.name}`") if _number(f) is None else _number(f)).alias(f"c{i}") for i, f in enumerate(fields)])
    numeric = [i for i, f in enumerate(fields) if _number(f) is not None]
    counts = source.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in source.columns]).first()
    shapes: dict[int, Distribution] = dict(zip(numeric, distributions(source.select(*[f"c{i}" for i in numeric]), steps) if numeric else []))
    ranks = {i: shapes[i].rank(F.col(f"c{i}")).alias(f"r{i}") for i in numeric}
    labels: dict[int, list] = {}
    with_ranks = source.select("*", *ranks.values())
    for i in sorted(set(range(len(fields))) - set(numeric)):
        labels[i], shapes[i] = _categories(with_ranks, f"c{i}", [f"r{k}" for k in numeric])
        ranks[i] = _category_rank(f"c{i}", labels[i], shapes[i]).alias(f"r{i}")
    mixing = _mixing(source.select(*[ranks[i] for i in range(len(fields))]))

    def uniform(purpose: str, i: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), F.lit(purpose), F.lit(i)), 11) + 0.5) * F.lit(2.0**-53)

    normal = [(F.sqrt(-2 * F.log(uniform("radius", i))) * F.cos(2 * math.pi * uniform("angle", i))).alias(f"g{i}") for i in range(len(fields))]
    drawn = id_range(spark, 0, counts["rows"]).select("id", *normal)
    columns = []
    for i, field in enumerate(fields):
        value = shapes[i].value(sum((F.col(f"g{k}") * float(mixing[i, k]) for k in range(i + 1)), F.lit(0.0)))
        if i in labels:
            at = F.round(value).cast("int")
            value = F.get(F.array(*map(F.lit, labels[i])), at) if labels[i] else F.lit(None)
            value = value.cast(field.dataType)
        else:
            value = _as_type(value, field.dataType)
        share = counts[f"c{i}"] / counts["rows"] if counts["rows"] else 1.0
        columns.append(F.when(uniform("null", i) < share, value).alias(field.name))
    return drawn.select(*columns)
