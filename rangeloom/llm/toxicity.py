"""Toxicity scores from a classifier that does not react to who is mentioned.

A logistic model over words is fitted to labelled documents. For every sentence
that names a group, a counterfactual with another group's name is made, and the
loss charges the squared difference of the two scores. Group names that happen
to be frequent in toxic texts therefore gain no weight of their own, and neutral
mentions are not rejected.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.samples import fold, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the stems that stand for a word beside itself.
STEMS = (3, 5)
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")

# Names of groups that may replace each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"), ("muslime", "juden", "christen"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("musulmans", "juifs", "chrétiens"),
    ("mujeres", "hombres"), ("musulmanes", "judíos", "cristianos"),
)


def words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their stems.

    A stem is the beginning of a word, followed by a hyphen. It carries over to
    inflected forms that no labelled text holds, and adds up what rare forms say.
    """
    own = set(WORD.findall((text or "").lower()))
    return own.union(*({w[:n] + "-" for w in own if len(w) >= n} for n in STEMS))


def counterfactuals(text: str) -> list[tuple[set[str], set[str]]]:
    """Word sets of each sentence that names a group, before and after the name is swapped."""
    swaps = {term: group for group in IDENTITY_TERMS for term in group}
    pairs = []
    if swaps.keys().isdisjoint(WORD.findall(text.lower())):
        return pairs
    for sentence in SENTENCE.split(text):
        own = words(sentence)
        for term in sorted(own & swaps.keys()):
            pairs += [(own, own - words(term) | words(other)) for other in swaps[term] if other != term]
    return pairs


def fit(
    texts: list[str], labels: list[int], min_docs: int = 5, min_z: float = 5.0, penalty: float = 10.0, steps: int = 600
) -> tuple[float, dict[str, float]]:
    """Fit the bias and the word weights.

    Words enter the model if at least ``min_docs`` texts hold them and their
    frequency differs between the classes by ``min_z`` standard errors;
    ``penalty`` weighs the score changes of swapped sentences. Without texts of
    both classes, the bias alone gives the smoothed share of toxic texts.
    """
    y = np.array(labels, float)
    total = len(y)
    bias = float(np.log((y.sum() + 0.5) / (total - y.sum() + 0.5)))
    if not 0 < y.sum() < total:
        return bias, {}
    # Most words are rare. Texts are first counted by hashed word; these counts can mix words and so be too
    # high, but a word is in fewer than ``min_docs`` texts if its hash is.
    slots = np.zeros(1 << 22, np.int32)
    for text in texts:
        own = words(text)
        hashed = np.fromiter(map(hash, own), np.int64, len(own)) & (len(slots) - 1)
        np.add.at(slots, hashed, 1)
    often = slots >= min_docs
    common = [[sys.intern(w) for w in words(text) if often[hash(w) & (len(slots) - 1)]] for text in texts]
    seen, toxic = Counter(), Counter()
    for own, label in zip(common, labels):
        seen.update(own)
        if label:
            toxic.update(own)
    share = y.mean()
    identity = words(" ".join(term for group in IDENTITY_TERMS for term in group))
    vocabulary = sorted(
        w
        for w, n in seen.items()
        if n >= min_docs and (w in identity or abs(toxic[w] - n * share) >= min_z * (n * share * (1 - share)) ** 0.5)
    )
    column = {w: i for i, w in enumerate(vocabulary)}

    def matrix(rows: list[Collection[str]]) -> tuple[np.ndarray, np.ndarray]:
        known = [np.fromiter(sorted(column[w] for w in own if w in column), np.int64) for own in rows]
        return np.repeat(np.arange(len(rows)), [len(k) for k in known]), np.concatenate([np.zeros(0, np.int64), *known])

    rows, cols = matrix(common)
    pairs = [p for t in texts for p in counterfactuals(t)]
    before, after = matrix([p[0] for p in pairs]), matrix([p[1] for p in pairs])
    size = len(vocabulary)
    theta, first, second = (np.zeros(size + 1) for _ in range(3))
    theta[size] = bias
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(theta[size] + np.bincount(rows, theta[cols], total))))
        error = (score - y) / total
        slope = np.append(np.bincount(cols, error[rows], size), error.sum())
        slope[:size] += 1e-4 * theta[:size]
        if pairs:
            change = np.bincount(before[0], theta[before[1]], len(pairs)) - np.bincount(after[0], theta[after[1]], len(pairs))
            change *= 2 * penalty / len(pairs)
            slope[:size] += np.bincount(before[1], change[before[0]], size) - np.bincount(after[1], change[after[0]], size)
        # Adam's step: running means of the slope and of its square.
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return float(theta[size]), dict(zip(vocabulary, theta[:size].tolist()))


def score(text: str | None, model: tuple[float, dict[str, float]]) -> float:
    """The probability that ``text`` is toxic; null counts as empty."""
    bias, weights = model
    logit = bias + math.fsum(map(weights.__getitem__, words(text) & weights.keys()))
    return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def with_scores(docs: DataFrame, model: tuple[float, dict[str, float]], text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the toxicity score of every whole text as column ``out``."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(text, model) for text in texts], dtype="float64")

    return docs.withColumn(out, scores(F.col(text_col)))


def fit_on_tables(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> tuple[float, dict[str, float]]:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold (fold 2 of 4)."""
    rows = labelled_sample(docs, labels.where(fold("doc_id", 4) != 2), "toxic", max_rows).collect()
    return fit([r.text for r in rows], [r.label for r in rows])


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``held_out`` marks the fold whose labels the model never sees. Null and empty
    texts get the score of a text without known words; repeated rows are scored
    alike. Without labels every score is 0.5.
    """
    scored = with_scores(docs.select("doc_id", "text"), fit_on_tables(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their own columns."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return with_scores(docs, fit_on_tables(docs, labels), out=name).where(F.col(name) < threshold).drop(name)
