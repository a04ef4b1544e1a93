"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain model scores a line by its own
features and those of the lines around it, and lets good and bad lines follow
each other at a learnt cost. The probabilities of the lines, weighted by their
lengths, make up the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.samples import fold, labelled_sample

# Character classes: upper case, lower case, digit, sentence punctuation, other symbol, blank.
UPPER, LOWER, DIGIT, STOP, SYMBOL, BLANK = range(6)
CLASSES = 6


def _class_table() -> np.ndarray:
    """The class of every code point below 0x250; letters beyond count as lower case."""
    table = np.full(0x250, LOWER, np.uint8)
    for code in range(0x250):
        char = chr(code)
        if char.isspace() or code < 32:
            table[code] = BLANK
        elif char.isdigit():
            table[code] = DIGIT
        elif char in ".,;:?'\"()-":
            table[code] = STOP
        elif char.isupper():
            table[code] = UPPER
        elif not char.isalpha():
            table[code] = SYMBOL
    return table


CLASS_OF = _class_table()


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with its neighbours' (lines x features), and the lines' lengths.

    Null and empty texts are one empty line.
    """
    text = text or ""
    lines = text.split("\n")
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)]
    starts = np.cumsum(size + 1) - size - 1
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(CLASSES)], axis=1)
    shares[:, BLANK] -= 1  # the line break itself
    shares = shares / np.maximum(size, 1)[:, None]
    split = [line.split() for line in lines]
    count = np.fromiter(map(len, split), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in split), np.int64, len(lines))
    seen: set[str] = set()
    again = np.zeros(len(lines))
    for i, line in enumerate(lines):
        again[i] = line in seen
        seen.add(line)
    own = np.column_stack(
        [
            shares,
            np.log1p(size) / 5,
            size / np.maximum(count, 1) / 10,
            1 - distinct / np.maximum(count, 1),
            np.log1p(count - distinct) / 3,
            again,
            [line.rstrip().endswith((".", "!", "?")) for line in lines],
        ]
    )
    edge = np.zeros((1, own.shape[1]))
    whole = np.average(own, axis=0, weights=size + 1e-9)
    extent = [np.log1p(len(text)) / 10, np.log1p(count.sum()) / 10, len(set(w for s in split for w in s)) / max(1, count.sum())]
    around = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    constant = np.tile(np.concatenate([whole, extent, [1.0]]), (len(lines), 1))
    return np.hstack([own, *around, constant]), size


@dataclass
class Model:
    """``line`` scores a line as good, ``follow[a, b]`` a step from state a to b; 0 is bad, 1 good.

    ``scale`` and ``shift`` turn the document's quality into a probability.
    """

    line: np.ndarray
    follow: np.ndarray
    scale: float = 1.0
    shift: float = 0.0


def marginals(scores: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``scores`` holds the good-state scores of all lines, document after document;
    ``lengths`` the lines per document. Returns the probability that each line is
    good and, summed over all steps, the expected number of each transition.
    """
    n = len(scores)
    emit = np.column_stack([np.zeros(n), scores])
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    step = np.exp(follow - follow.max())
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    open_at = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right") if n else []
    for t, live in enumerate(open_at):
        at = starts[:live] + t
        here = emit[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = here / here.sum(axis=1, keepdims=True)
    for t in range(len(open_at) - 1, 0, -1):
        at = starts[: open_at[t]] + t
        before = (emit[at] * backward[at]) @ step.T
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    first = np.zeros(n, bool)
    first[starts] = True
    later = np.flatnonzero(~first)
    joint = forward[later - 1][:, :, None] * step * (emit[later] * backward[later])[:, None, :]
    return good, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _quality(good: np.ndarray, size: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, as a logit."""
    starts = np.cumsum(lengths) - lengths
    weight = size + 1.0
    mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def fit(texts: list[str], labels: list[int], steps: int = 300) -> Model:
    """Fit the field to documents whose lines all carry the document's label.

    Without texts of both classes, every document gets the smoothed share of
    good ones.
    """
    y = np.array(labels, float)
    if not 0 < y.sum() < len(y):
        return Model(np.zeros(0), np.zeros((2, 2)), 0.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    parts = [line_features(t) for t in texts]
    x, size = np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    lengths = np.array([len(p[1]) for p in parts])
    target = np.repeat(y, lengths)
    # A document counts once, however many lines it has.
    weight = np.repeat(1 / lengths, lengths)
    steps_seen = np.diag([((lengths - 1) * (1 - y)).sum(), ((lengths - 1) * y).sum()])
    width = x.shape[1]
    theta, first, second = (np.zeros(width + 4) for _ in range(3))
    for step in range(1, steps + 1):
        good, expected = marginals(x @ theta[:width], lengths, theta[width:].reshape(2, 2))
        slope = np.append(x.T @ ((good - target) * weight) / len(y), (expected - steps_seen).ravel() / len(x))
        slope += 1e-4 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    model = Model(theta[:width], theta[width:].reshape(2, 2))
    logit = _quality(marginals(x @ model.line, lengths, model.follow)[0], size, lengths)
    scale, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression on one number
        p = 1 / (1 + np.exp(-np.clip(scale * logit + shift, -30, 30)))
        w = p * (1 - p) + 1e-9
        slope = np.array([((p - y) * logit).sum() + 1e-2 * scale, (p - y).sum()])
        bend = np.array([[(w * logit**2).sum() + 1e-2, (w * logit).sum()], [(w * logit).sum(), w.sum()]])
        change = np.clip(np.linalg.solve(bend, slope), -1, 1)
        scale, shift = scale - change[0], shift - change[1]
    model.scale, model.shift = float(scale), float(shift)
    return model


def score(texts: list[str | None], model: Model, chunk_chars: int = 4_000_000) -> np.ndarray:
    """The probability that each whole text is of good quality."""
    if not len(model.line):
        return np.full(len(texts), 1 / (1 + np.exp(-model.shift)))
    out, held, chars = [], [], 0
    for i, text in enumerate(texts):
        features, size = line_features(text)
        held.append((features @ model.line, size))
        chars += len(text or "")
        if chars >= chunk_chars or i == len(texts) - 1:
            lengths = np.array([len(h[1]) for h in held])
            good, _ = marginals(np.concatenate([h[0] for h in held]), lengths, model.follow)
            out.append(_quality(good, np.concatenate([h[1] for h in held]), lengths))
            held, chars = [], 0
    logit = np.concatenate(out) if out else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(model.scale * logit + model.shift, -500, 500)))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 6000) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model is fitted to at most ``max_rows`` labelled documents outside the
    held-out fold (fold 0 of 5). Null and empty texts are scored as one empty
    line, repeated rows alike; without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "quality", max_rows).collect()
    model = fit([r.text for r in sample], [r.label for r in sample])

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), model), dtype="float64")

    return docs.select("doc_id", scores("text").alias("score")).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
