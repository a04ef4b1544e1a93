"""Mixing documents so that domains reach target shares of the tokens.

A document may belong to several domains in part. A word model fitted to
labelled documents predicts how likely each domain is, and non-negative rates,
one per document, are fitted by projected gradient descent so that the expected
tokens of every domain match its target. A rate of 2 means that the document
should be seen twice; rates stay as close to 1 as the targets allow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import join_by_text, stored, text_key


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def word_model(docs: DataFrame, label: str, max_docs: int = 20_000, max_words: int = 2_000, min_docs: int = 20):
    """Fit a naive Bayes model to a sample of about ``max_docs`` labelled documents.

    Returns the domains, the logarithms of their shares, and a table of
    ``max_words`` words with their log-probability per domain. The domains are
    all labels, counted over all documents. Each gives equally many documents to
    the sample, at least ``min_docs`` or all it has, and its words weigh the same.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").alias("id"), F.col(label).cast("string").alias("domain"), "text"
    )
    counted = stored(labelled.groupBy("domain").count(), "domain-sizes")
    sizes = {row["domain"]: row["count"] for row in counted.collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return [], [], counted.select(F.col("domain").alias("word"))
    parts = counted.select("domain", (max(min_docs, max_docs // len(domains)) / F.col("count")).alias("part"))
    draw = F.shiftrightunsigned(F.xxhash64("id", "domain", "text"), 11) / float(1 << 53)
    sample = labelled.join(F.broadcast(parts), "domain").where(draw < F.col("part"))
    counts = stored(sample.select("domain", F.explode(_words(F.col("text"))).alias("word")).groupBy("domain", "word").count(), "word-counts")
    words = {row["domain"]: row["n"] for row in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    prior = {d: math.log(sizes[d] / total) for d in domains}
    wide = counts.groupBy("word").agg(*(F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)).alias(f"n{i}") for i, d in enumerate(domains)))
    # A rare domain's own words would be lost among the most frequent ones of all documents.
    weight = sum((F.col(f"n{i}") / float(words.get(d, 1)) for i, d in enumerate(domains)), F.lit(0.0))
    frequent = stored(wide.orderBy(F.desc(F.round(weight, 12)), "word").limit(max_words), "frequent-words")
    sums = frequent.agg(F.count("*").alias("n"), *(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(domains)))).first()
    model = frequent.select(
        "word", *(F.log((F.col(f"n{i}") + 0.5) / ((sums[f"n{i}"] or 0) + 0.5 * sums["n"])).alias(f"w{i}") for i in range(len(domains)))
    )
    return domains, [prior[d] for d in domains], model


def memberships(docs: DataFrame, model: DataFrame, prior: list[float]) -> DataFrame:
    """``doc_id``, ``text_key``, ``tokens``, ``rows`` and the domains' posteriors ``p0``, ``p1``, ... per distinct document.

    ``rows`` tells how many rows hold the document; its words are scored once. A
    text without known words has the domains' overall shares.
    """
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("words"))
    sizes = keyed.select("doc_id", "text_key", F.size("words").cast("long").alias("tokens"), F.explode_outer("words").alias("word"))
    n = range(len(prior))
    rows = F.col("rows")
    scores = (
        sizes.join(F.broadcast(model), "word", "left")
        .groupBy("doc_id", "text_key", "tokens")
        .agg(
            F.round(F.count("*") / F.greatest("tokens", F.lit(1))).cast("long").alias("rows"),
            *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in n),
        )
        .select("doc_id", "text_key", "tokens", "rows", *((F.col(f"s{i}") / rows + prior[i]).alias(f"s{i}") for i in n))
    )
    most = F.greatest(*(f"s{i}" for i in n)) if len(prior) > 1 else F.col("s0")
    odds = [F.exp(F.col(f"s{i}") - most) for i in n]
    total = sum(odds[1:], odds[0])
    return scores.select("doc_id", "text_key", "tokens", "rows", *((odds[i] / total).alias(f"p{i}") for i in n))


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 2e-4, max_steps: int = 40, pull: float = 1e-3) -> Column:
    """Fit the rates and return them as an expression over the rows of ``members``.

    Minimises the squared gaps between expected and target shares, plus ``pull``
    times the squared distance of the rates from 1. Only the gaps, one number
    per domain, pass through the driver in each step.
    """
    n = range(len(targets))
    mass = [F.sum(F.col("tokens") * F.col(f"p{i}")) for i in n]
    start = members.agg(F.sum("tokens").alias("all"), *(m.alias(f"m{i}") for i, m in enumerate(mass))).first()
    rate = F.lit(1.0)
    if not start["all"]:
        return rate
    share = [start[f"m{i}"] / start["all"] for i in n]
    gaps = [have - want for have, want in zip(share, targets)]
    for _ in range(max_steps):
        # Dividing by a domain's share lets small and large domains converge alike.
        slope = sum((F.col(f"p{i}") * (gaps[i] / share[i]) for i in n if share[i] > 0), F.lit(0.0))
        # The step along the slope and the pull to 1, arranged so that the last rate occurs once: the expression
        # then grows by one term a step instead of doubling.
        rate = F.greatest(F.lit(0.0), (rate - slope + pull) / (1 + pull))
        now = members.agg(*(F.sum(rate * F.col("tokens") * F.col(f"p{i}")).alias(f"m{i}") for i in n)).first()
        new = [now[f"m{i}"] / start["all"] - want for i, want in enumerate(targets)]
        change = max(abs(a - b) for a, b in zip(new, gaps))
        gaps = new
        if change < tolerance:
            break
    return rate


def mixing_rates(docs: DataFrame, targets: dict[str, float] | None = None, label: str = "lang") -> DataFrame:
    """Fit a rate to every document.

    ``targets`` maps domains, which are values of ``label``, to weights; without
    it all domains weigh the same. A target for a domain that no text is labelled
    with is an error. Returns ``doc_id``, ``text_key``, ``tokens``,
    ``domains`` (posterior by domain), ``rate`` and ``copies``: the rate rounded
    up or down by a hash of the document, so that it holds on average. Rows that
    repeat an id with the same text are one document and share a row; its tokens
    weigh as often as it is stored. If no document has a label, all rates are 1.
    """
    domains, prior, model = word_model(docs, label)
    missing = sorted(d for d, weight in (targets or {}).items() if weight > 0 and d not in domains)
    if missing:
        raise ValueError(f"no text has the {label} of these targets: {', '.join(missing)}")
    if not domains:
        domains, prior, model = ["unknown"], [0.0], model.withColumn("w0", F.lit(0.0))
    weights = [float((targets or {}).get(d, 0.0 if targets else 1.0)) for d in domains]
    total = sum(weights) or 1.0
    members = stored(memberships(docs, model, prior), "memberships")
    # Every row of a document is used at its rate.
    rate = fit_rates(members.withColumn("tokens", F.col("tokens") * F.col("rows")), [w / total for w in weights])
    posterior = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*(F.col(f"p{i}") for i in range(len(domains)))))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 11) / float(1 << 53)
    return members.select("doc_id", "text_key", "tokens", posterior.alias("domains"), rate.alias("rate")).withColumn(
        "copies", F.floor(F.col("rate") + draw).cast("int")
    )


def mixed(docs: DataFrame, targets: dict[str, float] | None = None, label: str = "lang") -> DataFrame:
    """The columns of ``docs`` and how often to use each row: ``rate`` and ``copies``, at least one."""
    rates = mixing_rates(docs, targets, label).where("copies > 0").select("doc_id", "text_key", "rate", "copies")
    return join_by_text(docs.drop("rate", "copies"), rates, "inner")
