"""Tokenizer alignment, shingle overlap and hard negatives against plain-Python versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangeloom.llm import alignment, negatives, overlap

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))) if found else frozenset()


def smallest_reachable(sets, percent=80):
    """The smallest id that each id reaches, by comparing every pair."""
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[n + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def near_copies(rng, count, changes):
    """Made-up texts: one text of 60 words with some of them replaced."""
    base = [f"w{k}" for k in range(60)]
    texts = []
    for n in range(count):
        words = list(base)
        for k in rng.choice(60, changes[n % len(changes)], replace=False):
            words[k] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words))
    return texts


def test_shingle_overlap_matches_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 7)  # groups of several blocks
    rng = np.random.default_rng(5)
    texts = near_copies(rng, 60, [0, 1, 2, 3]) + [" ".join(rng.choice(list("abcd"), n)) for n in range(1, 40)]
    texts += ["One Two", "one\ttwo\n", "one two three four five", "", None, " \n", "é À é", "É À é", "long " * 30_000]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("grams", F.lit(0))
    got = {r.doc_id: r for r in overlap.similar_documents(docs).collect()}
    sets = {i: shingle_set(t) for i, t in rows}
    expected = smallest_reachable(sets)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_shingle_overlap_of_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, None), (None, "")], "doc_id long, text string")
    got = sorted((tuple(r) for r in overlap.similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 3, 7), (7, 3, 7), (7, 3, 7), (3, 0, 3), (None, 0, None)], key=str)
    assert overlap.similar_documents(docs.limit(0)).count() == 0


def test_shingle_overlap_does_not_shuffle_texts(spark, monkeypatch, capsys):
    plans, stored = {}, overlap.stored

    def recorded(df, purpose):
        capsys.readouterr()
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return stored(df, purpose)

    monkeypatch.setattr(overlap, "stored", recorded)
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g")], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many documents
    try:
        assert [r.component_id for r in overlap.similar_documents(docs).collect()] == [1, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    before_hashing = plans["whole-sets"].split("MapInArrow")[1]
    assert "BroadcastHashJoin" in before_hashing and "SortMergeJoin" not in before_hashing.split("BroadcastExchange")[0]


@pytest.mark.parametrize("bits", [1 << 15, 1 << 26])
def test_rows_with_keys_are_all_found(spark, monkeypatch, bits):
    monkeypatch.setattr(overlap, "KEY_BITS", bits)
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("wide"))
    keys = rows.where("k IS NULL OR k % 40 = 0").select(F.col("k").alias("wanted"))
    found = [r.k for r in overlap.rows_with_keys(rows, "k", keys.union(keys)).collect()]
    assert len(found) == len(set(found)) and {None, *range(40, 20_000, 40)} <= set(found)
    assert len(found) < 1_000
    assert not overlap.rows_with_keys(rows, "k", keys.limit(0)).count()


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def pieces(pair, text):
    """The ids of both sides between common token ends, found one token at a time."""
    a, _, b, _ = pair.encode([text or ""])
    found, left, right, end_a, end_b = [], [], [], 0, 0
    a, b = list(a), list(b)
    while a or b:
        if end_a <= end_b:
            left.append(a.pop(0))
            end_a += len(pair.first_bytes[left[-1]])
        else:
            right.append(b.pop(0))
            end_b += len(pair.second_bytes[right[-1]])
        if end_a == end_b:
            found.append((left, right))
            left, right = [], []
    return found


@pytest.mark.parametrize("common", [2, 200_000])
def test_alignment_matches_a_walk_over_the_tokens(spark, tokenizer_files, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "ENCODED_CHARS", 300)
    texts = [
        "The quick brown fox, unbelievably, jumped.",
        "Größenwahnsinnige Straßenbahnfahrer überqueren die Brücke",
        "数据 😀 unaffordable <|endoftext|> <s> tail",
        "aaaa" * 50,
        "the the  the\n\tthe",
        " leading and trailing ",
        "▁ is not a space",
        "",
        None,
        "The quick brown fox",
    ] * 2
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "the fox")], "doc_id long, text string")
    docs = docs.withColumn("row", F.lit("clash"))
    pair = alignment.TokenizerPair(*tokenizer_files)
    links, digests = {}, {}
    for r in docs.collect():
        found = pieces(pair, r.text)
        links[r.doc_id] = (found, [(a, b) for left, right in found for a in left for b in right])
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        digests[r.doc_id] = hashlib.sha256(written.encode()).hexdigest() if found else ""
    held = Counter(link for _, all_links in links.values() for link in set(all_links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    got = {r.doc_id: r for r in alignment.align(docs, *tokenizer_files).collect()}
    assert len(got) == len(texts) + 1 and any(not found for found, _ in links.values())
    for doc_id, (found, all_links) in links.items():
        expected = (
            sum(len(left) for left, _ in found),
            sum(len(right) for _, right in found),
            len(found),
            len(all_links),
            sum(held[x] == best[x[0]] for x in all_links),
            sum(held[x] for x in all_links),
            digests[doc_id],
        )
        assert tuple(got[doc_id])[1:] == expected, texts[doc_id or 0]


def test_first_tokenizer_gives_the_ids_of_its_own_library(tokenizer_files):
    import tokenizers

    own = tokenizers.Tokenizer.from_str(tokenizer_files[0])
    own.encode_special_tokens = True
    pair = alignment.TokenizerPair(*tokenizer_files)
    rng = np.random.default_rng(1)
    letters = list("aabcdeETIOn  \n\t\r\x0b\u00a0\u2003's'll12³½é\u0301ßß数据😀\u200d<|>.,-_\x00\x1c")
    texts = ["".join(rng.choice(letters, n)) for n in range(1, 400)] + ["<|endoftext|>", "a" * 100_000, " " * 5000, "a@" + "b." * 20_000]
    for text in texts:
        assert pair.first.encode_ordinary(" " + text) == own.encode(" " + text, add_special_tokens=False).ids


def test_alignment_of_an_empty_table(spark, tokenizer_files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, *tokenizer_files).count() == 0


def all_negatives(rows, step):
    """Every hard negative, by scoring all pairs."""
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    found = set()
    for a in (i for i in rows if i % step == 0):
        order = sorted(rows, key=lambda i: (-score(a, i), i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
            top = score(a, p)
            hard = [i for i in order if rows[i][0] != rows[a][0] and 80 * top <= 100 * score(a, i) <= 100 * top]
            found |= {(a, p, k + 1, i, top, score(a, i)) for k, i in enumerate(hard[:5])}
    return found


@pytest.mark.parametrize("scale", [1.0, 2.0**20])
def test_hard_negatives_match_scoring_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 9)
    monkeypatch.setattr(negatives, "TILE", (4, 50))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 21))
    rows = [(i, int(rng.integers(3)), (scale * (centres[i % 4] + 0.3 * rng.normal(size=21))).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, (scale * centres[0]).tolist()) for i in range(60)]  # ties
    rows += [(400, 1, (scale * centres[1][:9]).tolist()), (401, 1, [])]
    odd = [(500, None, rows[0][2]), (501, 1, None), (502, 1, [float("nan")] * 21), (503, 1, [None] * 21), (None, 1, rows[0][2])]
    odd += [(504, 1, [float("inf")] * 21), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("clash"))
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == all_negatives(rows, 10)


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
