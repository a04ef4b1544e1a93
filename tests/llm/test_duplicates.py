"""Near-duplicate documents, repeated lines and repeated passages against brute force."""

import hashlib
import random
import string

import numpy as np
import xxhash

from rangeloom.llm import lines, passages, simhash

DOCS = "doc_id int, text string"


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """The smallest index linked to each value, by repeated merging."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_near_duplicates(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeÉXy", k=rng.randint(1, 7))) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    for text in texts[:25]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append("\t ".join(words))
    texts += [None, "", " \n", texts[3], "One  two", "one two", "x" * 50_000, "w " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, components(prints, 4)))}
    kept = simhash.without_near_duplicates(rows.union(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(prints, 4)))


def test_bit_sliced_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    values = []
    for centre in rng.integers(0, 2**63, 12, dtype=np.uint64):
        for _ in range(25):
            value = int(centre)
            for bit in rng.integers(0, 64, rng.integers(0, 5)):
                value ^= 1 << int(bit)
            values.append(value)
    fps = np.unique(np.array(values, np.uint64))
    for radius in (1, 3, 4):
        a, b = simhash.link_members(np.zeros(len(fps), int), fps, radius, chunk=300)
        at = {int(f): i for i, f in enumerate(fps)}
        group = list(range(len(fps)))
        for x, y in zip(a, b):
            low, high = sorted((group[at[int(x)]], group[at[int(y)]]))
            group = [low if g == high else g for g in group]
        assert group == components([int(f) for f in fps], radius)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def one_word(a, b):
    v, w = sorted((a.split(" "), b.split(" ")), key=len)
    small = lambda words, i: 4 * len(words[i]) <= len(" ".join(words))
    if len(v) == len(w):
        return any(v[:i] + v[i + 1 :] == w[:i] + w[i + 1 :] and small(v, i) and small(w, i) for i in range(len(v)) if len(v) > 1)
    return len(w) == len(v) + 1 and any(w[:i] + w[i + 1 :] == v and small(w, i) for i in range(len(w)))


def test_lines_with_another_word_are_repeats(spark):
    rng = random.Random(9)
    words = ["a", "of", "été", "seven", "longer", "", "considerable"]
    texts = ["the committee met on Monday to vote", "the committee met on Thursday to vote", "the committee met to vote on Monday"]
    for _ in range(150):
        line = rng.choices(words, k=rng.randint(1, 7))
        texts.append(" ".join(line))
        at = rng.randrange(len(line))
        texts.append(" ".join(line[:at] + rng.choices(words, k=rng.randint(0, 2)) + line[at + 1 :]))
    expected = [i for i, t in enumerate(texts) if t.strip() and (t in texts[:i] or len(t) >= 8 and any(len(s) >= 8 and s.strip() and (one_edit(t, s) or one_word(t, s)) for s in texts[:i]))]
    got = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS), min_near_chars=8).collect()
    assert 1 in expected and 2 not in expected and sorted(r.doc_id for r in got) == expected


def test_repeated_lines(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choices("abé ", k=rng.randint(5, 9))) for _ in range(25)]
    docs = []
    for i in range(100):
        own = []
        for line in rng.choices(pool, k=rng.randint(0, 5)):
            at = rng.randrange(len(line))
            own.append(line[:at] + rng.choice(["", "x", "zq", line[at] * 2]) + line[at + rng.randint(0, 1) :] if rng.random() < 0.5 else line)
        docs.append((i, "\n".join(own)))
    docs += [(500, None), (501, ""), (None, pool[0]), (None, "only here")]
    seen, expected = [], []
    for i, text in docs:
        left = []
        for line in (text or "").split("\n"):
            near = len(line) >= 5 and any(len(s) >= 5 and (one_edit(line, s) or one_word(line, s)) for s in seen)
            if not line.strip(" ") or not (line in seen or near):
                left.append(line)
            if line.strip(" "):
                seen.append(line)
        expected.append((i, None if text is None else "\n".join(left)))
    got = lines.without_repeated_lines(spark.createDataFrame(docs, DOCS), min_near_chars=5)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def brute_passages(docs, width):
    order = lambda d: 1 << 63 if d is None else d
    first = {}
    for d, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            first[data[i : i + width]] = min(order(d), first.get(data[i : i + width], 1 << 64))
    for d, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < order(d):
                gone[i : i + width] = b"\1" * width
        left = bytes(b for b, g in zip(data, gone) if not g)
        yield d, len(data), sum(gone), sum(1 for s in bytes(gone).split(b"\0") if s), hashlib.sha256(left).hexdigest(), left


def test_repeated_passages(spark):
    rng = random.Random(1)
    pool = ["".join(rng.choices("abcdé \n", k=rng.randint(20, 300))) for _ in range(12)] + ["a" * 200, "ab" * 90]
    cut = lambda text: text[rng.randint(0, 9) : rng.randint(30, 300)] + rng.choice(["", "x", "yz"])
    docs = [(i, "".join(map(cut, rng.choices(pool, k=rng.randint(0, 5))))) for i in range(120)]
    docs += [(None, docs[5][1]), (7, docs[7][1]), (8, docs[30][1]), (900, None), (901, "é" * 60), (902, "é" * 60)]
    rng.shuffle(docs)
    got = passages.repeated_passages(spark.createDataFrame(docs, DOCS).repartition(4), with_kept=True)
    text = lambda rows: sorted(str((*r[:5], bytes(r[5]))) for r in rows)
    assert text(map(tuple, got.collect())) == text(brute_passages(docs, 50))


def test_copies_are_found_without_shuffling_their_text(spark):
    text = "".join(random.Random(4).choices(string.ascii_letters + string.digits, k=400_000))
    docs = spark.createDataFrame([(i, text) for i in range(8)], DOCS).repartitionByRange(8, "doc_id")
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def sizes():
        files = blocks.getAllFiles()
        return {f.getPath(): f.length() for f in map(files.apply, range(files.size()))}

    before = sizes()
    removed = {r.doc_id: r.n_removed for r in passages.repeated_passages(docs).collect()}
    assert removed == {i: 400_000 if i else 0 for i in range(8)}
    shuffled = sum(size for path, size in sizes().items() if path not in before)
    assert 0 < shuffled < 2.5 * 8 * len(text), shuffled


def test_arrays_are_matched_by_binary_search():
    rng = random.Random(2)
    pool = ["".join(rng.choices("abc", k=40)) for _ in range(8)]
    runs = [(rng.choice(pool)[rng.randint(0, 3) :] + rng.choice(["", "a", "bb"])).encode() for _ in range(60)]
    docs = np.array([rng.randint(0, 20) for _ in runs])
    first = {}
    for run, doc in zip(runs, docs):
        for i in range(len(run) - 11):
            first[run[i : i + 12]] = min(doc, first.get(run[i : i + 12], 99))
    expected = [[bool(d > first[r[i : i + 12]]) for i in range(len(r) - 11)] for r, d in zip(runs, docs)]
    for size in (200, 1 << 20):
        assert [f.tolist() for f in passages.repeated_starts(runs, docs, 12, size)] == expected


def test_anchors_keep_to_their_own_arrays(monkeypatch):
    rng = random.Random(3)
    anchors = np.sort(rng.choices(range(9), [40, 9, 1, 1, 1, 1, 1, 1, 1], k=80))
    runs = [f"{a}{rng.choice('xy') * 3}{a}{'z' * rng.randint(7, 11)}".encode() for a in anchors]
    docs = np.array([rng.randint(0, 20) for _ in runs])
    together = [f.tolist() for f in passages.repeated_starts(runs, docs, 12)]
    monkeypatch.setattr(passages, "PACK_BYTES", 50)
    for size in (60, 200, 1 << 20):
        # Strings that begin behind the leading digit still hold the second one, so anchors share none.
        assert [f.tolist() for f in passages.repeated_starts(runs, docs, 12, size, anchors)] == together


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(empty).count() == 0
    assert lines.without_repeated_lines(empty).count() == 0
    assert passages.repeated_passages(empty).count() == 0
