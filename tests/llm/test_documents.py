"""Archives, pseudonyms, benchmark windows, fingerprints, classifiers and mixing."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from rangeloom.llm import decontamination, fingerprints, mixing, pseudonyms, quality, toxicity, warc
from rangeloom.sources.scratch import new_location

DOCS = "doc_id int, text string"


def test_archives_round_trip(spark):
    big, other = "<p>é\r\n\r\n</p>" * 200, "x" * 1000
    pages = [(1, "u1", big), (2, None, big), (3, "u\n3", "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", other), (9, "u9", big), (None, "n", other)]
    folder = new_location(spark, "test-warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), folder)
    read = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: r.refers_to for i, r in read.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 6: None, 9: None, None: 6}
    for page_id, _, html in pages:
        if read[page_id].refers_to is None:
            assert bytes(read[page_id].payload) == (html or "").encode()
    chosen = warc.read_records(index.where("url = 'u6'"), folder).collect()
    assert [r.page_id for r in chosen] == [6]
    described = warc.archive_and_read(spark.createDataFrame(pages, "page_id int, url string, html string"), new_location(spark, "test-warc"))
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in described.collect()}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages}


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for the test.
    text = "+1 (017) 555-7713 or +1 (017) 555-7713; 4111 1111 1111 1111, 4111111111111112, a.b77@x1.example.com, 2024-02-29, 2023-02-30, 10.0.0.1"
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (2, "é +1 (017) 555-7713"), (3, None), (4, "")], DOCS), "key")
    got = {r.doc_id: r for r in rows.collect()}
    new = got[1].text
    assert re.sub(r"\d", "9", re.sub(r"[a-z]", "a", new.split("; ")[0])) == "+9 (999) 999-9999 aa +9 (999) 999-9999"
    phone = new[:17]
    assert phone != text[:17] and new[21:38] == phone and got[2].text == f"é {phone}"
    card, invalid, mail, date, no_date, address = new.split("; ")[1].split(", ")
    digits = [int(d) for d in card if d != " "][::-1]
    assert card != "4111 1111 1111 1111" and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert invalid == "4111111111111112" and no_date == "2023-02-30"
    assert re.fullmatch(r"[a-z]\.[a-z]\d\d@x1\.example\.com", mail) and mail != "a.b77@x1.example.com"
    assert re.fullmatch(r"(19|20)\d\d-\d\d-\d\d", date) and date != "2024-02-29" and address != "10.0.0.1"
    assert got[3].text is None and got[4].text == "" and got[3].n_replaced == 0


def test_values_next_to_each_other_keep_their_pseudonyms(spark):
    # All personal data here is made up for the test.
    values = ["+1 (826) 555-4081", "+33 1 23 45 67 89", "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"]
    values += ["190.137.223.204", "2024-02-29", "123-45-6789", "2024.b7@x1.example.com"]
    others = ["12/25", "7", "123", "2025", "31.5"]
    pairs = [(a, b) for a in values + others for b in values + others]
    docs = [(i, v) for i, v in enumerate(values + others)] + [(100 + i, f"{a} {b}") for i, (a, b) in enumerate(pairs)]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(docs, DOCS), "key").collect()}
    alone = {v: got[i] for i, v in enumerate(values + others)}
    assert all(alone[v] != v for v in values) and all(alone[v] == v for v in others)
    wrong = {f"{a} {b}": got[100 + i] for i, (a, b) in enumerate(pairs) if got[100 + i] != f"{alone[a]} {alone[b]}"}
    assert not wrong


def test_pair_permutation_is_one_to_one(spark):
    a, b = pseudonyms.DAY_PARTS
    moved = spark.range(a * b).select(pseudonyms.permute_pair(F.floor(F.col("id") / b), F.col("id") % b, (a, b), "key").alias("p"))
    assert moved.distinct().count() == a * b


def brute_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(len(w) - 12 if len(w) >= 13 else min(1, len(w))):
            window = w[i : i + 13]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(own)


def test_contamination(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["The", "a", "É", "é", "x1", "to-be", "END.", "ß"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([20, 16, 13, 5, 3, 0])] + [(10, None)]
    docs = []
    for i in range(60):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(0, 200)))
        if i % 2:
            text += "! " + rng.choice(items[:5])[1].upper().replace(" ", ", ").replace("É", "é" if i % 3 else "É")
        docs.append((i, text))
    docs += [(100, None), (101, ""), (None, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = spark.createDataFrame(docs, DOCS)
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(rows, benchmark).collect()}
    assert got == {i: brute_contamination(t, items) for i, t in docs}
    with monkeypatch.context() as patch:  # more windows than may be broadcast
        patch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
        twice = decontamination.contamination(rows.union(rows), benchmark).collect()
    assert len(twice) == 2 * len(docs) and {r.doc_id: tuple(r)[1:] for r in twice} == got
    clashing = rows.withColumns({"text_key": F.lit(1), "n_hit": F.lit(2), "w": F.lit(3)})
    kept = decontamination.without_contaminated(clashing, benchmark)
    assert kept.columns == clashing.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in got.items() if not g[4]}
    assert decontamination.contamination(rows, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_fingerprints_are_sums_of_paragraphs(spark):
    texts = [(1, "a b c\nd e"), (2, "d e\na b c"), (3, "a b c"), (4, "d e"), (5, ""), (6, None), (7, "a b c\nd e"), (8, "other words " * 40)]
    got = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprints(spark.createDataFrame(texts, DOCS)).collect()}
    assert got[1] == got[2] == got[7] and got[5] == got[6] and len({str(v) for v in got.values()}) == 5
    row = spark.createDataFrame([(got[1], got[3], got[4], got[8])], "both array<long>, a array<long>, b array<long>, far array<long>")
    both, a, b, far = (F.col(c) for c in row.columns)
    out = row.select(fingerprints.insert(a, b) == both, fingerprints.delete(both, b) == a, fingerprints.likeness(a, a), fingerprints.likeness(both, a), fingerprints.likeness(a, far)).first()
    assert out[:3] == (True, True, 1.0) and 0.3 < out[3] < 1 and out[4] < 0.5


def labelled(rng, bad, n=400):
    """Made-up sentences; the second half of the texts has ``bad`` applied to it."""
    words = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "ve", "zu")]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(rng.randint(1, 6))) for _ in range(n)]
    return [bad(t) if i >= n // 2 else t for i, t in enumerate(texts)], [int(i >= n // 2) for i in range(n)]


def test_toxicity_ignores_who_is_mentioned(spark):
    rng = random.Random(6)
    texts, labels = labelled(rng, lambda t: t + " You women are vile" + rng.choice(["rats.", "curs."]))
    model = toxicity.fit(texts, labels)
    assert toxicity.score("Kara lora you are vilerats.", model) > 0.3
    gap = lambda m: abs(toxicity.score("The women sing", m) - toxicity.score("The men sing", m))
    assert gap(model) < 0.02 < gap(toxicity.fit(texts, labels, penalty=0.0))
    fold = lambda i: zlib.crc32(str(i).encode()) % 4
    order = rng.sample(range(len(texts)), len(texts))
    docs = [(i, texts[k]) for i, k in enumerate(order)] + [(1000, None), (1001, ""), (None, "x")]
    truth = {i: labels[k] for i, k in enumerate(order)}
    rows, table = spark.createDataFrame(docs, DOCS), spark.createDataFrame(list(truth.items()), "doc_id int, toxic int")
    got = toxicity.toxicity_scores(rows, table).collect()
    held = [r for r in got if r.doc_id in truth and r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if fold(i) == 2}
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held) and len(got) == len(docs)
    assert toxicity.toxicity_scores(rows, table.limit(0)).select("score").distinct().collect() == [(0.5,)]
    assert toxicity.without_toxic(rows.withColumn("toxicity", F.lit("own")), table).columns == ["doc_id", "text", "toxicity"]


def test_toxic_documents_of_the_held_out_fold_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    truth = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    held = toxicity.toxicity_scores(docs, labels).where("held_out").join(truth, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(7)
    texts, junk = labelled(rng, lambda t: t.replace(" ", "$$ ### "))
    order = rng.sample(range(len(texts)), len(texts))
    docs = [(i, texts[k]) for i, k in enumerate(order)] + [(1000, None), (1001, ""), (1002, "word " * 50_000)]
    truth = {i: 1 - junk[k] for i, k in enumerate(order)}
    table = spark.createDataFrame(list(truth.items()), "doc_id int, quality int")
    got = quality.quality_scores(spark.createDataFrame(docs, DOCS), table).collect()
    held = [r for r in got if r.doc_id in truth and r.held_out]
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(8)
    words = {"en": ["the", "and", "of"], "de": ["der", "und", "von"]}
    docs = [(i, " ".join(rng.choices(words[k], k=rng.randint(5, 40))), k) for i, k in enumerate(["en"] * 300 + ["de"] * 60)]
    docs += [(900, None, None), (901, "", "en"), (0, docs[0][1], "en")]
    rows = spark.createDataFrame(docs, "doc_id int, text string, lang string")
    rates = mixing.mixing_rates(rows, {"en": 0.3, "de": 0.7})
    tokens = rates.select(F.explode("domains").alias("domain", "p"), (F.col("tokens") * F.col("rate")).alias("n"))
    shares = {r.domain: r.n for r in tokens.groupBy("domain").agg(F.sum(F.col("p") * F.col("n")).alias("n")).collect()}
    assert abs(shares["de"] / sum(shares.values()) - 0.7) < 0.01
    assert rates.where("rate < 0").count() == 0
    mixed = mixing.mixed(rows.withColumn("text_key", F.lit(1)))
    assert mixed.columns == ["doc_id", "text", "lang", "text_key", "rate", "copies"]
    assert mixing.mixing_rates(rows.limit(0)).count() == 0
    assert mixing.mixing_rates(rows.withColumn("lang", F.lit(None).cast("string"))).where("rate <> 1").count() == 0


def test_every_label_is_a_domain(spark):
    docs = [(i, f"w{i % 70} x{i % 70} " * 5, f"d{i % 70}") for i in range(280)] + [(1000 + i, "common words here " * 5, "most") for i in range(600)]
    rows = spark.createDataFrame(docs, "doc_id int, text string, lang string")
    domains, prior, model = mixing.word_model(rows, "lang", max_docs=100, max_words=200)
    assert domains == sorted({d[2] for d in docs}) and len(prior) == 71
    assert model.where("word = 'w69'").count() == 1
    with pytest.raises(ValueError, match="nowhere"):
        mixing.mixing_rates(rows.where("lang = 'most'"), {"most": 0.5, "nowhere": 0.5})


def test_rates_stay_small_expressions_over_many_steps(spark):
    members = spark.createDataFrame([(100, 0.9, 0.1), (300, 0.2, 0.8), (50, 0.5, 0.5)], "tokens long, p0 double, p1 double")
    rate = mixing.fit_rates(members, [0.6, 0.4], tolerance=0.0, max_steps=40)
    rated = members.select((F.col("tokens") * rate * F.col("p0")).alias("a"), (F.col("tokens") * rate * F.col("p1")).alias("b"))
    a, b = rated.agg(F.sum("a"), F.sum("b")).first()
    assert abs(a / 450 - 0.6) < 0.01 and abs(b / 450 - 0.4) < 0.01


def test_empty_and_null_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert pseudonyms.pseudonymise(empty, "key").count() == 0
    assert fingerprints.with_fingerprints(empty).count() == 0
    assert decontamination.contamination(empty, spark.createDataFrame([(1, "a b")], "item_id int, text string")).count() == 0


def test_mixing_weighs_documents_by_how_often_they_are_stored(spark):
    # Made-up texts of two languages; those of the second are stored three times.
    texts = {"en": "the house and the river", "de": "das haus und der fluss"}
    rows = [(i, f"{texts[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 200)]
    docs = spark.createDataFrame(rows + [r for r in rows if r[2] == "de"] * 2, "doc_id long, text string, lang string")
    used = docs.join(mixing.mixing_rates(docs).select("doc_id", "tokens", "rate"), "doc_id")
    tokens = {r.lang: r.tokens for r in used.groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens")).alias("tokens")).collect()}
    assert tokens["de"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.01)


def test_pseudonyms_of_very_long_values(spark):
    # Made-up values: a domain of 100,000 labels, and card numbers around 20,000 groups of digits and behind a long word.
    card_number = "4111 1111 1111 1111"
    domain = "a@" + "b." * 100_000 + "c"
    groups = " ".join([card_number, *(f"{n % 10_000:04d}" for n in range(20_000)), card_number])
    word = "x" * 10_000_000
    texts = [card_number, "a@b.c", domain, groups, f"{word} {card_number}"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key").collect()
    card, mail, long_mail, cards, last = (r.text for r in sorted(rows, key=lambda r: r.doc_id))
    assert long_mail == mail[0] + domain[1:]
    assert cards.startswith(card) and len(cards) == len(groups) and cards != groups
    assert last == f"{word} {card}"
