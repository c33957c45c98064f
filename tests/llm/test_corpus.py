"""Corpus operators against brute-force versions, on small made-up rows that
include nulls, empty and long texts, ties, repeated rows and clashing columns."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from gradelake.llm import decontamination, html_text, language_model, licenses, mixing, ngram_join, quality_rules, secrets, sharding, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash long, kept string, shingle string"


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = []
    for _ in range(12):
        base = made_up(rng, rng.randint(30, 200)).split()
        out.append(" ".join(base))
        for noise in (1, 3, 9):  # near copies, some too far away to link
            copy = list(base)
            for _ in range(noise):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    shared = made_up(rng, 40)
    out += [f"{made_up(rng, 60)} {shared} {made_up(rng, 60)}" for _ in range(10)]
    out += [None, "", " \n\t", "one", "One", "two words", out[0], out[0].upper(), made_up(rng, 9000)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    want = sorted([(i, len(s), find(i)) for i, s in enumerate(sets)] + [(3, len(sets[3]), find(3))])
    assert sorted(tuple(r) for r in ngram_join.ngram_components(documents).collect()) == want
    kept = [r.doc_id for r in ngram_join.first_of_groups(documents).collect()]
    assert sorted(kept) == sorted({find(i) for i in range(len(sets))})


def test_trusted_text_scores_lower_than_noise(spark):
    rng = random.Random(1)
    good = [made_up(rng, 60) for _ in range(80)]
    bad = [re.sub(" ", "## $$", t).upper() for t in good[:20]]
    rows = [(i, t, "en") for i, t in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_model.classify(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert all(found[i].kept for i in [*range(80), 100, 101]) and not any(found[i].kept for i in range(80, 100))
    assert found[100].perplexity is None
    nothing = language_model.accepted(docs, docs.limit(0).select("doc_id"))
    assert nothing.count() == docs.count() and nothing.columns == docs.columns


def test_probabilities_sum_to_one():
    import numpy as np

    counts = np.random.default_rng(0).integers(0, 4, (8, 8)).astype(np.int32)
    lower = np.full(8, 1 / 8, np.float32)
    assert np.allclose(language_model._smoothed(counts, lower).sum(-1), 1, atol=1e-5)


def test_contained_items_match_brute_force(spark, documents, texts):
    long = texts[-1].split()
    items = [(1, " ".join(long[50:90])), (2, " ".join([*long[10:40], *["other"] * 4])), (3, "two words!"), (4, None), (5, ""), (6, " ".join(long[:12]) + " x" * 30)]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, table).collect()}
    last = len(texts) - 1
    assert found == {(last, 1), (last, 2), (texts.index("two words"), 3)}
    left = {r.doc_id for r in decontamination.remove_contaminated(documents, table).collect()}
    assert left == {*range(len(texts))} - {last, texts.index("two words")}
    assert decontamination.contained_items(documents, table.limit(0)).count() == 0


def test_rates_reach_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, 40) + (" scum trash" if i % 4 == 0 else " fine good"), i % 4) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1)], "doc_id long, text string, kind long")
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("kind") == 0, "toxic").otherwise("clean").alias("domain"))
    rated = mixing.mixing_rates(docs, labels, {"clean": 0.9, "toxic": 0.1}).collect()
    total = {d: sum(r.n_tokens * r.rate * r.domains[d] for r in rated) for d in ("clean", "toxic")}
    assert total["clean"] / sum(total.values()) == pytest.approx(0.9, abs=1e-3) and min(r.rate for r in rated) >= 0
    left = {r.doc_id for r in mixing.mixed(docs, labels, {"clean": 1.0}).collect()}
    assert left == {r[0] for r in rows if r[2]} | {900, 901}


def test_license_places(spark):
    rows = [
        (1, "GNU General Public License, and the MIT-License. gnu general public license"), (2, "cc by; Apache  License"), (3, None), (4, ""),
        (5, "gnu general public"), (6, "Permission is hereby granted, free of charge, to any person obtaining a copy"), (2, "cc by; Apache  License"),
    ]
    got = sorted(tuple(r)[:7] for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    two = (2, 4, 2, 0, 2, "apache,cc-by", "apache,cc-by")
    assert got == [
        (1, 12, 3, 0, 8, "gpl,mit", "gpl,mit"), two, two, (3, 0, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""),
        (5, 3, 0, None, None, "", ""), (6, 13, 0, None, None, "", "mit"),
    ]


def test_rule_measures(spark, documents, texts):
    extra = ["a b c d e f g h " * 5, "x | y\nx | y\n\n \nz", "Wörter über alles # $"]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 1000)), "doc_id long, text string"))
    for r in quality_rules.quality_report(docs).collect():
        text = (extra[r.doc_id - 1000] if r.doc_id >= 1000 else texts[r.doc_id]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip()]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(i, i + 8)} if len(runs) < 500 else set()
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert tuple(r)[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed,
        )
        assert not (failed and r.kept)


def test_shards_are_even_and_gapless(documents, texts):
    rows = sharding.shard_report(documents, shards=7).collect()
    sizes = [sum(r.shard == k for r in rows) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1 and len(rows) == len(texts) + 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in enumerate(sizes))
    assert sharding.shard_report(documents.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[((F.col("id") / 8**k).cast("int") % 8).cast("int").alias(c) for k, c in enumerate("abc")])
    path = sorted(cells.select(sharding.hilbert_index([F.col(c) for c in "abc"], 3).alias("h"), "a", "b", "c").collect())
    assert [r.h for r in path] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(path, path[1:]))


def test_main_text(spark):
    menu = "<nav>Home</nav><div class='ad'>Buy</div>"
    host = [(i, f"http://h.example/{i}", f"<div>All of this stands on every page of ours</div><div>only here {i} {'w%d ' % i * 9}</div>") for i in range(3)]
    rows = [
        (10, "u", f"<html>{menu}<article><h1>T &amp; x</h1><p>a\n b<br>c<p>d<script>var t='</p>'</script></article><footer>f</footer>"),
        (11, "u", None), (12, None, ""), (13, "u", "<article><p>cut off &eac"), *host,
    ]
    got = {r.page_id: r.text for r in html_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[10] == "T & x\n\na b c\n\nd" and got[11] == got[12] == "" and got[13].startswith("cut off")
    assert all("every page" not in got[i] and f"w{i} w{i}" in got[i] for i in range(3))


def test_chunked_counts_equal_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter, rng = tokens.TokenCounter(whole), random.Random(3)
    parts = ["word ", "  ", "\n", "é", "日本", "<|endoftext|>", "123", "a" * 90, "'s", " " * 400, "!!"]
    for special in (True, False):
        for _ in range(8):
            text = "".join(rng.choices(parts, weights=[9, 3, 3, 3, 3, special, 3, 1, 3, 0.2, 3], k=2000))
            want = len(whole.encode(text, add_special_tokens=False).ids)
            assert [counter.count(text, 700, 160), counter.count(text, 300, 150), *counter.counts([text])] == [want] * 3


def test_counts_outlast_forgotten_pre_tokens(monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    texts = ["a long text of several words " * 3000, "some short text", "", "another one"]
    want = [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
    assert tokens.TokenCounter(whole).counts(texts) == want


def test_secrets(spark):
    # Made-up credentials.
    key = "9fK2mQ7xLpR4tZ8vW1nBs6"
    rows = [(1, f"é PASSWORD = '{key}' and token: short"), (2, None), (3, ""), (4, f"Authorization {key} deadbeefdeadbeef00"), (5, "AKIA" + "A1" * 8)]
    got = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].spans == f"assign:2:{14 + len(key)}" and (got[1].n_assign, got[4].n_hex, got[5].n_access) == (1, 1, 1)
    assert f"novel:14:{14 + len(key)}" in got[4].spans and got[4].base_sha256 == hashlib.sha256(b"hex:37:55").hexdigest()
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secrets.novelty(key, "") > secrets.NOVELTY > secrets.novelty("configuration_manager_service", "")


def test_values_behind_names_are_secrets(spark):
    # Made-up credentials.
    key, padded = "9fK2mQ7xLpR4tZ8vW1nBs6Yc", "q7Zt2LmX9vKc4RbN8sWd1A=="
    names = ["AWS_SECRET_ACCESS_KEY", "private_key", "pwd"]
    rows = [(i, f"export {name}={value}\n") for i, (name, value) in enumerate((n, v) for n in names for v in (key, padded))]
    for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        start = rows[r.doc_id][1].index("=") + 1
        assert r.spans == f"novel:{start}:{start + 24}"


def test_long_random_strings_are_novel():
    rng = random.Random(4)
    for alphabet in ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
        for n in (16, 64, 200, 1500):
            assert secrets.novelty("".join(rng.choices(alphabet, k=n)), "") >= secrets.NOVELTY


def test_license_with_other_words_around_its_key(spark):
    rows = [
        (1, "Licensed under the Mozilla Public License"), (2, "Mozilla Public License"),
        (3, "Redistribution and use in source, object and binary forms, with or without any modification, are permitted"), (4, "public license of mozilla"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    assert [got[i].labels for i in (1, 2, 3, 4)] == ["mpl", "mpl", "bsd", ""] and 0 < got[2].score < 1
    assert {h.start for r in licenses.scan_licenses(docs.where("doc_id = 2")).collect() for h in r.license_hits} == {-11}


def test_only_real_articles_mark_a_page(spark):
    menu = "<div>All of this stands on every page of ours</div>"
    rows = [
        (0, "http://h.example/0", "<!-- <main> --><div>text in a plain element</div>"),
        (1, "http://h.example/1", "<aside><article>teaser</article></aside><div>text beside a teaser</div>"),
        (2, "http://h.example/2", f"{menu}<article>All of this stands on every page of ours</article>"),
        (3, "http://h.example/3", f"{menu}<main>another text</main>"),
    ]
    got = {r.page_id: r.text for r in html_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "text in a plain element", 1: "text beside a teaser", 2: "All of this stands on every page of ours", 3: "another text"}


def test_rates_are_optimal_where_targets_are_out_of_reach(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = [w for w, often in (("scum", 0.7), ("trash", 0.5), ("junk", 0.4)) if rng.random() < (often if toxic else 0.15)]
        rows.append((i, " ".join([made_up(rng, 30), *words]), "toxic" if toxic else "clean"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated = mixing.mixing_rates(docs, docs.select("doc_id", "domain"), {"clean": 1.0}).collect()
    total = lambda d, rate: sum(r.n_tokens * r.domains[d] * rate(r) for r in rated)
    have = {d: total(d, lambda r: 1) for d in ("clean", "toxic")}
    error = {d: (total(d, lambda r: r.rate) - goal) / have[d] for d, goal in (("clean", have["clean"]), ("toxic", 0))}
    assert error["toxic"] > 0.01
    for r in rated:  # no change of a rate brings the shares nearer to the targets
        slope = sum(r.domains[d] * error[d] for d in error)
        assert slope > -1e-4 and (r.rate == 0 or slope < 1e-4)


def test_words_and_their_order_count_in_any_script(spark):
    # Made-up words; the noise has the same letters or the same words in random order.
    rng = random.Random(8)
    words = ["".join(rng.choices("абвгдежзиклмнопрстуфхцчшыьэюя", k=rng.randint(4, 8))) for _ in range(300)]
    follow = {w: rng.sample(words, 2) for w in words}

    def prose():
        out = [rng.choice(words)]
        while len(out) < 120:
            out.append(rng.choice(follow[out[-1]]))
        return out

    good = [prose() for _ in range(220)]
    letters = [["".join(rng.sample(w, len(w))) for w in t] for t in good[:20]]
    order = [rng.sample(t, len(t)) for t in (prose() for _ in range(20))]
    docs = spark.createDataFrame([(i, " ".join(t), "ru") for i, t in enumerate([*good, *letters, *order])], "doc_id long, text string, lang string")
    found = language_model.classify(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    assert {r.doc_id for r in found if r.kept} == {*range(220)}
