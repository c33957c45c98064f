"""Shards, mixes, licences and kept rows where names clash, values start alike,
rows repeat or tables are empty; all rows are made up for the test."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradelake.llm import language_model, licenses, mixing, sharding


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_sources_that_begin_alike_stay_together(spark):
    rows = [(i, f"text {i}", f"common_crawl_{2013 + i % 10}") for i in range(3000)]
    placed = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10, ["source"])
    held = placed.groupBy("shard").agg(F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("n")).collect()
    assert {(r.sources, r.n) for r in held} == {(1, 300)}


def test_string_bounds_match_sorted_rows(spark, scratch):
    rng = random.Random(4)
    values = ["same"] * 700 + [f"http://a.example/{rng.randrange(500)}" for _ in range(1300)] + [""] * 3 + ["é", "中"]
    found = sharding._string_bounds(spark.createDataFrame([(v,) for v in values], "value string"), sharding.Stage(spark, "bounds"))
    order, cells = sorted(values, key=str.encode), 1 << sharding.CELL_BITS
    # The value at which each part of the sorted rows is full.
    full = {order[-(-i * len(order) // cells) - 1] for i in range(1, cells + 1)}
    assert found == sorted(full, key=str.encode)


def test_copies_lie_together_and_all_columns_stay(spark):
    # A third of all rows share one text; several columns have names that sharding uses.
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}", None if i % 5 == 0 else f"s{i % 7}", -i, i, "g", "c", "r", 7) for i in range(900)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, n long, part long, `group` string, curve string, row string, slot int")
    got = sharding.shard_rows(docs, 8, ["source", "n"]).collect()
    assert sorted(str(tuple(r)[:8]) for r in got) == sorted(str(r[:8]) for r in [*rows, rows[0]])
    sizes = defaultdict(list)
    for r in got:
        sizes[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values()) and {len(s) for s in sizes.values()} <= {112, 113}
    at = sorted(sum(len(sizes[k]) for k in range(r.shard)) + r.slot for r in got if r.text == "copy")
    assert at == list(range(at[0], at[0] + 301))


def test_fractions_of_rates_become_copies(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, 20) + (" scum trash" if i % 2 else " fine good"), "toxic" if i % 2 else "clean", 1.0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, domain string, rate double")
    weights = {"clean": 0.7, "toxic": 0.3}  # toxic text needs a rate of 3/7
    left = mixing.mixed(docs, docs.select("doc_id", "domain"), weights)
    n = {r.domain: r["count"] for r in left.groupBy("domain").count().collect()}
    assert n["toxic"] / sum(n.values()) == pytest.approx(0.3, abs=0.02) and n["clean"] == pytest.approx(1500, abs=30)
    assert left.columns == docs.columns and sorted(left.collect()) == sorted(mixing.mixed(docs, docs.select("doc_id", "domain"), weights).collect())
    whole = mixing.mixed(docs, docs.select("doc_id", "domain"), weights, whole=True)
    assert {r.domain: r["count"] for r in whole.groupBy("domain").count().collect()} == {"clean": 1500}


def test_mixes_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert sorted((r.doc_id, r.rate, r.domains) for r in mixing.mixing_rates(docs, none, {"clean": 1.0}).collect()) == [(1, 1.0, {}), (2, 1.0, {})]
    assert mixing.mixed(docs, none, {"clean": 1.0}).count() == 2
    labels = spark.createDataFrame([(1, "clean")], "doc_id long, domain string")
    assert mixing.mixed(docs.limit(0), labels, {"clean": 1.0}).count() == 0


def test_perplexity_does_not_depend_on_what_tasks_hold(spark, monkeypatch):
    rng = random.Random(6)
    texts = [made_up(rng, 50) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, *texts[:9], "", None])], "doc_id long, text string, lang string")
    score = lambda: {r.doc_id: r.perplexity for r in language_model.classify(docs, docs.where("doc_id < 80").select("doc_id")).collect() if r.perplexity}
    want = score()
    monkeypatch.setattr(language_model, "COMMON_GRAMS", 3)  # nearly all words and pairs are looked up
    monkeypatch.setattr(language_model, "SHARD_GRAMS", 300)
    got = score()
    assert got == pytest.approx(want, rel=1e-5) and got[0] == pytest.approx(got[120])


def test_a_request_gets_one_answer_however_many_texts_it_has():
    import numpy as np

    grams, gains, n = np.array([5, 9], np.uint64), np.array([1.5, 2.0], np.float32), 1000
    texts = np.arange(n, dtype=np.int32)
    asked = [grams, np.full(2, n // 2, np.int32), np.concatenate([texts[::2], texts[1::2]]), np.ones(n, np.int32)]
    rows = [(0, False, grams.tobytes(), gains.tobytes(), b"", b"", None, b""), (0, True, *[a.tobytes() for a in asked], 7, np.arange(n).tobytes())]
    answers = list(language_model._look_up(iter([language_model._packed(rows)])))
    assert sum(a.num_rows for a in answers) == 1
    assert language_model._added(language_model.pa.Table.from_batches(answers))["gain"].to_pylist() == [1.5, 2.0] * (n // 2)


def test_accepted_rows_keep_columns_of_any_name(spark):
    rng = random.Random(9)
    rows = [(i, made_up(rng, 30), "en", "l", "k", 1.5) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[0], (99, None, None, None, None, None)], "doc_id long, text string, lang string, language string, kept string, _nats double")
    got = language_model.accepted(docs, docs.where("doc_id < 50").select("doc_id"))
    assert got.columns == docs.columns and sorted(got.collect(), key=str) == sorted(docs.collect(), key=str)


def test_license_hits_match_brute_force(spark):
    rng = random.Random(8)
    templates = [*licenses.PHRASES, *licenses.NOTICES]
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    texts = [None, "", " ", "the gnu", "GNU gnu general public license license", made_up(rng, 20000) + " mit license"]
    for _ in range(150):
        parts = [rng.choice(templates).words if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 25))]
        texts.append(rng.choice(["", "(c) "]) + "".join(p.upper() + rng.choice([" ", ", ", "\n* "]) for p in parts))
    rows = [(i, t, "x") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    for r in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())
        expected = set()
        for t in templates:
            key, all_words = t.key.split(), t.words.split()
            at = next(i for i in range(len(all_words)) if all_words[i : i + len(key)] == key)
            expected |= {(t.label, i - at, t.words) for i in range(len(words)) if words[i : i + len(key)] == key}
        assert r.license_words == len(words) and r.places == "x"
        assert len(r.license_hits) == len(expected) and {(h.label, h.start, h.template) for h in r.license_hits} == expected
    assert licenses.license_report(docs.limit(0)).count() == 0
