"""The set-based merge equals a row-at-a-time model of the upsert rules.

The model walks staged rows in load order and applies each rule directly:
students and courses take the last name (and entry year or credits), terms
are inserted once, a fact that exists takes the last measures and keeps its
first grade, a new fact takes a key after every existing one.  Batches are
random, made up for the test, with repeated keys, unknown letters and
retakes.
"""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelake import schemas as S
from gradelake.operators.extract import graded
from gradelake.plans.load import load_staged
from gradelake.session import run_folder
from gradelake.sources.warehouse import Warehouse, grade_scale, with_natural_keys

POINTS = {"A": Decimal("4.00"), "AB": Decimal("3.50"), "B": Decimal("3.00"), "C": Decimal("2.00"), "E": Decimal("0.00")}
LETTERS = ["A", "ab", "B", "C", "E", "T"]
GRADE_KEYS = {"A": 1, "AB": 2, "B": 3, "C": 5, "E": 7}


def _stored(rng):
    students = [(i + 1, f"50262300{i:02d}", f"Stored {i}", 2023, None) for i in range(3)]
    courses = [(i + 1, f"IF10{i:02d}", f"Course {i}", 2 + i, None) for i in range(3)]
    terms = [(1, "Gasal 2023/2024", 2023, "Gasal"), (2, "Genap 2023/2024", 2023, "Genap")]
    facts = []
    pk = 10
    for s in range(1, 4):
        for c in range(1, 4):
            if rng.random() < 0.5:
                pk += rng.randint(1, 3)
                facts.append((pk, s, c, rng.choice([1, 2]), rng.choice([1, 3, 7, None]), 3, 3, Decimal("9.00")))
    return students, courses, terms, facts


def _batch(rng, n):
    rows = []
    for i in range(n):
        s = rng.randint(0, 4)
        c = rng.randint(0, 4)
        year = rng.choice([2023, 2024])
        sem = rng.choice(["Gasal", "Genap"])
        rows.append(
            (
                f"50262300{s:02d}",
                f"Name {s} v{rng.randint(0, 2)}",
                2023,
                f"IF10{c:02d}",
                f"Course {c} v{rng.randint(0, 1)}",
                rng.randint(0, 4),
                rng.choice(LETTERS),
                f"{sem} {year}/{year + 1}",
                (f"doc{rng.randint(0, 3)}.pdf", 0, 0, i),
            )
        )
    return rows


def _model(stored, batch):
    students, courses, terms, facts = stored
    st_ = {r[1]: list(r) for r in students}
    co = {r[1]: list(r) for r in courses}
    te = {r[1]: list(r) for r in terms}
    fa = [list(r) for r in facts]
    for row in sorted(batch, key=lambda r: r[8]):
        sid, name, year, code, cname, credits, letter, term, _ = row
        if sid in st_:
            st_[sid][2], st_[sid][3] = name, year
        else:
            st_[sid] = [max([r[0] for r in st_.values()], default=0) + 1, sid, name, year, None]
        if code in co:
            co[code][2], co[code][3] = cname, credits
        else:
            co[code] = [max([r[0] for r in co.values()], default=0) + 1, code, cname, credits, None]
        if term not in te:
            sem, span = term.split(" ")
            te[term] = [max([r[0] for r in te.values()], default=0) + 1, term, int(span[:4]), sem]
        grade = GRADE_KEYS.get(letter.upper())
        points = POINTS.get(letter.upper(), Decimal("0.00"))
        passed = grade is not None and letter.upper() != "E"
        measures = [credits, credits if passed else 0, points * credits]
        key = (st_[sid][0], co[code][0], te[term][0])
        hits = [f for f in fa if (f[1], f[2], f[3]) == key]
        if hits:
            for f in hits:
                f[5:8] = measures
        else:
            fa.append([max([f[0] for f in fa], default=0) + 1, *key, grade, *measures])
    return st_, co, te, fa


def _spark_rows(wh):
    return sorted(tuple(r) for r in with_natural_keys(wh).collect())


def _model_rows(st_, co, te, fa):
    by_s = {r[0]: r[1] for r in st_.values()}
    by_c = {r[0]: r[1] for r in co.values()}
    by_t = {r[0]: r[1] for r in te.values()}
    letters = {v: k for k, v in GRADE_KEYS.items()}
    return sorted(
        (f[0], by_s.get(f[1]), by_c.get(f[2]), by_t.get(f[3]), letters.get(f[4]), f[5], f[6], Decimal(f[7]).quantize(Decimal("0.01")))
        for f in fa
    )


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), n=st.integers(min_value=1, max_value=40))
def test_set_based_merge_equals_sequential_model(spark, seed, n):
    rng = random.Random(seed)
    stored = _stored(rng)
    batch = _batch(rng, n)
    wh = Warehouse(
        spark.createDataFrame(stored[0], S.STUDENT_DIM),
        spark.createDataFrame(stored[1], S.COURSE_DIM),
        spark.createDataFrame(stored[2], S.TERM_DIM),
        grade_scale(spark),
        spark.createDataFrame(stored[3], S.ENROLLMENT_FACT),
    )
    staged = graded(spark.createDataFrame(batch, S.STAGED), wh.grade_dim)
    loaded = load_staged(wh, staged, run_folder(spark, "model"))
    st_, co, te, fa = _model(stored, batch)
    assert _spark_rows(loaded) == _model_rows(st_, co, te, fa)
    assert sorted(tuple(r) for r in loaded.student_dim.collect()) == sorted(tuple(r) for r in st_.values())
    assert sorted(tuple(r) for r in loaded.course_dim.collect()) == sorted(tuple(r) for r in co.values())
    assert sorted(tuple(r) for r in loaded.term_dim.collect()) == sorted(tuple(r) for r in te.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_grade_model(spark, seed):
    rng = random.Random(seed)
    stored = _stored(rng)
    batch = _batch(rng, 30)
    wh = Warehouse(
        spark.createDataFrame(stored[0], S.STUDENT_DIM),
        spark.createDataFrame(stored[1], S.COURSE_DIM),
        spark.createDataFrame(stored[2], S.TERM_DIM),
        grade_scale(spark),
        spark.createDataFrame(stored[3], S.ENROLLMENT_FACT),
    )
    staged = graded(spark.createDataFrame(batch, S.STAGED), wh.grade_dim)
    loaded = load_staged(wh, staged, run_folder(spark, "model-latest"), latest_grade=True)
    last = {}
    for row in sorted(batch, key=lambda r: r[8]):
        last[(row[0], row[3], row[7])] = GRADE_KEYS.get(row[6].upper())
    letters = {v: k for k, v in GRADE_KEYS.items()}
    for r in with_natural_keys(loaded).collect():
        key = (r.student_id, r.course_code, r.term_label)
        if key in last:
            assert r.letter == letters.get(last[key])
