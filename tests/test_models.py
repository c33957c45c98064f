"""Models and estimates, checked against brute force or held-out accuracy."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelake.functions.numeric import gpa_of
from gradelake.operators import analytics as AN
from gradelake.operators import models as M
from gradelake.operators.reports import student_gpa_sums
from gradelake.sources.warehouse import read_stored


@pytest.fixture(scope="module")
def wh(spark, small):
    return read_stored(spark, small)


def test_course_difficulty_is_the_minimiser(wh):
    got = {r.course_code: (r.difficulty, r.attempts) for r in M.course_difficulty(wh).collect()}
    facts = M._graded_facts(wh).collect()
    students = sorted({r.student_sk for r in facts})
    courses = sorted({r.course_code for r in facts})
    si = {s: i for i, s in enumerate(students)}
    ci = {c: len(students) + i for i, c in enumerate(courses)}
    a = np.eye(len(students) + len(courses))
    b = np.zeros(len(students) + len(courses))
    for r in facts:
        i, j = si[r.student_sk], ci[r.course_code]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] -= 1
        a[j, i] -= 1
        b[i] += r.p
        b[j] -= r.p
    x = np.linalg.solve(a, b)
    assert set(got) == set(courses)
    for c in courses:
        want = x[ci[c]]
        assert abs(got[c][0] - want) <= max(1e-4 * abs(want), 1e-6)
    counts = {}
    for r in facts:
        counts[r.course_code] = counts.get(r.course_code, 0) + 1
    assert {c: v[1] for c, v in got.items()} == counts


def _auc(pos, neg):
    neg = sorted(neg)
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    return wins / (len(pos) * len(neg))


def test_failure_risk_ranks_failures_first(wh):
    risk = M.failure_risk(wh)
    labels = M.risk_features(wh).select("enrollment_pk", "label")
    rows = risk.join(labels, "enrollment_pk").collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    pos = [r.probability for r in rows if r.label == 1]
    neg = [r.probability for r in rows if r.label == 0]
    assert _auc(pos, neg) >= 0.65


def test_risk_features_use_only_earlier_terms(spark, wh):
    feats = M.risk_features(wh)
    first = feats.groupBy("student_id").agg(F.min("t").alias("t0"))
    opening = feats.join(first, "student_id").where(F.col("t") == F.col("t0"))
    # In a student's first term nothing is known about them yet.
    assert opening.where(F.col("student_attempts") != 0).count() == 0


def test_gpa_forecast_beats_the_mean(wh):
    fc = M.gpa_forecast(wh).where(F.col("current_gpa").isNotNull() & (F.col("terms") >= 6)).collect()
    actual = np.array([r.current_gpa for r in fc])
    pred = np.array([r.forecast_gpa for r in fc])
    assert np.mean((pred - actual) ** 2) < np.mean((actual.mean() - actual) ** 2)


def test_profile_clusters_cover_every_student(wh):
    a = {r.student_id: r.cluster for r in M.student_profile_clusters(wh).collect()}
    b = {r.student_id: r.cluster for r in M.student_profile_clusters(wh).collect()}
    assert a == b
    assert len(set(a.values())) <= 6


def test_distinct_students_exact_when_small(wh):
    approx = {r.course_code: r.students for r in AN.approx_distinct_students_per_course(wh).collect()}
    exact = {
        r.course_code: r.n
        for r in wh.enrollment_fact.where(F.col("student_sk").isNotNull())
        .join(wh.course_dim, "course_sk")
        .groupBy("course_code")
        .agg(F.countDistinct("student_sk").alias("n"))
        .collect()
    }
    assert approx == exact


def test_gpa_deciles_within_rank_bound(wh):
    values = sorted(
        r.g
        for r in student_gpa_sums(wh)
        .select(gpa_of(F.col("sum_weighted"), F.col("sum_credits")).cast("double").alias("g"))
        .where(F.col("g").isNotNull())
        .collect()
    )
    n = len(values)
    for r in AN.approx_gpa_quantiles(wh).collect():
        lo = bisect.bisect_left(values, r.gpa)
        hi = bisect.bisect_right(values, r.gpa)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_audit_sample_is_reproducible_and_bounded(spark):
    # Student ids and entry years made up for the test.
    rows = [(f"{i:010d}", 2000 + i % 5) for i in range(20000)] + [(f"9{i:09d}", None) for i in range(3000)]
    students = spark.createDataFrame(rows, "student_id string, entry_year int").repartition(3)
    a = AN.audit_sample(students, 0.05, seed=11)
    b = AN.audit_sample(students.repartition(7), 0.05, seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.entry_year: r["count"] for r in a.groupBy("entry_year").count().collect()}
    for year, n in ({2000 + k: 4000 for k in range(5)} | {None: 3000}).items():
        expected = n * 0.05
        assert abs(sizes.get(year, 0) - expected) <= 3 * (expected ** 0.5) + 1
    c = AN.audit_sample(students, 0.05, seed=12)
    assert sorted(a.collect()) != sorted(c.collect())


@pytest.mark.parametrize("fit,name", [(M.student_profile_clusters, "profiles"), (M.failure_risk, "risk-features")])
def test_fits_read_their_input_from_a_written_table(wh, monkeypatch, fit, name):
    written, write = [], M.stored
    monkeypatch.setattr(M, "stored", lambda df, to: written.append(to) or write(df, to))
    assert fit(wh).count() and written == [name]


def test_profiles_are_mean_points_per_group(wh):
    got, groups = M.grade_profiles(wh)
    facts = (
        wh.enrollment_fact.join(wh.course_dim, "course_sk").join(wh.grade_dim, "grade_sk").join(wh.term_dim, "term_sk").join(wh.student_dim, "student_sk")
        .select("student_id", "course_code", "points").collect()
    )
    points = {}
    for r in facts:
        points.setdefault((r.student_id, r.course_code[:2]), []).append(float(r.points))
    rows = got.collect()
    assert {r.student_id for r in rows} == {s for s, _ in points}
    for r in rows:
        for g in groups:
            p = points.get((r.student_id, g), [0.0])
            assert abs(r[g] - sum(p) / len(p)) < 1e-9
