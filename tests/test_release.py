"""Grades for researchers, and forecasts of course demand."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gradelake import schemas as S
from gradelake.operators.planning import course_demand_forecast, expected_total
from gradelake.operators.release import research_extract
from gradelake.operators.reports import course_enrollment_by_term
from gradelake.plans import jobs as J
from gradelake.sources.warehouse import Warehouse, grade_scale, read_stored


def _warehouse(spark, students, facts):
    # Made-up students and attempts (student, course, term).
    terms = [(1, "Genap 2023/2024", 2023, "Genap"), (2, "Gasal 2023/2024", 2023, "Gasal"), (3, "Lama", None, None)]
    points = Decimal("12.00")
    return Warehouse(
        spark.createDataFrame([(k, f"502623{k:04}", "Name", year, program) for k, year, program in students], S.STUDENT_DIM),
        spark.createDataFrame([(1, "IF1001", "Intro", 3, None), (2, "IF1002", "Algo", 3, None)], S.COURSE_DIM),
        spark.createDataFrame(terms, S.TERM_DIM), grade_scale(spark),
        spark.createDataFrame([(i, s, c, t, 1, 3, 3, points) for i, (s, c, t) in enumerate(facts)], S.ENROLLMENT_FACT),
    )


def test_small_groups_lose_program_then_year(spark):
    students = [(1, 2020, "X"), (2, 2020, "X"), (3, 2020, "Y"), (4, 2020, None), (5, 2021, "X"), (6, None, "Z"), (7, 2022, "X"), (8, 2022, "X")]
    facts = [(s, 1, 1) for s in range(1, 8)] + [(1, 1, 3), (1, 2, 2), (1, 2, 2)]
    got = research_extract(_warehouse(spark, students, facts), "made-up secret", k=2).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.entry_year, r.study_program].add(r.pseudonym)
    # Student 8 has no attempt, so 7 is alone in 2022.
    assert {g: len(p) for g, p in groups.items()} == {(2020, "X"): 2, (2020, None): 2, (None, None): 3}
    first = [r for r in got if sum(x.pseudonym == r.pseudonym for x in got) > 1]
    assert sorted((r.study_term, r.course_code) for r in first) == [(1, "IF1001"), (2, "IF1002"), (2, "IF1002"), (3, "IF1001")]


def test_rest_under_k_is_left_out(spark):
    wh = _warehouse(spark, [(1, 2020, "X"), (2, 2020, "X"), (3, 2021, "X")], [(1, 1, 1), (2, 1, 1), (3, 1, 1)])
    assert {r.entry_year for r in research_extract(wh, "made-up secret", k=2).collect()} == {2020}
    assert research_extract(wh, "made-up secret", k=4).count() == 0


def test_pseudonyms_follow_the_secret(spark, small):
    one, again, other = (J.research_extract(spark, small, s) for s in ("one", "one", "other"))
    names = [{r[0] for r in df.select("pseudonym").distinct().collect()} for df in (one, again, other)]
    assert names[0] == names[1] and not names[0] & names[2] and len(names[0]) == len(names[2])
    sizes = one.groupBy("entry_year", "study_program").agg(F.count_distinct("pseudonym").alias("n"))
    assert sizes.agg(F.min("n")).first()[0] >= 10


def test_expected_total_grows_by_year():
    # Terms 0, 2, 4 are odd semesters, the others even ones.
    assert expected_total({0: 100, 1: 80, 2: 150}, 3) == pytest.approx(120)
    assert expected_total({0: 100, 1: 80, 2: 150}, 4) == pytest.approx(225)
    assert expected_total({2: 150}, 3) == 150
    assert expected_total({}, 3) == 0


def test_forecast_beats_the_term_before(spark, data_dir):
    wh = read_stored(spark, f"{data_dir}/sf0.01")
    demand = {(r.course_code, r.term_label): r.attempts for r in course_enrollment_by_term(wh).collect()}
    forecast = {r.course_code: r.forecast for r in course_demand_forecast(wh, "Genap 2024/2025").collect()}
    assert set(forecast) == {r[0] for r in wh.course_dim.select("course_code").collect()} and min(forecast.values()) >= 0
    true = {c: demand.get((c, "Genap 2024/2025"), 0) for c in forecast}
    error = sum(abs(forecast[c] - n) for c, n in true.items())
    assert error < 0.9 * sum(abs(demand.get((c, "Gasal 2024/2025"), 0) - n) for c, n in true.items())


def test_forecast_reads_no_later_facts(spark):
    wh = _warehouse(spark, [(1, 2020, "X")], [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 1), (1, 2, 3)])
    got = {r.course_code: r.forecast for r in course_demand_forecast(wh, "Genap 2023/2024").collect()}
    assert got == pytest.approx({"IF1001": 2.0, "IF1002": 1.0})
    assert {r.forecast for r in course_demand_forecast(wh, "Gasal 2001/2002").collect()} == {0.0}
    assert sum(r.forecast for r in course_demand_forecast(wh, "Gasal 2030/2031").collect()) > 0
