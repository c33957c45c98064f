"""Probation and graduation lists on made-up students, and against DuckDB SQL."""

import os
from decimal import Decimal

import duckdb
import pytest

from gradelake import schemas as S
from gradelake.operators import advising as AD
from gradelake.plans import jobs
from gradelake.sources.warehouse import Warehouse, grade_scale

TERMS = [(1, "Gasal 2023/2024", 2023, "Gasal"), (2, "Genap 2023/2024", 2023, "Genap"), (3, "Gasal 2024/2025", 2024, "Gasal")]
COURSES = [(1, "IF1001", "Intro", 3, None), (2, "IF1002", "Algo", 4, None), (3, "UG1000", "Seminar", 0, None)]
A, D, E = 1, 6, 7


@pytest.fixture(scope="module")
def wh(spark):
    students = [(1, "one", "One", 2023, "IF"), (2, "two", "Two", 2023, "IF"), (3, "three", "Three", 2023, None), (4, "four", "Four", 2023, "XX")]
    facts = [
        (1, 1, 1, D, 3, "3.00"), (1, 1, 3, E, 0, "0.00"),  # one skips a term between two low ones
        (2, 1, 1, E, 0, "0.00"), (2, 1, 2, A, 3, "12.00"), (2, 2, 3, D, 4, "4.00"), (2, 3, 3, A, 0, "0.00"),
    ]
    rows = [(i, s, c, t, g, COURSES[c - 1][3], earned, Decimal(w)) for i, (s, c, t, g, earned, w) in enumerate(facts)]
    return Warehouse(
        spark.createDataFrame(students, S.STUDENT_DIM), spark.createDataFrame(COURSES, S.COURSE_DIM),
        spark.createDataFrame(TERMS, S.TERM_DIM), grade_scale(spark), spark.createDataFrame(rows, S.ENROLLMENT_FACT),
    )


def test_standing(wh):
    got = {(r.student_id, r.term_label[:2] + r.term_label[8:10]): (r.term_gpa, r.low_term, r.standing) for r in AD.academic_standing(wh).collect()}
    assert got == {
        ("one", "Ga23"): (Decimal(1), True, "good"), ("one", "Ga24"): (None, True, "probation"),
        ("two", "Ga23"): (None, True, "good"), ("two", "Ge23"): (Decimal(4), False, "good"), ("two", "Ga24"): (Decimal(1), True, "good"),
    }


def test_progress(spark, wh):
    rules = spark.createDataFrame([("IF", 8, 4, ["UG1000", "IF1002", None, "IF1002", "ZZ0001"])], AD.PROGRAM_REQUIREMENTS)
    got = {r.student_id: tuple(r)[2:] for r in AD.graduation_progress(wh, rules).collect()}
    assert got == {
        "one": (3, 8, ["IF1002", "UG1000", "ZZ0001"], 2, True), "two": (7, 8, ["ZZ0001"], 3, False),
        "three": (0, None, None, 0, None), "four": (0, None, None, 0, None),
    }


@pytest.mark.parametrize("name, sql", [("academic_standing", AD.ACADEMIC_STANDING_SQL), ("graduation_progress", AD.GRADUATION_PROGRESS_SQL)])
def test_lists_match_sql(spark, small, name, sql):
    con = duckdb.connect()
    for table in (*S.WAREHOUSE_TABLES, "program_requirements"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(small, table)}.parquet'")
    got = [tuple(r) for r in getattr(jobs, name)(spark, small).collect()]
    assert sorted(got, key=str) == sorted(con.sql(sql).fetchall(), key=str) and got
