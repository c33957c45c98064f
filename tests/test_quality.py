"""Integrity checks, batch reviews and identity clusters on small made-up
tables that contain the faults they look for."""

from decimal import Decimal

from gradelake import schemas as S
from gradelake.operators import integrity as IN
from gradelake.sources.warehouse import Warehouse, grade_scale


def _wh(spark, students, courses, terms, facts):
    return Warehouse(
        spark.createDataFrame(students, S.STUDENT_DIM),
        spark.createDataFrame(courses, S.COURSE_DIM),
        spark.createDataFrame(terms, S.TERM_DIM),
        grade_scale(spark),
        spark.createDataFrame(facts, S.ENROLLMENT_FACT),
    )


def _faulty(spark):
    # Made-up rows: a duplicate key, a duplicate id, an over-long name, a
    # missing name, a dangling fact key and a repeated fact triple.
    long_name = "x" * 256
    students = [
        (1, "5026231156", "One", 2023, None),
        (2, "5026231157", long_name, 2023, None),
        (2, "5026231158", "Dup Key", 2023, None),
        (3, "5026231156", None, None, None),
    ]
    courses = [(1, "IF1001", "Intro", 3, None), (2, "IF1002", "Algo", 4, "Wajib")]
    terms = [(1, "Gasal 2023/2024", 2023, "Gasal")]
    facts = [
        (1, 1, 1, 1, 1, 3, 3, Decimal("12.00")),
        (2, 1, 1, 1, 2, 3, 3, Decimal("10.50")),
        (3, 9, 2, 1, None, 4, 0, Decimal("0.00")),
        (4, None, 2, 1, 99, 4, 0, Decimal("0.00")),
    ]
    return _wh(spark, students, courses, terms, facts)


def test_check_columns(spark):
    got = {tuple(r) for r in IN.check_columns(_faulty(spark)).collect()}
    assert got == {
        ("student_dim", "2", "student_name", "max_length"),
        ("student_dim", "3", "student_name", "not_null"),
    }


def test_check_keys(spark):
    got = {tuple(r) for r in IN.check_keys(_faulty(spark)).collect()}
    assert got == {
        ("student_dim", "primary_key", "student_sk", "2", 2),
        ("student_dim", "unique", "student_id", "5026231156", 2),
        ("enrollment_fact", "unique", "student_sk,course_sk,term_sk", "1,1,1", 2),
        ("enrollment_fact", "foreign_key", "student_sk", "9", 1),
        ("enrollment_fact", "foreign_key", "grade_sk", "99", 1),
    }


def _batch(spark, rows):
    return spark.createDataFrame(
        [
            (sid, name, 2023, code, cname, cr, letter, term, (doc, 0, 0, pos), gsk, gl, cr, cr if gsk else 0, Decimal(w))
            for sid, name, code, cname, cr, letter, term, doc, pos, gsk, gl, w in rows
        ],
        "student_id string, student_name string, entry_year int, course_code string, course_name string, credits int, "
        "letter string, term_label string, load_seq struct<doc_id:string,page_no:int,table_no:int,row_no:int>, "
        "grade_sk bigint, grade_letter string, credits_taken int, credits_earned int, weighted_points decimal(5,2)",
    )
