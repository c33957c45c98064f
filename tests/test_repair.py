"""Repair of a warehouse that breaks its key rules, against SQL and by its laws."""

import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from gradelake import schemas as S
from gradelake.operators.integrity import check_keys
from gradelake.operators.repair import REPAIRED_FACTS_SQL, repair
from gradelake.plans import jobs as J
from gradelake.sources.warehouse import Warehouse, grade_scale, read_stored


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _faulty(spark):
    # Made up for the test: repeated ids and keys, facts that point nowhere,
    # null keys, and one fact loaded three times.
    students = [(5, "5026231156", "New", 2023, "X"), (1, "5026231156", "Old", 2022, None), (2, "5026231157", "B", None, None), (2, "5026231158", "C", None, None)]
    courses = [(1, "IF1001", "Intro", 3, None), (2, "if1001", "Other case", 4, "Wajib")]
    terms = [(1, "Gasal 2023/2024", 2023, "Gasal"), (2, "Gasal 2023/2024", None, None)]
    points = Decimal("12.00")
    facts = [
        (10, 5, 1, 2, None, 3, 3, points),
        (11, 1, 1, 1, 2, 4, 4, points),
        (12, 1, 1, 1, 3, 5, 0, Decimal("0.00")),
        (13, 1, 2, 1, 1, 4, 4, points),
        (14, 9, 1, 7, 1, 4, 4, points),
        (15, None, 1, 1, 1, 4, 4, points),
        (16, None, 1, 1, 1, 4, 4, points),
        (17, 2, 1, 1, 99, 4, 4, points),
        (18, 2, 1, 1, 1, 4, 4, points),
        (18, 2, 1, 1, 1, 4, 4, points),
        (18, 2, 2, 1, 1, 4, 4, points),
    ]
    return Warehouse(
        spark.createDataFrame(students, S.STUDENT_DIM), spark.createDataFrame(courses, S.COURSE_DIM),
        spark.createDataFrame(terms, S.TERM_DIM), grade_scale(spark), spark.createDataFrame(facts, S.ENROLLMENT_FACT),
    )


def test_merges_and_sets_aside(spark):
    wh, aside = repair(_faulty(spark))
    assert [r[:5] + r[5:7] for r in _rows(wh.enrollment_fact)] == [
        (10, 1, 1, 1, None, 5, 0),  # key and (null) grade of the first, measures of the last
        (13, 1, 2, 1, 1, 4, 4),
        (15, None, 1, 1, 1, 4, 4),
        (16, None, 1, 1, 1, 4, 4),
        (18, 2, 1, 1, 1, 4, 4),
    ]
    assert {(r.enrollment_pk, r.course_sk, tuple(r.unmatched)) for r in aside.collect()} == {
        (14, 1, ("student_sk", "term_sk")), (17, 1, ("grade_sk",)), (18, 2, ("enrollment_pk",)),
    }
    assert _rows(wh.student_dim) == [(1, "5026231156", "Old", 2022, None), (2, "5026231157", "B", None, None)]
    assert check_keys(wh).count() == 0


def test_job_equals_sql_and_keeps_its_laws(spark, small, scratch):
    found = J.repair_warehouse(spark, small, scratch)
    con = duckdb.connect()
    for name in S.WAREHOUSE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(small, name)}.parquet'")
    assert _rows(found) == sorted(con.sql(REPAIRED_FACTS_SQL).fetchall(), key=str)
    repaired = read_stored(spark, scratch)
    assert check_keys(repaired).count() == 0
    again, aside = repair(repaired)
    assert _rows(again.enrollment_fact) == _rows(found) and aside.count() == 0
    set_aside = spark.read.parquet(f"{scratch}/facts_set_aside")
    assert set_aside.count() > 0 and set_aside.where(F.size("unmatched") == 0).count() == 0


def test_facts_are_merged_where_they_are_written(spark, small):
    repaired, _ = repair(read_stored(spark, small), 16)
    plan = repaired.enrollment_fact._jdf.queryExecution().executedPlan().toString()
    # One exchange each for facts with whole keys and for those with a null part.
    assert "keys=[bucket#" in plan and plan.count("Exchange") == 2
