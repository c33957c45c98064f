"""Reports against DuckDB SQL, and laws of the load, on the sf0.001 tables."""

import os
from dataclasses import replace
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from gradelake.operators import reports as R
from gradelake.operators.extract import extract
from gradelake.operators.numbering import number_rows
from gradelake.plans.load import load_pages
from gradelake.session import run_folder
from gradelake.sources.tables import read_pages
from gradelake.sources.warehouse import read_stored, with_natural_keys, write_warehouse

REPORTS = {
    "student_gpa": (R.student_gpa, R.STUDENT_GPA_SQL),
    "gpa_ranking": (R.gpa_ranking, R.GPA_RANKING_SQL),
    "course_failure_rate": (R.course_failure_rate, R.COURSE_FAILURE_RATE_SQL),
    "term_gpa": (R.term_gpa, R.TERM_GPA_SQL),
    "cumulative_gpa_by_term": (R.cumulative_gpa_by_term, R.CUMULATIVE_GPA_BY_TERM_SQL),
    "credits_summary_per_student": (R.credits_summary_per_student, R.CREDITS_SUMMARY_SQL),
    "course_grade_distribution": (R.course_grade_distribution, R.COURSE_GRADE_DISTRIBUTION_SQL),
    "course_failure_rate_by_term": (R.course_failure_rate_by_term, R.COURSE_FAILURE_RATE_BY_TERM_SQL),
    "course_enrollment_by_term": (R.course_enrollment_by_term, R.COURSE_ENROLLMENT_BY_TERM_SQL),
    "active_students_by_term": (R.active_students_by_term, R.ACTIVE_STUDENTS_BY_TERM_SQL),
    "warehouse_reconciliation": (R.warehouse_reconciliation, R.WAREHOUSE_RECONCILIATION_SQL),
    "weighted_points_mismatch": (R.weighted_points_mismatch, R.WEIGHTED_POINTS_MISMATCH_SQL),
    "repeated_attempts": (R.repeated_attempts, R.REPEATED_ATTEMPTS_SQL),
    "time_to_pass": (R.time_to_pass, R.TIME_TO_PASS_SQL),
    "all_transcripts": (R.all_transcripts, R.ALL_TRANSCRIPTS_SQL),
    "top_student_transcript": (R.top_student_transcript, R.TOP_STUDENT_TRANSCRIPT_SQL),
    "cohort_gpa": (R.cohort_gpa, R.COHORT_GPA_SQL),
    "top_students_per_cohort": (R.top_students_per_cohort, R.TOP_STUDENTS_PER_COHORT_SQL),
    "course_name_variants": (lambda wh: R.course_name_variants(wh.course_dim), R.COURSE_NAME_VARIANTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(small, name)}'")
    return con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, small, duck, name):
    job, sql = REPORTS[name]
    got = _rows(job(read_stored(spark, small)).collect())
    want = _rows(duck.sql(sql).fetchall())
    assert got == want


def test_numbering_matches_row_number(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, o int, k int").repartition(5)
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    want = sorted((r[2], 11 + i) for i, r in enumerate(order))
    numbered = number_rows(df, [F.col("o").desc(), F.col("k")], "n", start=10).collect()
    assert sorted((r.k, r.n) for r in numbered) == want


def _facts(wh):
    return sorted(map(tuple, with_natural_keys(wh).collect()), key=str)


def _dims(wh):
    return {
        name: sorted(map(tuple, getattr(wh, name).collect()), key=str)
        for name in ("student_dim", "course_dim", "term_dim")
    }


def test_two_batches_equal_one(spark, small):
    wh = read_stored(spark, small)
    pages = read_pages(spark, small)
    cut = pages.select("doc_id").distinct().orderBy("doc_id").collect()
    split = cut[len(cut) // 2].doc_id
    one = load_pages(wh, pages, run_folder(spark, "one")).warehouse
    first = load_pages(wh, pages.where(F.col("doc_id") < split), run_folder(spark, "first")).warehouse
    second = load_pages(first, pages.where(F.col("doc_id") >= split), run_folder(spark, "second")).warehouse
    assert _facts(one) == _facts(second)
    assert _dims(one) == _dims(second)


def test_partitioning_does_not_matter(spark, small):
    wh = read_stored(spark, small)
    pages = read_pages(spark, small)
    a = load_pages(wh, pages.repartition(1), run_folder(spark, "p1")).warehouse
    b = load_pages(wh, pages.repartition(7), run_folder(spark, "p7")).warehouse
    assert _facts(a) == _facts(b)


def test_stored_keys_never_change(spark, small):
    wh = read_stored(spark, small)
    new = load_pages(wh, read_pages(spark, small), run_folder(spark, "keys")).warehouse
    old = {r.student_id: r.student_sk for r in wh.student_dim.collect()}
    now = {r.student_id: r.student_sk for r in new.student_dim.collect()}
    assert all(now[k] == v for k, v in old.items())
    old_pk = {r.enrollment_pk for r in wh.enrollment_fact.collect()}
    now_pk = {r.enrollment_pk for r in new.enrollment_fact.collect()}
    assert old_pk <= now_pk
    assert min(now_pk - old_pk) > max(old_pk)


def test_rejected_documents_leave_no_trace(spark, small):
    wh = read_stored(spark, small)
    pages = read_pages(spark, small)
    ex = extract(pages, wh.grade_dim)
    rejected = {r.doc_id for r in ex.rejections.collect()}
    assert rejected
    res = load_pages(wh, pages, run_folder(spark, "reject"))
    staged_docs = {r.doc_id for r in res.staged.select("load_seq.doc_id").distinct().collect()}
    assert not (rejected & staged_docs)
    without = load_pages(wh, pages.where(~F.col("doc_id").isin(list(rejected))), run_folder(spark, "without")).warehouse
    assert _facts(res.warehouse) == _facts(without)


def test_hot_group_is_split_across_tasks(spark):
    # One group holds a third of all rows.
    rows = [(0 if i % 3 == 0 else 1 + i % 50, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g int, k int").repartition(4)
    numbered = number_rows(df, [F.col("g"), F.col("k")], "n").where(F.col("g") == 0).withColumn("p", F.spark_partition_id()).collect()
    assert len({r.p for r in numbered}) > 1
    assert sorted(r.n for r in numbered) == list(range(1, 2001))
    assert all(r.n == r.k // 3 + 1 for r in numbered)


def test_empty_batch_changes_nothing(spark, small):
    from gradelake import schemas as S

    wh = read_stored(spark, small)
    empty = spark.createDataFrame([], S.PAGES)
    res = load_pages(wh, empty, run_folder(spark, "empty"))
    assert _facts(res.warehouse) == _facts(wh)
    assert _dims(res.warehouse) == _dims(wh)
    assert res.status.count() == 0


def test_batch_job_rerun_into_same_location(spark, small):
    from gradelake.plans.jobs import run_transcript_batch

    where = run_folder(spark, "rerun-job")
    first = sorted(map(tuple, run_transcript_batch(spark, small, location=where).collect()))
    second = sorted(map(tuple, run_transcript_batch(spark, small, location=where).collect()))
    assert first == second and first


def test_one_student_batch_leaves_other_buckets_untouched(spark, small):
    wh = read_stored(spark, small)
    pages = read_pages(spark, small)
    first = load_pages(wh, pages.limit(0), run_folder(spark, "whole")).warehouse
    doc = extract(pages, wh.grade_dim).status.where("status = 'loaded'").orderBy("doc_id").first().doc_id
    second = load_pages(first, pages.where(F.col("doc_id") == doc), run_folder(spark, "one-student")).warehouse
    for name in ("student_dim", "enrollment_fact", "student_sums"):
        before, after = first.buckets[name].found, second.buckets[name].found
        assert len(before) > 10 and sum(after[i] != b for i, b in before.items()) == 1
    whole = load_pages(wh, pages.where(F.col("doc_id") == doc), run_folder(spark, "one-whole")).warehouse
    assert _facts(second) == _facts(whole) and _dims(second) == _dims(whole)
    assert _rows(R.student_gpa(second).collect()) == _rows(R.student_gpa(replace(second, student_sums=None)).collect())


def test_full_copy_needs_no_earlier_folder(spark, small):
    wh = read_stored(spark, small)
    loaded = load_pages(wh, read_pages(spark, small), run_folder(spark, "before-copy")).warehouse
    where = run_folder(spark, "copy")
    copied = write_warehouse(loaded, where)
    assert all(b.path.startswith(where) for parts in copied.buckets.values() for b in parts.found.values())
    assert _facts(copied) == _facts(loaded) and _dims(copied) == _dims(loaded)
