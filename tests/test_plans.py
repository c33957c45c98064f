"""Physical plans of the main jobs: no nested-loop or cartesian joins, no
Python evaluation outside document decoding, and scans that read only the
columns a report needs."""

from dataclasses import replace

import pytest

from gradelake.operators import reports as R
from gradelake.operators.extract import course_lines, extract, spread_pages
from gradelake.plans import jobs
from gradelake.sources.tables import read_pages, stored
from gradelake.sources.warehouse import read_stored

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, small):
    return read_stored(spark, small)


@pytest.mark.parametrize(
    "name",
    ["student_gpa", "course_failure_rate", "term_gpa", "credits_summary_per_student", "repeated_attempts", "cohort_gpa"],
)
def test_report_plans(wh, name):
    plan = _plan(getattr(R, name)(wh))
    for op in FORBIDDEN:
        assert op not in plan


def test_gpa_reads_only_needed_fact_columns(wh):
    plan = _plan(R.student_gpa(wh))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "enrollment_pk" not in line]
    fact_scans = [line for line in scans if "weighted_points" in line]
    assert fact_scans
    for line in fact_scans:
        assert "credits_earned" not in line and "course_sk" not in line


def test_gpa_aggregates_before_joining_students(wh):
    lines = _plan(R.student_gpa(wh)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line and "student_sk" in line)
    # The join's subtree (printed below it) holds the per-student aggregate.
    assert any("HashAggregate(keys=[student_sk" in line for line in lines[join + 1:])


def test_extraction_plan_has_no_python(spark, small, wh):
    ex = extract(read_pages(spark, small), wh.grade_dim)
    for df in (ex.staged, ex.status, ex.rejected_lines, ex.headers):
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan


def test_line_dedupe_needs_no_extra_shuffle(spark, small, wh):
    plan = _plan(course_lines(spread_pages(read_pages(spark, small))))
    # One exchange spreads the pages; removing copied rows reuses it.
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["time_to_pass", "repeated_attempts"])
def test_attempt_reports_hash_numbers_and_spread_by_size(spark, wh, name, monkeypatch):
    monkeypatch.setattr(R, "TASK_FACTS", 100)
    plan = _plan(getattr(R, name)(wh))
    assert "SortAggregate" not in plan
    tasks = -(-wh.enrollment_fact.count() // 100)
    assert "hashpartitioning(student_id#" in plan and f", {tasks})" in plan


def test_merge_jobs_read_the_pages_of_a_batch_once(spark, small, monkeypatch):
    kept, stage = [], jobs.stage_batch
    monkeypatch.setattr(jobs, "stage_batch", lambda ex, location: kept.extend(df.is_cached for df in ex.cached) or stage(ex, location))
    jobs._batch(spark, small)
    assert kept == [True, True]
