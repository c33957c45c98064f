"""Incremental, repeatable warehouse loads.

``load_pages`` is the whole load of one page batch:

1. extract staged attempts and document statuses from the pages;
2. write statuses, rejected documents and the loadable staged rows under the
   run folder (the staged rows are read back, so the merge does not re-walk
   the pages for each table);
3. merge students, courses and terms, then facts, into the stored tables;
4. write the small tables and the changed buckets of the others to a new folder
   and commit it with a manifest.

A rerun into the same folder after a stop rewrites the same tables; a run that
finds its folder already committed only reads it back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.extract import Extraction, extract, rejections_view, staged_rows, status_view
from gradelake.operators.upsert import (
    keyed_batch,
    latest_students,
    merge_into_buckets,
    merge_students,
    upsert_courses,
    upsert_terms,
)
from gradelake.sources.warehouse import (
    Warehouse,
    commit,
    is_committed,
    read_buckets,
    read_written,
    touched_part,
    write_buckets,
    write_merged_facts,
    write_sums,
    write_table,
)

BATCH_COLUMNS = [
    "student_id",
    "student_name",
    "entry_year",
    "course_code",
    "course_name",
    "credits",
    "letter",
    "term_label",
    "load_seq",
    "grade_sk",
    "grade_letter",
    "credits_taken",
    "credits_earned",
    "weighted_points",
]


def loadable_rows(ex: Extraction) -> DataFrame:
    """Graded staged rows of documents whose status is 'loaded'."""
    return ex.graded_lines.where(F.col("status") == "loaded").select(*BATCH_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    warehouse: Warehouse
    status: DataFrame
    rejections: DataFrame
    staged: DataFrame
    location: str


def stage_batch(ex: Extraction, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the batch's side outputs and return them read back: document
    statuses, rejected documents and the loadable graded rows.

    The per-document table (status, reason, line count, header) is written
    first; statuses and rejections are views of it, and the course lines are
    joined to the written table, whose size Spark knows when it plans the
    join.
    """
    spark = ex.status.sparkSession
    base = location.rstrip("/")
    ex.documents.write.mode("overwrite").parquet(f"{base}/documents")
    documents = spark.read.parquet(f"{base}/documents")
    loaded = staged_rows(ex.graded, documents).where(F.col("status") == "loaded").select(*BATCH_COLUMNS)
    loaded.write.mode("overwrite").parquet(f"{base}/staged")
    return status_view(documents), rejections_view(documents), spark.read.parquet(f"{base}/staged")


def load_staged(wh: Warehouse, batch: DataFrame, location: str, latest_grade: bool = False) -> Warehouse:
    """Merge a graded batch and commit the warehouse under ``location``.  Only the
    buckets of the batch's students are read and written.

    A committed location is read back for the same batch and refused for any
    other one.

    Each merged dimension is written and read back before the fact merge
    looks up its keys, so the fact plan starts from stored files instead of
    repeating the dimension merges.
    """
    spark = batch.sparkSession
    target = f"{location.rstrip('/')}/warehouse"
    identity = batch.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("hashes"))
    if is_committed(spark, target):
        if identity.exceptAll(spark.read.parquet(f"{target}/loaded_batch")).count():
            raise ValueError(f"{location} holds the load of another batch; give this one a new location")
    else:
        identity.write.mode("overwrite").parquet(f"{target}/loaded_batch")
        latest = latest_students(batch)
        some, count = touched_part(wh, "student_dim", latest)
        student_parts = write_buckets(
            merge_students(some, latest, wh.max_key("student_dim")), "student_dim", target, count, wh.buckets.get("student_dim")
        )
        students = read_buckets(spark, "student_dim", student_parts.found.values())
        courses = write_table(upsert_courses(wh.course_dim, batch), "course_dim", target)
        terms = write_table(upsert_terms(wh.term_dim, batch), "term_dim", target)
        grades = write_table(wh.grade_dim, "grade_dim", target)
        keyed = keyed_batch(batch, students, courses, terms)
        some, count = touched_part(wh, "enrollment_fact", keyed)
        facts = write_merged_facts(
            merge_into_buckets(some, keyed, count, latest_grade), target, count, wh.max_key("enrollment_fact"), wh.buckets.get("enrollment_fact")
        )
        sums = write_sums(spark, grades, facts, target, wh.buckets.get("student_sums"))
        small = {name: f"{target}/{name}" for name in ("course_dim", "term_dim", "grade_dim")}
        commit(spark, target, {**small, "student_dim": student_parts, "enrollment_fact": facts, "student_sums": sums})
    return read_written(spark, target)


def load_pages(wh: Warehouse, pages: DataFrame, location: str, latest_grade: bool = False) -> LoadResult:
    """Load one page batch into the warehouse; see the module docstring."""
    ex = extract(pages, wh.grade_dim, persist=True)
    status, rejections, staged = stage_batch(ex, f"{location.rstrip('/')}/batch")
    ex.release()
    new_wh = load_staged(wh, staged, location, latest_grade=latest_grade)
    return LoadResult(new_wh, status, rejections, staged, location)

