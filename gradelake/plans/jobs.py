"""Runnable jobs: each takes a session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that must leave files behind (side outputs, loaded warehouses, written
reports) write them under a fresh run folder inside the session's checkpoint
location, which is shared storage on a cluster.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators import advising as AD
from gradelake.operators import analytics as AN
from gradelake.operators import audit as AU
from gradelake.operators import integrity as IN
from gradelake.operators import planning as PL
from gradelake.operators import reports as R
from gradelake.operators import unread as UN
from gradelake.functions.patterns import ANY_CASE, Layout
from gradelake.operators.extract import STAGED_COLUMNS, UNREAD, Extraction, code_rows, extract, printed_totals, staged_rows, status_view, unread_pages
from gradelake.operators.release import LEAST_GROUP, research_extract as released
from gradelake.operators.repair import repair
from gradelake.operators.upsert import keyed_batch, upsert_courses, upsert_enrollments, upsert_students, upsert_terms
from gradelake.plans.load import load_pages, load_staged, stage_batch
from gradelake.plans.runs import Inbox, ingest_as_listed, ingest_in_turn
from gradelake.session import run_folder
from gradelake.sources.files import DEFAULT_FOLDER, decode_files, read_landing, scan_files
from gradelake.sources.tables import read_files, read_pages, read_table, stored
from gradelake.sources.warehouse import Warehouse, bucket_count, empty_warehouse, read_stored, with_natural_keys, write_warehouse

GRADED_COLUMNS = [
    "load_seq",
    "grade_sk",
    "points",
    "passed",
    "credits_taken",
    "credits_earned",
    "weighted_points",
]


# ------------------------------------------------------------ ingest views

def _extraction(spark: SparkSession, folder: str) -> tuple[Warehouse, Extraction]:
    wh = read_stored(spark, folder)
    return wh, extract(read_pages(spark, folder), wh.grade_dim)


def scan_transcript_files(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    return scan_files(read_files(spark, folder), landing)


def decode_transcript_files(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    return decode_files(scan_transcript_files(spark, folder, landing))


def document_text(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].doc_text


def document_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].headers


def course_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].lines


def rejected_course_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows, written under the run folder and read back."""
    out = f"{run_folder(spark, 'rejected-lines')}/rejected_course_lines"
    _extraction(spark, folder)[1].rejected_lines.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def document_status(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].status


def reject_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].rejections


def _staged_job(spark: SparkSession, ex: Extraction, name: str) -> DataFrame:
    """Write statuses and staged rows under a run folder and return the
    staged rows of every document that has a header and course lines."""
    base = run_folder(spark, name)
    ex.documents.write.mode("overwrite").parquet(f"{base}/documents")
    documents = spark.read.parquet(f"{base}/documents")
    status_view(documents).write.mode("overwrite").parquet(f"{base}/document_status")
    staged_rows(ex.graded, documents).select(*STAGED_COLUMNS).write.mode("overwrite").parquet(f"{base}/staged")
    ex.release()
    return spark.read.parquet(f"{base}/staged").select(*STAGED_COLUMNS)


def extract_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_stored(spark, folder)
    return _staged_job(spark, extract(read_pages(spark, folder), wh.grade_dim, persist=True), "extract")


def recover_set_aside_documents(spark: SparkSession, folder: str, layout: Layout = ANY_CASE) -> DataFrame:
    """Staged rows of documents that the standard layout can't read, extracted
    by the patterns of a second one.  Documents that stay unread are listed
    beside them, so further layouts can follow."""
    base = run_folder(spark, "recover")
    pages, grades = read_pages(spark, folder), read_stored(spark, folder).grade_dim
    extract(pages, grades).status.write.parquet(f"{base}/standard")
    ex = extract(unread_pages(pages, spark.read.parquet(f"{base}/standard")), grades, persist=True, layout=layout)
    ex.status.where(F.col("status").isin(*UNREAD)).write.parquet(f"{base}/unread_documents")
    ex.staged.write.parquet(f"{base}/staged")
    ex.release()
    return spark.read.parquet(f"{base}/staged")


def unread_document_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of the lines and rows in documents that the standard layout can't
    read, as a start for the patterns of a further layout."""
    pages = read_pages(spark, folder)
    status = extract(pages, read_stored(spark, folder).grade_dim).status.select("doc_id", "status")
    unread = stored(status.where(F.col("status").isin(*UNREAD)), "unread")
    return UN.document_shapes(unread_pages(pages, unread), unread)


def printed_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return printed_totals(read_pages(spark, folder))


def files_batch(spark: SparkSession, folder: str, wh: Warehouse, landing: str = DEFAULT_FOLDER) -> Extraction:
    """Scan, decode and extract the stored file listing as one batch."""
    pages = decoded_landing(spark, folder, landing)
    ex = extract(pages, wh.grade_dim, persist=True)
    return replace(ex, cached=ex.cached + (pages,))


def decoded_landing(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    """Pages decoded from the stored file listing, kept for reuse: the
    decoder runs once per file however many outputs read the pages."""
    return decode_files(scan_files(read_files(spark, folder), landing)).persist(StorageLevel.MEMORY_AND_DISK)


def extract_enrollments_from_files(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    wh = read_stored(spark, folder)
    return _staged_job(spark, files_batch(spark, folder, wh, landing), "extract-files")


def grade_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder)[1].graded_lines.select(*GRADED_COLUMNS)


def unknown_letters(spark: SparkSession, folder: str) -> DataFrame:
    return AU.unknown_letters(_extraction(spark, folder)[1].graded_lines)


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extraction(spark, folder)[1]
    return AU.duplicate_uploads(ex.status, ex.headers)


# ------------------------------------------------------------ merges

def _batch(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    wh = read_stored(spark, folder)
    ex = extract(read_pages(spark, folder), wh.grade_dim, persist=True)
    _, _, staged = stage_batch(ex, f"{run_folder(spark, 'batch')}/batch")
    ex.release()
    return wh, staged


def upsert_students_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return upsert_students(wh.student_dim, batch)


def upsert_courses_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return upsert_courses(wh.course_dim, batch)


def upsert_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return upsert_terms(wh.term_dim, batch)


def _upsert_facts(spark: SparkSession, folder: str, latest_grade: bool) -> DataFrame:
    wh, batch = _batch(spark, folder)
    students = upsert_students(wh.student_dim, batch)
    courses = upsert_courses(wh.course_dim, batch)
    terms = upsert_terms(wh.term_dim, batch)
    facts = upsert_enrollments(
        wh.enrollment_fact, keyed_batch(batch, students, courses, terms), latest_grade=latest_grade
    )
    return with_natural_keys(Warehouse(students, courses, terms, wh.grade_dim, facts))


def upsert_enrollments_job(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_facts(spark, folder, latest_grade=False)


def upsert_enrollments_latest_grade(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_facts(spark, folder, latest_grade=True)


def load_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the page batch into the stored warehouse; returns the fact table
    by natural keys.  Rerunning with the same ``location`` after a stop
    finishes or reuses that load."""
    wh = read_stored(spark, folder)
    res = load_pages(wh, read_pages(spark, folder), location or run_folder(spark, "load"))
    return with_natural_keys(res.warehouse)


def load_two_batches(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    """The page batch, then the later file batch, each written as a warehouse."""
    wh = read_stored(spark, folder)
    base = run_folder(spark, "two-batches")
    first = load_pages(wh, read_pages(spark, folder), f"{base}/first")
    pages = decoded_landing(spark, folder, landing)
    second = load_pages(first.warehouse, pages, f"{base}/second")
    pages.unpersist()
    return with_natural_keys(second.warehouse)


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return AU.load_changes(batch, wh)


def grade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return AU.grade_corrections(batch, wh)


def course_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return AU.course_changes(batch, wh.course_dim)


def student_name_history(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    return AU.student_name_history(batch, wh.student_dim)


def gpa_changes_after_load(spark: SparkSession, folder: str) -> DataFrame:
    wh, batch = _batch(spark, folder)
    after = load_staged(wh, batch, run_folder(spark, "gpa-changes"))
    return AU.gpa_changes(wh, after)


def unconfirmed_attempts(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER) -> DataFrame:
    """Stored attempts that the last transcript of their student no longer
    shows; the landing folder is a later batch than the stored pages."""
    wh = read_stored(spark, folder)
    decoded = stored(decode_files(scan_files(read_files(spark, folder), landing)), "decoded")
    batches = [read_pages(spark, folder), decoded]
    last = stored(AU.last_documents([extract(pages, wh.grade_dim).documents for pages in batches]), "last-documents")
    of_last = [pages.join(last.where(F.col("batch") == i).select("doc_id"), "doc_id", "left_semi") for i, pages in enumerate(batches)]
    first, second = (code_rows(pages).withColumn("batch", F.lit(i)) for i, pages in enumerate(of_last))
    return AU.unconfirmed_attempts(wh, last, first.unionByName(second))


def student_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    wh, ex = _extraction(spark, folder)
    staged = ex.staged.select("student_id", "student_name", "entry_year").distinct()
    return AU.identity_clusters(wh.student_dim, staged)


def run_transcript_batch(
    spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER, location: str | None = None
) -> DataFrame:
    """Ingest the landing folder, load it, write the three reports and return
    the GPA ranking of the loaded warehouse.  Rerunning with the same
    ``location`` after a stop reuses a committed load and rewrites the
    reports, giving the same outputs."""
    wh = read_stored(spark, folder)
    base = location or run_folder(spark, "run")
    pages = decoded_landing(spark, folder, landing)
    loaded = load_pages(wh, pages, f"{base}/load").warehouse
    pages.unpersist()
    ranking = R.gpa_ranking(loaded)
    ranking.write.mode("overwrite").parquet(f"{base}/reports/gpa_ranking")
    R.course_failure_rate(loaded).write.mode("overwrite").parquet(f"{base}/reports/course_failure_rate")
    R.top_student_transcript(loaded).write.mode("overwrite").parquet(f"{base}/reports/top_student_transcript")
    return spark.read.parquet(f"{base}/reports/gpa_ranking").orderBy("rank")


def ingest_folder(
    spark: SparkSession, landing: str, location: str | None = None, stored: str | None = None
) -> DataFrame:
    """Load the new transcript files in the folder ``landing`` and return the GPA
    ranking.

    The first ingest at ``location`` starts from the warehouse at ``stored`` (an
    empty one by default); later ones go on from the last and decode only files
    that none of them took.  Every report job can take ``location`` as its folder.
    """
    inbox = Inbox(location or run_folder(spark, "ingest"), read_stored(spark, stored) if stored else empty_warehouse(spark))
    return R.gpa_ranking(inbox.ingest(read_landing(spark, landing), landing).after)


def ingest_folders_in_turn(
    spark: SparkSession, folder: str, landings: Sequence[str] = (DEFAULT_FOLDER + "arsip/", DEFAULT_FOLDER), location: str | None = None
) -> DataFrame:
    """Load landing folders of the stored file listing one after another; one row
    per run says what it added and changed."""
    inbox, listing = Inbox(location or run_folder(spark, "in-turn"), read_stored(spark, folder)), read_files(spark, folder)
    return ingest_in_turn(inbox, landings, lambda _: listing)


def ingest_real_folders_in_turn(spark: SparkSession, landings: str, location: str | None = None, stored: str | None = None) -> DataFrame:
    """The same for real folders, given as one string with commas between them."""
    inbox = Inbox(location or run_folder(spark, "in-turn"), read_stored(spark, stored) if stored else empty_warehouse(spark))
    return ingest_in_turn(inbox, landings.split(","), lambda landing: read_landing(spark, landing))


LISTING_TIMES = (datetime(2026, 4, 1, tzinfo=UTC), datetime(2026, 7, 1, tzinfo=UTC))


def ingest_new_uploads(spark: SparkSession, folder: str, landing: str = DEFAULT_FOLDER, times: Sequence[datetime] = LISTING_TIMES) -> DataFrame:
    """Ingest the stored listing as it grew, taking each upload once; returns the
    ledger of all files."""
    inbox = Inbox(run_folder(spark, "uploads"), read_stored(spark, folder))
    return ingest_as_listed(inbox, read_files(spark, folder), landing, times).select("doc_id", "run", "status", "lines", "new_facts")


def consolidate_warehouse(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Copy the warehouse at ``folder`` whole to ``location``, so the folders of
    earlier loads are no longer needed; returns its control totals."""
    return R.warehouse_reconciliation(write_warehouse(read_stored(spark, folder), f"{location.rstrip('/')}/warehouse"))


def repair_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write a repaired copy of the stored warehouse, and the facts set aside
    beside it; returns the facts that are left."""
    base = (location or run_folder(spark, "repair")).rstrip("/")
    wh = read_stored(spark, folder)
    buckets = bucket_count(wh.enrollment_fact)
    repaired, aside = repair(wh, buckets)
    aside.write.mode("overwrite").parquet(f"{base}/facts_set_aside")
    return write_warehouse(repaired, f"{base}/warehouse", buckets).enrollment_fact


def research_extract(spark: SparkSession, folder: str, secret: str | None = None, k: int = LEAST_GROUP) -> DataFrame:
    """Grades for researchers.  Without a ``secret`` a fresh one is drawn, so
    pseudonyms of two releases can't be matched."""
    return released(_stored(spark, folder), secret or secrets.token_hex(32), k)


def course_demand_forecast(spark: SparkSession, folder: str, term: str = "Genap 2024/2025") -> DataFrame:
    return PL.course_demand_forecast(_stored(spark, folder), term)


# ------------------------------------------------------------ reports

def _stored(spark: SparkSession, folder: str) -> Warehouse:
    return read_stored(spark, folder)


def student_gpa(spark, folder):
    return R.student_gpa(_stored(spark, folder))


def gpa_ranking(spark, folder):
    return R.gpa_ranking(_stored(spark, folder))


def course_failure_rate(spark, folder):
    return R.course_failure_rate(_stored(spark, folder))


def student_transcript(spark: SparkSession, folder: str, student_id: str | None = None) -> DataFrame:
    """One student's transcript; without an id, the smallest stored id."""
    wh = _stored(spark, folder)
    if student_id is None:
        student_id = wh.student_dim.agg(F.min("student_id")).first()[0] or ""
    return R.student_transcript(wh, student_id)


def top_student_transcript(spark, folder):
    return R.top_student_transcript(_stored(spark, folder))


def all_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{run_folder(spark, 'transcripts')}/all_transcripts"
    R.write_transcripts(R.all_transcripts(_stored(spark, folder)), out)
    return spark.read.parquet(out)


def term_gpa(spark, folder):
    return R.term_gpa(_stored(spark, folder))


def cumulative_gpa_by_term(spark, folder):
    return R.cumulative_gpa_by_term(_stored(spark, folder))


def cohort_gpa(spark, folder):
    return R.cohort_gpa(_stored(spark, folder))


def top_students_per_cohort(spark, folder, k: int = 10):
    return R.top_students_per_cohort(_stored(spark, folder), k)


def credits_summary_per_student(spark, folder):
    return R.credits_summary_per_student(_stored(spark, folder))


def course_grade_distribution(spark, folder):
    return R.course_grade_distribution(_stored(spark, folder))


def course_failure_rate_by_term(spark, folder):
    return R.course_failure_rate_by_term(_stored(spark, folder))


def course_enrollment_by_term(spark, folder):
    return R.course_enrollment_by_term(_stored(spark, folder))


def active_students_by_term(spark, folder):
    return R.active_students_by_term(_stored(spark, folder))


def repeated_attempts(spark, folder):
    return R.repeated_attempts(_stored(spark, folder))


def time_to_pass(spark, folder):
    return R.time_to_pass(_stored(spark, folder))


def warehouse_reconciliation(spark, folder):
    return R.warehouse_reconciliation(_stored(spark, folder))


def weighted_points_mismatch(spark, folder):
    return R.weighted_points_mismatch(_stored(spark, folder))


def course_name_variants(spark, folder):
    return R.course_name_variants(_stored(spark, folder).course_dim)


def academic_standing(spark, folder):
    return AD.academic_standing(_stored(spark, folder))


def graduation_progress(spark, folder):
    return AD.graduation_progress(_stored(spark, folder), read_table(spark, folder, "program_requirements", AD.PROGRAM_REQUIREMENTS))


def check_columns(spark, folder):
    return IN.check_columns(_stored(spark, folder))


def check_keys(spark, folder):
    return IN.check_keys(_stored(spark, folder))


def approx_distinct_students_per_course(spark, folder):
    return AN.approx_distinct_students_per_course(_stored(spark, folder))


def approx_gpa_quantiles(spark, folder):
    return AN.approx_gpa_quantiles(_stored(spark, folder))


def audit_sample_transcripts(spark, folder, fraction: float = 0.01, seed: int = 0):
    return AN.audit_sample(_stored(spark, folder).student_dim, fraction, seed)


# ------------------------------------------------------------ models

def course_difficulty(spark, folder):
    from gradelake.operators.models import course_difficulty as fit

    return fit(_stored(spark, folder))


def failure_risk_model(spark, folder):
    from gradelake.operators.models import failure_risk

    return failure_risk(_stored(spark, folder))


def gpa_forecast(spark, folder):
    from gradelake.operators.models import gpa_forecast as forecast

    return forecast(_stored(spark, folder))


def student_profile_clusters(spark, folder):
    from gradelake.operators.models import student_profile_clusters as clusters

    return clusters(_stored(spark, folder))
