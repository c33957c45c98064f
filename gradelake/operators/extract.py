"""From decoded transcript pages to staged course attempts.

The page batch is walked once.  Row-level work (flattening tables, cleaning
cells, validating course rows) is a narrow projection with no shuffle.
Document-level facts (page text, header, error flag, line counts, constraint
violations) come from aggregations by ``doc_id`` that combine partially on the
map side, so a document with very many pages does not pile up in one task
before the final merge.  Copies of a page (same doc_id and page_no) are
identical, so they are removed by key on the narrow rows rather than by
shuffling whole pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions import text as TX
from gradelake.functions.patterns import DIGITS, STANDARD, Layout
from gradelake.schemas import INT_MAX

POSITION = ["doc_id", "page_no", "table_no", "row_no"]
NAME_LIMIT = 255
ID_LIMIT = 20
WEIGHTED_LIMIT = "999.99"


def spread_pages(pages: DataFrame) -> DataFrame:
    """Hash-partition pages by (doc_id, page_no).

    Copies of a page land in one partition, so removing repeated rows later
    needs no further shuffle, and the pages of one long document spread over
    many tasks.
    """
    return pages.repartition("doc_id", "page_no")


def table_rows(pages: DataFrame) -> DataFrame:
    """Every row of every table of every page, with its position.

    An error row carries no tables; a null row is an empty one.  Returns doc_id, page_no, table_no, row_no and the raw cells.
    """
    tables = pages.where(F.col("error").isNull() & F.col("page_no").isNotNull()).select(
        "doc_id", "page_no", F.posexplode("tables").alias("table_no", "rows")
    )
    rows = tables.select("doc_id", "page_no", "table_no", F.posexplode("rows").alias("row_no", "cells"))
    return rows.select(*POSITION, F.coalesce("cells", F.array().cast("array<string>")).alias("cells"))


def _code_like(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rows whose first cleaned cell looks like a course code, deduplicated.

    Only the first cell is cleaned here; the other cells are cleaned once
    the row is known to matter.
    """
    return rows.where(TX.is_course_code(TX.clean_cell(F.get("cells", 0)), layout)).dropDuplicates(POSITION)


def _parsed(rows: DataFrame, layout: Layout) -> DataFrame:
    c = F.col("cells")
    return rows.select(
        *POSITION,
        "cells",
        F.upper(TX.clean_cell(F.get(c, 0))).alias("course_code"),
        TX.clean_cell(F.get(c, 1)).alias("course_name"),
        TX.clean_cell(F.get(c, 2)).alias("credits_text"),
        TX.clean_cell(F.get(c, 3)).alias("history"),
        TX.clean_cell(F.get(c, 4)).alias("letter"),
    ).select(
        "*",
        TX.parse_credits(F.col("credits_text")).alias("credits"),
        TX.parse_term(F.col("history"), layout).alias("term_label"),
    )


def _reason() -> Column:
    return (
        F.when(F.size("cells") < 5, F.lit("short_row"))
        .when(F.col("credits").isNull(), F.lit("bad_credits"))
        .when(~TX.is_letter_grade(F.col("letter")), F.lit("bad_letter"))
        .when(F.col("term_label").isNull(), F.lit("no_term"))
    )


def course_lines(pages: DataFrame, layout: Layout = STANDARD) -> DataFrame:
    """Validated course lines in document order.

    A row is kept when it has at least five cells, its first cell is a course
    code, its credits are ASCII digits that fit an int, its letter is one or
    more Unicode letters and its history holds a term.
    """
    parsed = _parsed(_code_like(table_rows(pages), layout), layout)
    return parsed.where(_reason().isNull()).select(
        *POSITION, "course_code", "course_name", "credits", "letter", "term_label"
    )


def rejected_course_lines(pages: DataFrame, layout: Layout = STANDARD) -> DataFrame:
    """Code-like rows that validation drops, with the first failing reason."""
    parsed = _parsed(_code_like(table_rows(pages), layout), layout)
    return parsed.select(*POSITION, _reason().alias("reason"), "cells").where(F.col("reason").isNotNull()).select(
        *POSITION, "reason", TX.clean_cells(F.col("cells")).alias("cells")
    )


def code_rows(pages: DataFrame) -> DataFrame:
    """Every table row with its first cell, whether it gives a course line, and
    the code and term of that line."""
    first = TX.clean_cell(F.get("cells", 0))
    line = TX.is_course_code(F.col("first_cell")) & _reason().isNull()
    return _parsed(table_rows(pages), STANDARD).withColumn("first_cell", first).select(
        "doc_id", "first_cell", line.alias("is_line"), "course_code", "term_label"
    )


def decoded_only(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """``rows`` without those of documents that have an error row."""
    failed = pages.where(F.col("error").isNotNull()).select("doc_id").distinct()
    return rows.join(failed, "doc_id", "left_anti")


TOTAL_LABEL = "Jumlah SKS"


def printed_totals(pages: DataFrame) -> DataFrame:
    """Each document's printed credit total beside the credits of its course
    lines, to find documents whose course rows got lost.

    A total row has ``TOTAL_LABEL`` in its second cell and the number in its
    third; the last one counts.  A total that isn't a number is null, and so is
    the difference.  Documents with neither a total row nor a course line, or
    with a decode error, are left out.
    """
    is_total = TX.clean_cell(F.get("cells", 1)) == TOTAL_LABEL
    rows = table_rows(pages).where(is_total | TX.is_course_code(TX.clean_cell(F.get("cells", 0)))).dropDuplicates(POSITION)
    parsed = _parsed(rows, STANDARD)
    total, number = F.col("course_name") == TOTAL_LABEL, F.col("credits_text")
    line = TX.is_course_code(TX.clean_cell(F.get("cells", 0))) & _reason().isNull()
    sums = parsed.groupBy("doc_id").agg(
        F.max_by(F.when(total, F.struct(F.when(number.rlike(DIGITS), number.try_cast("long")).alias("n"))), F.when(total, F.struct(*POSITION[1:]))).alias("printed"),
        F.coalesce(F.sum(F.when(line, F.col("credits"))), F.lit(0)).cast("long").alias("extracted_total"),
        F.count_if(line).cast("int").alias("lines"),
    )
    printed = F.col("printed.n")
    return decoded_only(sums, pages).where(F.col("printed").isNotNull() | (F.col("lines") > 0)).select(
        "doc_id", printed.alias("printed_total"), "extracted_total", (printed - F.col("extracted_total")).alias("difference"), "lines"
    )


def document_text(pages: DataFrame) -> DataFrame:
    """Per document without a decode error: page texts joined in page order
    with no separator; a page without text adds nothing."""
    return _documents(pages).where(~F.col("has_error")).select("doc_id", "text")


def _documents(pages: DataFrame) -> DataFrame:
    """One row per doc_id: error flag and joined text (null for failed ones)."""
    agg = pages.groupBy("doc_id").agg(
        F.max(F.col("error").isNotNull()).alias("has_error"),
        F.collect_set(F.when(F.col("page_no").isNotNull(), F.struct("page_no", "text"))).alias("page_texts"),
    )
    joined = F.array_join(
        F.transform(F.array_sort("page_texts"), lambda p: F.coalesce(p["text"], F.lit(""))), ""
    )
    return agg.select("doc_id", "has_error", F.when(~F.col("has_error"), joined).alias("text"))


def headers_of(doc_text: DataFrame, keep: list[str] | None = None, layout: Layout = STANDARD) -> DataFrame:
    """Student number, name and entry year from each document's header."""
    matched = doc_text.select("doc_id", *(keep or []), TX.header_match(F.col("text"), layout).alias("_match"))
    m = F.col("_match")
    sid = TX.header_student_id(m, layout)
    return matched.select(
        "doc_id",
        *(keep or []),
        sid.alias("student_id"),
        TX.header_student_name(m, layout).alias("student_name"),
        F.when(sid.isNotNull(), TX.entry_year_of(sid)).alias("entry_year"),
    )


def document_headers(pages: DataFrame) -> DataFrame:
    return headers_of(document_text(pages))


def graded(lines: DataFrame, grade_dim: DataFrame) -> DataFrame:
    """Each line's grade by letter ignoring case, and its three measures.

    No match gives a null grade key, 0.00 points and not passed.  The weighted
    points are exact; a value beyond 999.99 is null, since the store cannot
    hold it.
    """
    grades = grade_dim.select(
        F.lower("letter").alias("_letter_key"),
        "grade_sk",
        F.col("letter").alias("grade_letter"),
        "points",
        "passed",
    )
    g = lines.join(grades, F.lower(lines["letter"]) == grades["_letter_key"], "left").drop("_letter_key")
    points = F.coalesce(F.col("points"), F.lit(0).cast("decimal(3,2)"))
    passed = F.coalesce(F.col("passed"), F.lit(False))
    exact = points * F.col("credits")
    return g.select(
        *[c for c in lines.columns],
        "grade_sk",
        "grade_letter",
        points.alias("points"),
        passed.alias("passed"),
        F.col("credits").alias("credits_taken"),
        F.when(passed, F.col("credits")).otherwise(F.lit(0)).alias("credits_earned"),
        exact.alias("exact_weighted"),
        F.when(F.abs(exact) <= F.lit(WEIGHTED_LIMIT).cast("decimal(5,2)"), exact.cast("decimal(5,2)")).alias(
            "weighted_points"
        ),
    )


@dataclass(frozen=True)
class Extraction:
    """All views of one page batch; each is a lazy DataFrame."""

    lines: DataFrame
    rejected_lines: DataFrame
    doc_text: DataFrame
    headers: DataFrame
    status: DataFrame
    rejections: DataFrame
    staged: DataFrame
    graded_lines: DataFrame
    documents: DataFrame = None
    graded: DataFrame = None
    cached: tuple = ()

    def release(self) -> None:
        """Drop the frames that ``extract(..., persist=True)`` kept."""
        for df in self.cached:
            df.unpersist()


STAGED_COLUMNS = [
    "student_id",
    "student_name",
    "entry_year",
    "course_code",
    "course_name",
    "credits",
    "letter",
    "term_label",
    "load_seq",
]


def extract(pages: DataFrame, grade_dim: DataFrame, persist: bool = False, layout: Layout = STANDARD) -> Extraction:
    """Run the row walk, header parse and document checks over a page batch.

    With ``persist`` the graded lines and the per-document results are kept
    (memory, spilling to disk) for jobs that write several outputs from one
    batch; they are recomputed from the pages if an executor is lost.  ``layout``
    holds the patterns of the documents' print format.
    """
    pages = spread_pages(pages)
    lines = course_lines(pages, layout)
    docs = _documents(pages)
    if persist:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    doc_text = docs.where(~F.col("has_error")).select("doc_id", "text")
    headers = headers_of(doc_text, layout=layout)

    g = graded(lines, grade_dim)
    per_doc = g.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.length("course_name")).alias("max_course_name"),
        F.max("credits").alias("max_credits"),
        F.max(F.abs("exact_weighted")).alias("max_weighted"),
    )
    d = headers_of(docs, keep=["has_error"], layout=layout).join(per_doc, "doc_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0))
    reason = (
        F.when(F.length("student_id") > ID_LIMIT, F.lit("student_id_length"))
        .when(F.length("student_name") > NAME_LIMIT, F.lit("student_name_length"))
        .when(F.col("max_course_name") > NAME_LIMIT, F.lit("course_name_length"))
        .when(F.col("max_credits") > INT_MAX, F.lit("credits_range"))
        .when(F.col("max_weighted") > F.lit(WEIGHTED_LIMIT).cast("decimal(5,2)"), F.lit("weighted_points_range"))
    )
    status = (
        F.when(F.col("has_error"), F.lit("decode_error"))
        .when(F.col("student_id").isNull() | (F.coalesce(F.col("student_name"), F.lit("")) == ""), F.lit("no_header"))
        .when(n == 0, F.lit("no_rows"))
        .when(reason.isNotNull(), F.lit("constraint"))
        .otherwise(F.lit("loaded"))
    )
    doc_status = d.select(
        "doc_id",
        status.alias("status"),
        reason.alias("reason"),
        n.cast("int").alias("lines"),
        "student_id",
        "student_name",
        "entry_year",
    )
    staged_full = staged_rows(g, doc_status)
    return Extraction(
        lines=decoded_only(lines, pages),
        rejected_lines=decoded_only(rejected_course_lines(pages, layout), pages),
        doc_text=doc_text,
        headers=headers,
        status=status_view(doc_status),
        rejections=rejections_view(doc_status),
        staged=staged_full.select(*STAGED_COLUMNS),
        graded_lines=staged_full,
        documents=doc_status,
        graded=g,
        cached=(lines, docs) if persist else (),
    )


UNREAD = ("no_header", "no_rows")


def unread_pages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Pages of documents in which the layout found no student or no course
    line; ``documents`` holds the status of each."""
    return pages.join(documents.where(F.col("status").isin(*UNREAD)).select("doc_id"), "doc_id", "left_semi")


def status_view(documents: DataFrame) -> DataFrame:
    """doc_id, status and rows (course lines of loaded and constraint documents)."""
    return documents.select(
        "doc_id",
        "status",
        F.when(F.col("status").isin("loaded", "constraint"), F.col("lines")).otherwise(F.lit(0)).alias("rows"),
    )


def rejections_view(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("status") == "constraint").select("doc_id", "reason", "lines")


def staged_rows(g: DataFrame, documents: DataFrame) -> DataFrame:
    """Graded lines of documents with a header and course lines, stamped with
    the header's student and the row's load order."""
    accepted = documents.where(F.col("status").isin("loaded", "constraint")).select(
        "doc_id", "student_id", "student_name", "entry_year", "status"
    )
    return g.join(accepted, "doc_id", "inner").select(
        "student_id",
        "student_name",
        "entry_year",
        "course_code",
        "course_name",
        "credits",
        "letter",
        "term_label",
        F.struct(*POSITION).alias("load_seq"),
        "status",
        "grade_sk",
        "grade_letter",
        "points",
        "passed",
        "credits_taken",
        "credits_earned",
        "weighted_points",
    )

