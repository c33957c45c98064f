"""Second print layouts, printed credit totals and failed documents, on small
made-up transcripts."""

import json
import tracemalloc

import pandas as pd
import pytest

from gradelake import schemas as S
from gradelake.functions.patterns import ANY_CASE, STANDARD, Layout
from gradelake.operators.extract import extract, printed_totals, unread_pages
from gradelake.plans import jobs
from gradelake.sources.warehouse import grade_scale

ROW = ["IF1001", "Intro", "3", "2023/Gs", "A"]
PAGES = [
    ("ok.pdf", 0, "NRP / Nama : 5026230001 / Ana", [[ROW, ["", "Jumlah SKS", "3"]]], None),
    ("lower.pdf", 0, "nrp / nama : 5026230002 / budi", [[["if1001", "Intro", "3", "2023/GS 2023/gn", "a"], ["", "Jumlah SKS", "7"]]], None),
    ("lower.pdf", 0, "nrp / nama : 5026230002 / budi", [[["if1001", "Intro", "3", "2023/GS 2023/gn", "a"], ["", "Jumlah SKS", "7"]]], None),
    ("other.pdf", 0, "Student 5026230003: Cita\n", [[["X-12", "Maths", "2", "autumn 2022/Gs", "B"]]], None),
    ("half.pdf", 0, "NRP / Nama : 5026230004 / Dewi", [[ROW, ["", "Jumlah SKS", "3"]]], None),
    ("half.pdf", None, None, None, "made-up decoder failure"),
    ("odd.pdf", 0, None, [[ROW, ["", "Jumlah SKS", "5"], ["IF1002", "Lost", "x", "2023/Gs", "A"]], [["", "Jumlah SKS", "n/a"]]], None),
    ("long.pdf", 0, None, [[["", "Jumlah SKS"], ["", " Jumlah SKS\n", "99999999999"]]], None),
    ("none.pdf", 0, "text only", [], None),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, S.PAGES)


def _recovered(spark, pages, layout):
    grades = grade_scale(spark)
    left = unread_pages(pages, extract(pages, grades).status)
    return [(r.load_seq.doc_id, r.student_id, r.student_name, r.course_code, r.term_label, r.letter) for r in extract(left, grades, layout=layout).staged.collect()]


def test_second_layouts_read_what_the_first_left(spark, pages):
    assert _recovered(spark, pages, STANDARD) == []
    assert _recovered(spark, pages, ANY_CASE) == [("lower.pdf", "5026230002", "budi", "IF1001", "Gasal 2023/2024", "a")]
    other = Layout(header=r"Student ([0-9]{10}): ([^\n]+)", course_code=r"\A[A-Z]-[0-9]+\z")
    assert _recovered(spark, pages, other) == [("other.pdf", "5026230003", "Cita", "X-12", "Gasal 2022/2023", "B")]


def test_recovered_rows_were_unread(spark, small):
    rows = jobs.recover_set_aside_documents(spark, small)
    status = {r.doc_id: r.status for r in jobs.document_status(spark, small).collect()}
    found = {r.doc_id for r in rows.select("load_seq.doc_id").distinct().collect()}
    assert found and {status[d] for d in found} <= {"no_header", "no_rows"}


def test_printed_totals(pages):
    got = {r.doc_id: (r.printed_total, r.extracted_total, r.difference, r.lines) for r in printed_totals(pages).collect()}
    assert got == {"ok.pdf": (3, 3, 0, 1), "lower.pdf": (7, 0, 7, 0), "odd.pdf": (None, 3, None, 1), "long.pdf": (99999999999, 0, 99999999999, 0)}


def test_failed_documents_have_no_lines(spark, pages):
    ex = extract(pages, grade_scale(spark))
    assert {r.doc_id for r in ex.lines.collect()} == {"ok.pdf", "odd.pdf"}
    assert {r.doc_id for r in ex.rejected_lines.collect()} == {"odd.pdf"}


# ------------------------------------------------------------ decoding
