"""Shapes of unread documents and attempts that transcripts no longer show,
against plain loops over the same rows."""

from collections import defaultdict

import regex
from pyspark.sql import functions as F

from gradelake.operators import unread as UN
from gradelake.plans import jobs as J
from gradelake.schemas import PAGES
from gradelake.sources.tables import read_pages
from gradelake.sources.warehouse import read_stored, with_natural_keys


def _shape(s):
    s = " ".join(regex.split(r"\p{White_Space}+", s)).strip(" ")
    s = regex.sub("[0-9]", "9", s)
    return regex.sub(r"\p{Lu}+", "A", regex.sub(r"[^\P{L}\p{Lu}]+", "a", s))


def _clean(cell):
    return (cell or "").replace("\n", " ").strip()


def test_shape_of(spark):
    strings = ["nrp / nama : 5026 / Budi", " É ß9\t٣ ", "ǅ中文 X", "", " \n"]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", UN.shape_of(F.col("s")).alias("shape")).collect()
    assert {r.s: r["shape"] for r in rows} == {s: _shape(s) for s in strings}
    assert rows[0]["shape"] == "a / a : 9999 / Aa"


def _expected_shapes(pages, status):
    texts, found = defaultdict(dict), defaultdict(lambda: (set(), set()))
    for p in pages:
        if p.doc_id not in status:
            continue
        if p.page_no is not None:
            texts[p.doc_id][p.page_no] = p.text or ""
        if status[p.doc_id] == "no_rows":
            for row in (r for t in p.tables or [] for r in t or []):
                text = " | ".join(_clean(c) for c in row or [])
                found["no_rows", "row", _shape(text)][0].add(p.doc_id)
                found["no_rows", "row", _shape(text)][1].add(text)
    for doc, parts in texts.items():
        for line in "".join(parts[n] for n in sorted(parts)).split("\n"):
            found[status[doc], "line", _shape(line)][0].add(doc)
            found[status[doc], "line", _shape(line)][1].add(line)
    return {(*k, len(docs), min(texts)) for k, (docs, texts) in found.items() if k[2]}


def test_shapes_of_made_up_pages(spark):
    # Made-up pages: a copy of a page, null tables, rows and cells.
    page = ("a", 1, "Nama: Budi\nx 1\n\n", [[["IF-1", None, " 3 "], None, []], None], None)
    pages = spark.createDataFrame([page, page, ("b", 1, "Nama: Éva\nX 22", [[["IF-2"]]], None), ("b", 2, None, None, None)], PAGES)
    status = {"a": "no_rows", "b": "no_header"}
    got = UN.document_shapes(pages, spark.createDataFrame(list(status.items()), "doc_id string, status string"))
    assert {tuple(r) for r in got.collect()} == _expected_shapes(pages.collect(), status)


def test_shapes_job(spark, small):
    status = {r.doc_id: r.status for r in J.document_status(spark, small).collect() if r.status in ("no_header", "no_rows")}
    expected = _expected_shapes(read_pages(spark, small).collect(), status)
    assert expected and {tuple(r) for r in J.unread_document_shapes(spark, small).collect()} == expected


def test_unconfirmed_attempts(spark, small):
    batches = [read_pages(spark, small), J.decode_transcript_files(spark, small)]
    last, raw, lines = {}, defaultdict(set), defaultdict(set)
    wh = read_stored(spark, small)
    for i, pages in enumerate(batches):
        ex = J.extract(pages, wh.grade_dim)
        for d in ex.documents.where("status = 'loaded'").collect():
            last[d.student_id] = max(last.get(d.student_id, (-1, "")), (i, d.doc_id))
        at = defaultdict(set)
        for line in ex.lines.collect():
            lines[i, line.doc_id].add((line.course_code, line.term_label))
            at[line.doc_id].add((line.page_no, line.table_no, line.row_no))
        for p in pages.collect():
            for t, table in enumerate(p.tables or []):
                for r, row in enumerate(table or []):
                    if (p.page_no, t, r) not in at[p.doc_id]:
                        raw[i, p.doc_id].add(_clean(row[0] if row else None).upper())
    expected = set()
    for f in with_natural_keys(wh).where("student_id is not null and course_code is not null and term_label is not null").collect():
        doc = last.get(f.student_id)
        if doc and (f.course_code, f.term_label) not in lines[doc]:
            known = f.course_code in {c for c, _ in lines[doc]}
            cause = "unreadable" if f.course_code in raw[doc] else "other_term" if known else "gone"
            expected.add((f.enrollment_pk, f.student_id, f.course_code, f.term_label, doc[1], cause))
    got = [tuple(r) for r in J.unconfirmed_attempts(spark, small).collect()]
    assert len(got) == len(expected) and set(got) == expected and len({r[-1] for r in got}) > 1
