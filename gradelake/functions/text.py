"""Column expressions for cleaning and parsing transcript text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions import patterns as P


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip``)."""
    return F.btrim(c, F.lit(P.WHITE_SPACE))


def clean_cell(c: Column) -> Column:
    """A table cell as the row walk sees it: null is '', newlines become spaces,
    edges are stripped and inner runs of spaces stay."""
    return strip_space(F.replace(F.coalesce(c, F.lit("")), F.lit("\n"), F.lit(" ")))


def clean_cells(cells: Column) -> Column:
    return F.transform(cells, clean_cell)


def is_course_code(c: Column, layout: P.Layout = P.STANDARD) -> Column:
    return F.coalesce(c.rlike(layout.course_code), F.lit(False))


def parse_term(history: Column, layout: P.Layout = P.STANDARD) -> Column:
    """First ``YYYY/Gs`` or ``YYYY/Gn`` in a history cell as a term label such
    as 'Gasal 2023/2024'; null when the cell holds no term."""
    year = F.regexp_extract(history, layout.term, 1)
    code = F.regexp_extract(history, layout.term, 2)
    semester = F.when(F.lower(code) == "gs", F.lit(P.ODD_SEMESTER)).otherwise(F.lit(P.EVEN_SEMESTER))
    next_year = (year.try_cast("int") + 1).cast("string")
    return F.when(
        year != "", F.concat(semester, F.lit(" "), year, F.lit("/"), next_year)
    )


def parse_credits(c: Column) -> Column:
    """Credits as int when the cell is ASCII digits that fit an int, else null."""
    return F.when(c.rlike(P.DIGITS), c.try_cast("int"))


def is_letter_grade(c: Column) -> Column:
    return F.coalesce(c.rlike(P.LETTERS), F.lit(False))


def header_match(text: Column, layout: P.Layout = P.STANDARD) -> Column:
    """The first header match in a document's text ('' when there is none).

    Only this call scans the whole text; the groups are then taken from the
    short matched string, where the same pattern matches at its start with
    the same groups.
    """
    return F.regexp_extract(text, layout.header, 0)


def header_student_id(match: Column, layout: P.Layout = P.STANDARD) -> Column:
    return F.nullif(F.regexp_extract(match, layout.header, 1), F.lit(""))


def header_student_name(match: Column, layout: P.Layout = P.STANDARD) -> Column:
    """Name from the header match: stripped, cut before 'SKS Tempuh',
    stripped again.  Null when there is no header, '' for a blank name."""
    raw = F.regexp_extract(match, layout.header, 2)
    cut = F.element_at(F.split(strip_space(raw), P.NAME_END, 2), 1)
    return F.when(match != "", strip_space(cut))


def entry_year_of(student_id: Column) -> Column:
    """2000 plus digits five and six of the student number."""
    return F.lit(2000) + F.substring(student_id, 5, 2).try_cast("int")


def normalized_name(c: Column) -> Column:
    """Lower case, edges stripped and inner white space runs collapsed."""
    return F.regexp_replace(strip_space(F.lower(c)), r"(?U)\s+", " ")
