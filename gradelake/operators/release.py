"""Grades released for research, without names, numbers or calendar terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.operators.numbering import number_rows
from gradelake.sources.tables import stored
from gradelake.sources.warehouse import Warehouse

#: Students that must share an entry year and study program.
LEAST_GROUP = 10


def pseudonym(key: Column, secret: str) -> Column:
    """A keyed hash: the same for equal keys, and not to be worked out without
    the secret.  The inner digest keeps anyone from extending a known input."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), key.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def coarse_groups(students: DataFrame, k: int) -> DataFrame:
    """(entry_year, study_program, shown_year, shown_program): what may be shown
    of each group of students.  Groups under ``k`` lose the program; what is
    then still under ``k`` loses the entry year too, and a rest under ``k``
    isn't in the result."""
    groups = students.groupBy("entry_year", "study_program").agg(F.count(F.lit(1)).alias("n"))
    # One row per group reaches these windows, never students.
    alike = lambda *by: F.sum("n").over(Window.partitionBy(*by))
    return (
        groups.withColumn("shown_program", F.when(F.col("n") >= k, F.col("study_program")))
        .withColumn("n1", alike("entry_year", "shown_program"))
        .withColumn("shown_year", F.when(F.col("n1") >= k, F.col("entry_year")))
        .withColumn("n2", alike("shown_year", "shown_program"))
        .where(F.col("n2") >= k)
        .select("entry_year", "study_program", "shown_year", "shown_program")
    )


def research_extract(wh: Warehouse, secret: str, k: int = LEAST_GROUP) -> DataFrame:
    """One row per stored fact that matches all four dimensions.

    A student's terms are numbered from 1, so no calendar term shows.  Every
    combination of entry year and study program in the result has at least
    ``k`` students; null counts as a value.
    """
    terms = number_rows(wh.term_dim, [F.col(c) for c in ("academic_year", "semester", "term_label", "term_sk")], "position")
    facts = (
        wh.enrollment_fact.join(terms.select("term_sk", "position"), "term_sk")
        .join(wh.course_dim.select("course_sk", "course_code"), "course_sk")
        .join(wh.grade_dim.select("grade_sk", "letter"), "grade_sk")
        .select("student_sk", "position", "course_code", "letter", "credits_taken")
    )
    # At most one entry per term of the calendar in each array.
    students = stored(
        facts.groupBy("student_sk").agg(F.array_sort(F.collect_set("position")).alias("positions"))
        .join(wh.student_dim.select("student_sk", "entry_year", "study_program"), "student_sk"),
        "released-students",
    )
    groups = stored(coarse_groups(students, k), "released-groups")
    same = students["entry_year"].eqNullSafe(groups["entry_year"]) & students["study_program"].eqNullSafe(groups["study_program"])
    shown = students.join(groups, same).select("student_sk", "positions", "shown_year", "shown_program")
    return facts.join(shown, "student_sk").select(
        pseudonym(F.col("student_sk"), secret).alias("pseudonym"),
        F.col("shown_year").alias("entry_year"),
        F.col("shown_program").alias("study_program"),
        F.array_position("positions", F.col("position")).cast("int").alias("study_term"),
        "course_code",
        "letter",
        "credits_taken",
    )
