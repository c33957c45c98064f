"""Lists for study advisers: who is on probation, and who may not graduate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.numeric import gpa_of
from gradelake.sources.warehouse import Warehouse

PROGRAM_REQUIREMENTS = "study_program string, credits_required int, max_terms int, mandatory_courses array<string>"
LOW_GPA = 2


def academic_standing(wh: Warehouse) -> DataFrame:
    """One row per student and term with graded attempts: the term's GPA,
    whether it is low (under 2.00, or nothing passed), and 'probation' after two
    low terms in a row.

    Terms without a graded attempt are skipped, so the terms around a break
    follow each other.  Passed attempts without credits give a null GPA, which
    isn't low.
    """
    passed = F.coalesce("passed", F.lit(False))
    sums = wh.enrollment_fact.join(wh.grade_dim.select("grade_sk", "passed"), "grade_sk").groupBy("student_sk", "term_sk").agg(
        F.sum(F.when(passed, F.col("weighted_points"))).alias("w"),
        F.sum(F.when(passed, F.col("credits_taken"))).alias("c"),
        F.max(passed).alias("any_passed"),
    )
    terms = (
        sums.join(wh.term_dim.select("term_sk", "term_label", "academic_year", "semester"), "term_sk")
        .join(wh.student_dim.select("student_sk", "student_id"), "student_sk")
        .groupBy("student_id", "term_label")
        .agg(
            gpa_of(F.sum("w"), F.sum("c")).alias("term_gpa"), F.max("any_passed").alias("any_passed"),
            F.min(F.struct("academic_year", "semester")).alias("time"),
        )
        .withColumn("low_term", ~F.col("any_passed") | F.coalesce(F.col("term_gpa") < LOW_GPA, F.lit(False)))
    )
    # At most one row per student and term reaches this window.
    earlier = F.lag("low_term", 1, False).over(Window.partitionBy("student_id").orderBy("time.academic_year", "time.semester", "term_label"))
    standing = F.when(F.col("low_term") & earlier, "probation").otherwise("good")
    return terms.select("student_id", "term_label", "term_gpa", "low_term", standing.alias("standing"))


def graduation_progress(wh: Warehouse, requirements: DataFrame) -> DataFrame:
    """One row per stored student: credits earned, mandatory courses still to
    pass, and whether the credits will fall short at the pace so far.

    A retaken course counts once, with its best credits.  A course without
    credits is passed by a passing grade.  Students of a program without
    ``requirements`` have nulls in the columns that depend on them.
    """
    passes = (F.col("credits_earned") > 0) | ((F.col("credits_taken") == 0) & F.col("passed"))
    per_course = (
        wh.enrollment_fact.where("student_sk is not null")
        .join(wh.course_dim.select("course_sk", "course_code"), "course_sk")
        .join(wh.grade_dim.select("grade_sk", "passed"), "grade_sk", "left")
        .groupBy("student_sk", "course_code")
        .agg(F.max("credits_earned").alias("earned"), F.max(F.coalesce(passes, F.lit(False))).alias("done"), F.collect_set("term_sk").alias("terms"))
    )
    # A student has at most one row per course here.
    per_student = per_course.groupBy("student_sk").agg(
        F.sum("earned").alias("earned"),
        F.collect_set(F.when(F.col("done"), F.col("course_code"))).alias("done"),
        F.size(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms"),
    )
    rules = requirements.groupBy("study_program").agg(F.min(F.struct("credits_required", "max_terms", "mandatory_courses")).alias("rule"))
    none = F.array().cast("array<string>")
    missing = F.array_sort(F.array_except(F.array_compact(F.coalesce("rule.mandatory_courses", none)), F.coalesce("done", none)))
    earned, studied = F.coalesce("earned", F.lit(0)).cast("long"), F.coalesce("terms", F.lit(0))
    required = F.col("rule.credits_required")
    behind = (earned < required) & (earned * F.col("rule.max_terms") < required.cast("long") * studied)
    return (
        wh.student_dim.select("student_sk", "student_id", "study_program")
        .join(per_student, "student_sk", "left").join(rules, "study_program", "left")
        .select(
            "student_id", "study_program", earned.alias("credits_earned"), required.alias("credits_required"),
            F.when(F.col("rule").isNotNull(), missing).alias("missing_courses"), studied.alias("terms_studied"), behind.alias("at_risk"),
        )
    )


# The same lists in DuckDB SQL over the stored tables.

ACADEMIC_STANDING_SQL = """
WITH terms AS (
  SELECT student_id, term_label, academic_year, semester, coalesce(bool_or(passed), false) AS any_passed,
    sum(weighted_points) FILTER (passed) AS w, sum(credits_taken) FILTER (passed) AS c
  FROM enrollment_fact JOIN student_dim USING (student_sk) JOIN term_dim USING (term_sk) JOIN grade_dim USING (grade_sk)
  GROUP BY ALL
), rated AS (
  SELECT *, CAST(CASE WHEN c > 0 THEN (CAST(w * 100 AS HUGEINT) * 2000000 + c * 100) // (c * 200) / 1000000 END AS DECIMAL(12, 6)) AS term_gpa FROM terms
), low AS (
  SELECT *, NOT any_passed OR coalesce(term_gpa < 2, false) AS low_term FROM rated
)
SELECT student_id, term_label, term_gpa, low_term,
  CASE WHEN low_term AND lag(low_term, 1, false) OVER (
    PARTITION BY student_id ORDER BY academic_year NULLS FIRST, semester NULLS FIRST, term_label
  ) THEN 'probation' ELSE 'good' END AS standing
FROM low
"""

GRADUATION_PROGRESS_SQL = """
WITH facts AS (
  SELECT student_sk, course_code, term_sk, credits_earned,
    coalesce(credits_earned > 0 OR (credits_taken = 0 AND passed), false) AS done
  FROM enrollment_fact JOIN course_dim USING (course_sk) LEFT JOIN grade_dim USING (grade_sk)
), courses AS (
  SELECT student_sk, course_code, max(credits_earned) AS earned, bool_or(done) AS done FROM facts GROUP BY ALL
), earned AS (
  SELECT student_sk, sum(earned) AS earned, list(course_code) FILTER (done) AS done FROM courses GROUP BY ALL
), studied AS (
  SELECT student_sk, count(DISTINCT term_sk) AS terms FROM facts GROUP BY ALL
), students AS (
  SELECT student_id, study_program, CAST(coalesce(earned, 0) AS BIGINT) AS credits_earned, coalesce(terms, 0) AS terms_studied, coalesce(done, []) AS done
  FROM student_dim LEFT JOIN earned USING (student_sk) LEFT JOIN studied USING (student_sk)
)
SELECT student_id, s.study_program, credits_earned, credits_required,
  CASE WHEN r.study_program IS NOT NULL THEN
    list_sort(list_filter(list_distinct(coalesce(mandatory_courses, [])), lambda x: NOT list_contains(done, x)))
  END AS missing_courses,
  CAST(terms_studied AS INT) AS terms_studied,
  credits_earned < credits_required AND credits_earned * max_terms < credits_required * terms_studied AS at_risk
FROM students s LEFT JOIN program_requirements r ON s.study_program = r.study_program
"""
