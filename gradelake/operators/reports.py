"""Reports over the stored star schema.

Facts are reduced by their surrogate keys before they meet a large dimension:
GPA sums are formed per ``student_sk`` and only then joined to the students,
so the join sees one row per student instead of one per attempt.  Small
dimensions (courses, terms, grades) are joined where Spark's size check lets it
broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.numeric import gpa_of, percent_text, rate_of, two_decimals
from gradelake.operators.numbering import number_rows
from gradelake.sources.warehouse import Warehouse, passed_sums

FAIL_LETTER = "E"


def term_index(year: Column, semester: Column) -> Column:
    """Position of a term in time: 2 x academic year, plus 1 for 'Genap'."""
    return year * 2 + F.when(semester == "Genap", F.lit(1)).otherwise(F.lit(0))


def _passed_facts(wh: Warehouse) -> DataFrame:
    passed = wh.grade_dim.where(F.col("passed")).select("grade_sk")
    return wh.enrollment_fact.join(passed, "grade_sk")


def student_gpa_sums(wh: Warehouse) -> DataFrame:
    """Σ weighted points and Σ credits of passed facts per stored student: the
    sums that loads keep, or else those of all facts."""
    sums = passed_sums(wh.enrollment_fact, wh.grade_dim) if wh.student_sums is None else wh.student_sums
    students = wh.student_dim.select("student_sk", "student_id", "student_name", "entry_year")
    return sums.join(students, "student_sk")


def student_gpa(wh: Warehouse) -> DataFrame:
    """Credit-weighted GPA over passed attempts, best first; null for a
    student whose passed attempts carry no credits."""
    return (
        student_gpa_sums(wh)
        .select("student_id", "student_name", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).alias("gpa"))
        .orderBy(F.col("gpa").desc_nulls_last(), F.col("student_id"))
    )


def gpa_ranking(wh: Warehouse) -> DataFrame:
    """The GPA list numbered from 1 and rendered as '<rank>. <name>: <gpa>'."""
    gpa = student_gpa_sums(wh).select(
        "student_id", "student_name", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).alias("gpa")
    )
    ranked = number_rows(gpa, [F.col("gpa").desc_nulls_last(), F.col("student_id").asc()], "rank")
    line = F.when(
        F.col("gpa").isNotNull(),
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("student_name"), F.lit(": "), two_decimals(F.col("gpa"))),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "student_id", "student_name", "gpa", line.alias("line")
    ).orderBy("rank")


def course_failure_rate(wh: Warehouse) -> DataFrame:
    """Share of attempts graded E per course name (case folded, so codes that
    share a name merge), highest first."""
    # Names join one row per course and grade, not one per attempt.
    counts = wh.enrollment_fact.groupBy("course_sk", "grade_sk").agg(F.count(F.lit(1)).alias("n"))
    f = counts.join(wh.course_dim.select("course_sk", "course_name"), "course_sk").join(
        wh.grade_dim.select("grade_sk", "letter"), "grade_sk"
    )
    g = f.groupBy(F.lower("course_name").alias("folded")).agg(
        F.min("course_name").alias("course_name"),
        F.sum(F.when(F.col("letter") == FAIL_LETTER, F.col("n")).otherwise(0)).alias("failures"),
        F.sum("n").alias("attempts"),
    )
    rate = rate_of(F.col("failures"), F.col("attempts"))
    return g.select("course_name", rate.alias("failure_rate"), percent_text(rate).alias("failure_pct")).orderBy(
        F.col("failure_rate").desc_nulls_last(), F.col("course_name")
    )


def transcript_rows(wh: Warehouse, students: DataFrame | None = None) -> DataFrame:
    """Facts joined to all four dimensions, failures included, with the
    course's current credits beside the points stored at load time."""
    s = wh.student_dim if students is None else students
    return (
        wh.enrollment_fact.join(s.select("student_sk", "student_id", "student_name"), "student_sk")
        .join(wh.term_dim.select("term_sk", "term_label", "academic_year", "semester"), "term_sk")
        .join(wh.course_dim.select("course_sk", "course_code", "course_name", "credits"), "course_sk")
        .join(wh.grade_dim.select("grade_sk", "letter"), "grade_sk")
    )


def transcript_order() -> list[Column]:
    """Term order (year, then 'Gasal' before 'Genap'), then course code and key."""
    return [F.col("academic_year"), F.col("semester"), F.col("course_code"), F.col("enrollment_pk")]

TRANSCRIPT_COLUMNS = [
    "student_id",
    "student_name",
    "position",
    "term_label",
    "course_name",
    "credits",
    "letter",
    "weighted_points",
]


def _positioned(rows: DataFrame, ordered: bool = True) -> DataFrame:
    # A student has few attempts, so each window is short.
    place = F.row_number().over(Window.partitionBy("student_id").orderBy(*transcript_order()))
    numbered = rows.withColumn("position", place).select(*TRANSCRIPT_COLUMNS)
    return numbered.orderBy("student_id", "position") if ordered else numbered


def student_transcript(wh: Warehouse, student_id: str) -> DataFrame:
    """One student's attempts in term order; empty for an unknown id."""
    one = wh.student_dim.where(F.col("student_id") == F.lit(student_id))
    return _positioned(transcript_rows(wh, one))


def all_transcripts(wh: Warehouse) -> DataFrame:
    """Every student's transcript in one pass.

    The rows come out partitioned by student, so no global sort is added;
    ``write_transcripts`` only sorts inside partitions.
    """
    return _positioned(transcript_rows(wh), ordered=False)


def write_transcripts(transcripts: DataFrame, location: str) -> None:
    """Write transcripts grouped by student, each student's rows in position
    order.  The input must keep a student's rows in one partition, as
    ``all_transcripts`` does."""
    transcripts.sortWithinPartitions("student_id", "position").write.mode("overwrite").parquet(location)


def top_student_transcript(wh: Warehouse) -> DataFrame:
    """The transcript of the student ranked first by GPA; empty without GPA rows."""
    gpa = student_gpa_sums(wh).select(
        "student_sk", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).alias("gpa"), "student_id"
    )
    top = gpa.orderBy(F.col("gpa").desc_nulls_last(), F.col("student_id")).limit(1).select("student_sk")
    one = wh.student_dim.join(top, "student_sk", "left_semi")
    return _positioned(transcript_rows(wh, one))


def term_gpa(wh: Warehouse) -> DataFrame:
    """Semester GPA per student and term over that term's passed attempts."""
    sums = _passed_facts(wh).groupBy("student_sk", "term_sk").agg(
        F.sum("weighted_points").alias("w"), F.sum("credits_taken").alias("c")
    )
    return (
        sums.join(wh.term_dim.select("term_sk", "term_label"), "term_sk")
        .join(wh.student_dim.select("student_sk", "student_id"), "student_sk")
        .select(
            "student_id",
            "term_label",
            gpa_of(F.col("w"), F.col("c")).alias("term_gpa"),
            F.col("c").cast("long").alias("passed_credits"),
        )
    )


def cumulative_gpa_by_term(wh: Warehouse) -> DataFrame:
    """Running GPA after each term in which the student has a graded attempt."""
    grades = wh.grade_dim.select("grade_sk", "passed")
    per_term = (
        wh.enrollment_fact.join(grades, "grade_sk")
        .groupBy("student_sk", "term_sk")
        .agg(
            F.sum(F.when(F.col("passed"), F.col("weighted_points")).otherwise(F.lit(0).cast("decimal(5,2)"))).alias("w"),
            F.sum(F.when(F.col("passed"), F.col("credits_taken")).otherwise(F.lit(0))).alias("c"),
            F.max(F.col("passed")).alias("any_passed"),
        )
        .join(wh.term_dim.select("term_sk", "term_label", "academic_year", "semester"), "term_sk")
        .join(wh.student_dim.select("student_sk", "student_id"), "student_sk")
    )
    # At most one row per student and term reaches this window.
    upto = Window.partitionBy("student_id").orderBy("academic_year", "semester", "term_label").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum_w = F.sum("w").over(upto)
    cum_c = F.sum("c").over(upto)
    passed_yet = F.max(F.col("any_passed").cast("int")).over(upto) == 1
    return per_term.select(
        "student_id",
        "term_label",
        F.when(passed_yet, gpa_of(cum_w, cum_c)).alias("cumulative_gpa"),
        cum_c.cast("long").alias("cumulative_credits"),
    )


def cohort_gpa(wh: Warehouse) -> DataFrame:
    """Entry-year cohorts compared by the mean and the pooled GPA of their students."""
    s = student_gpa_sums(wh).select(
        "entry_year", "sum_weighted", "sum_credits", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).alias("gpa")
    )
    g = s.groupBy("entry_year").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("gpa").cast("double").alias("mean_gpa"),
        F.sum("sum_weighted").alias("w"),
        F.sum("sum_credits").alias("c"),
    )
    pooled = F.when(F.col("c") != 0, F.col("w").cast("double") / F.col("c").cast("double"))
    return g.select("entry_year", "students", "mean_gpa", pooled.alias("pooled_gpa"))


def top_students_per_cohort(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k best students by GPA in each entry-year cohort.

    The rank filter lets Spark keep at most k rows per cohort in each task
    before the shuffle, so a large cohort is cut down map-side.
    """
    s = student_gpa_sums(wh).select(
        "entry_year", "student_id", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).alias("gpa")
    )
    w = Window.partitionBy("entry_year").orderBy(F.col("gpa").desc_nulls_last(), F.col("student_id"))
    return (
        s.withColumn("cohort_rank", F.row_number().over(w))
        .where(F.col("cohort_rank") <= k)
        .select("entry_year", F.col("cohort_rank").cast("int"), "student_id", "gpa")
    )


def credits_summary_per_student(wh: Warehouse) -> DataFrame:
    """Per student: attempts, credits taken and earned, credits of passed
    attempts, failed attempts and attempts whose grade is unknown."""
    f = wh.enrollment_fact.join(wh.grade_dim.select("grade_sk", "letter", "passed"), "grade_sk", "left")
    per = f.groupBy("student_sk").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("credits_taken").cast("long").alias("credits_taken"),
        F.sum("credits_earned").cast("long").alias("credits_earned"),
        F.coalesce(F.sum(F.when(F.col("passed"), F.col("credits_taken"))), F.lit(0)).cast("long").alias("passed_credits"),
        F.count_if(F.col("letter") == FAIL_LETTER).alias("failed_attempts"),
        F.count_if(F.col("letter").isNull()).alias("ungraded_attempts"),
    )
    return per.join(wh.student_dim.select("student_sk", "student_id"), "student_sk").select(
        "student_id",
        "attempts",
        "credits_taken",
        "credits_earned",
        "passed_credits",
        "failed_attempts",
        "ungraded_attempts",
    )


def course_grade_distribution(wh: Warehouse) -> DataFrame:
    """How often each letter is given per course code; null letter for
    attempts without a known grade."""
    f = wh.enrollment_fact.join(wh.course_dim.select("course_sk", "course_code"), "course_sk").join(
        wh.grade_dim.select("grade_sk", "letter"), "grade_sk", "left"
    )
    g = f.groupBy("course_code", "letter").agg(F.count(F.lit(1)).alias("attempts"))
    # After the aggregate a course has at most one row per letter.
    total = F.sum("attempts").over(Window.partitionBy("course_code"))
    return g.select("course_code", "letter", "attempts", (F.col("attempts") / total).cast("double").alias("share"))


def _course_term_facts(wh: Warehouse, graded_only: bool) -> DataFrame:
    f = wh.enrollment_fact.join(wh.course_dim.select("course_sk", "course_code"), "course_sk").join(
        wh.term_dim.select("term_sk", "term_label"), "term_sk"
    )
    if graded_only:
        f = f.join(wh.grade_dim.select("grade_sk", "letter"), "grade_sk")
    return f


def course_failure_rate_by_term(wh: Warehouse) -> DataFrame:
    g = _course_term_facts(wh, True).groupBy("course_code", "term_label").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("letter") == FAIL_LETTER).alias("failures")
    )
    return g.select("course_code", "term_label", "attempts", "failures", rate_of(F.col("failures"), F.col("attempts")).alias("failure_rate"))


def course_enrollment_by_term(wh: Warehouse) -> DataFrame:
    return _course_term_facts(wh, False).groupBy("course_code", "term_label").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("student_sk").alias("students")
    )


def active_students_by_term(wh: Warehouse) -> DataFrame:
    f = (
        wh.enrollment_fact.select("student_sk", "term_sk").distinct()
        .join(wh.student_dim.select("student_sk", "student_id", "entry_year"), "student_sk")
        .join(wh.term_dim.select("term_sk", "term_label"), "term_sk")
    )
    return f.groupBy("entry_year", "term_label").agg(F.count_distinct("student_id").alias("active_students"))


#: Facts that one task groups by student at a time.
TASK_FACTS = 1_000_000


def fact_tasks(wh: Warehouse) -> int:
    """Tasks that all facts ask for, so that no task's memory grows with the table."""
    return max(int(wh.enrollment_fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-wh.enrollment_fact.count() // TASK_FACTS))


def spread_facts(wh: Warehouse, columns: list[str]) -> DataFrame:
    """Facts that have a student, spread over ``fact_tasks`` by student."""
    return wh.enrollment_fact.where("student_sk is not null").select("student_sk", *columns).repartition(fact_tasks(wh), "student_sk")


#: Position of a term without a year: before all others.
NO_YEAR = -(1 << 30)


def _moments(wh: Warehouse) -> DataFrame:
    """Terms with ``moment``, a number that orders them by position in time and
    then by label.  The position is in its upper 32 bits."""
    terms = wh.term_dim.select("term_sk", "term_label", F.coalesce(term_index(F.col("academic_year"), F.col("semester")), F.lit(NO_YEAR)).alias("index"))
    place = F.dense_rank().over(Window.partitionBy("index").orderBy("term_label"))
    return terms.select("term_sk", "term_label", (F.shiftleft(F.col("index").cast("long"), 32) + place).alias("moment"))


def _position(moment: Column | str) -> Column:
    return F.shiftright(moment, 32)


def _timed_facts(wh: Warehouse, terms: DataFrame, grade_join: str) -> DataFrame:
    """Attempts by natural keys, the rest in numbers: minima of numbers are kept
    in hash tables, while those of strings would sort all facts."""
    grades = wh.grade_dim.select("grade_sk", "points", "passed", (F.col("letter") == FAIL_LETTER).alias("failed"))
    return (
        spread_facts(wh, ["course_sk", "term_sk", "grade_sk"]).join(wh.student_dim.select("student_sk", "student_id"), "student_sk")
        .join(wh.course_dim.select("course_sk", "course_code"), "course_sk")
        .join(terms.select("term_sk", "moment"), "term_sk")
        .join(grades, "grade_sk", grade_join)
        .select("student_id", "course_code", "moment", "points", "passed", "failed")
        .repartition(fact_tasks(wh), "student_id")
    )


def _with_label(df: DataFrame, terms: DataFrame, moment: str, name: str) -> DataFrame:
    """``df`` with the label of the term at the column ``moment``."""
    return df.join(terms.select(F.col("moment").alias(moment), F.col("term_label").alias(name)).distinct(), moment)


def repeated_attempts(wh: Warehouse) -> DataFrame:
    """Courses a student took more than once: first and last term, best points."""
    terms = _moments(wh)
    g = _timed_facts(wh, terms, "left").groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("moment").alias("first"), F.max("moment").alias("last"), F.max("points").alias("best_points")
    ).where(F.col("attempts") >= 2)
    return _with_label(_with_label(g, terms, "first", "first_term"), terms, "last", "last_term").select(
        "student_id", "course_code", "attempts", "first_term", "last_term", "best_points"
    )


def time_to_pass(wh: Warehouse) -> DataFrame:
    """For courses failed in their first term: terms until the first pass."""
    terms = _moments(wh).where(_position("moment") != NO_YEAR)
    g = _timed_facts(wh, terms, "inner").groupBy("student_id", "course_code").agg(
        F.min("moment").alias("first"),
        F.min(F.when(F.col("failed"), F.col("moment"))).alias("fail"),
        F.min(F.when(F.col("passed"), F.col("moment"))).alias("pass"),
    )
    t0, t1 = _position("first"), _position("pass")
    late = g.where((_position("fail") == t0) & (t1 > t0)).withColumn("terms_to_pass", (t1 - t0).cast("int"))
    return _with_label(_with_label(late, terms, "first", "first_term"), terms, "pass", "pass_term").select(
        "student_id", "course_code", "first_term", "pass_term", "terms_to_pass"
    )


def warehouse_reconciliation(wh: Warehouse) -> DataFrame:
    """Control totals: dimension row counts, fact count, facts without a
    grade, and the sums of the three measures."""
    zero = F.lit(0).cast("long")
    nothing = F.lit(None).cast("decimal(5,2)")
    rows = (
        wh.student_dim.select(F.lit(1).cast("long").alias("s"), zero.alias("c"), zero.alias("t"), zero.alias("f"), zero.alias("ng"), zero.alias("tk"), zero.alias("er"), nothing.alias("w"))
        .unionByName(wh.course_dim.select(zero.alias("s"), F.lit(1).cast("long").alias("c"), zero.alias("t"), zero.alias("f"), zero.alias("ng"), zero.alias("tk"), zero.alias("er"), nothing.alias("w")))
        .unionByName(wh.term_dim.select(zero.alias("s"), zero.alias("c"), F.lit(1).cast("long").alias("t"), zero.alias("f"), zero.alias("ng"), zero.alias("tk"), zero.alias("er"), nothing.alias("w")))
        .unionByName(
            wh.enrollment_fact.select(
                zero.alias("s"),
                zero.alias("c"),
                zero.alias("t"),
                F.lit(1).cast("long").alias("f"),
                F.when(F.col("grade_sk").isNull(), 1).otherwise(0).cast("long").alias("ng"),
                F.col("credits_taken").cast("long").alias("tk"),
                F.col("credits_earned").cast("long").alias("er"),
                F.col("weighted_points").alias("w"),
            )
        )
    )
    return rows.agg(
        F.coalesce(F.sum("s"), zero).alias("students"),
        F.coalesce(F.sum("c"), zero).alias("courses"),
        F.coalesce(F.sum("t"), zero).alias("terms"),
        F.coalesce(F.sum("f"), zero).alias("facts"),
        F.coalesce(F.sum("ng"), zero).alias("null_grade_facts"),
        F.coalesce(F.sum("tk"), zero).alias("sum_taken"),
        F.coalesce(F.sum("er"), zero).alias("sum_earned"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("decimal(20,2)").alias("sum_weighted"),
    )


def weighted_points_mismatch(wh: Warehouse) -> DataFrame:
    """Graded facts whose measures disagree with their grade and credits."""
    f = wh.enrollment_fact.join(wh.grade_dim.select("grade_sk", "points", "passed"), "grade_sk")
    expected = (F.col("points") * F.col("credits_taken")).try_cast("decimal(10,2)")
    earned = F.when(F.col("passed"), F.col("credits_taken")).otherwise(F.lit(0))
    bad_w = ~F.col("weighted_points").eqNullSafe(expected)
    bad_e = ~F.col("credits_earned").eqNullSafe(earned)
    reason = F.when(bad_w & bad_e, "both").when(bad_w, "weighted").when(bad_e, "earned")
    return f.select("enrollment_pk", reason.alias("reason"), expected.alias("expected_weighted"), "weighted_points").where(
        F.col("reason").isNotNull()
    )


def course_name_variants(course_dim: DataFrame) -> DataFrame:
    """Names that the failure report merges: one lower-case form with more
    than one code or more than one exact spelling."""
    g = course_dim.groupBy(F.lower("course_name").alias("folded_name")).agg(
        F.array_sort(F.collect_set("course_name")).alias("spellings"),
        F.array_sort(F.collect_set("course_code")).alias("codes"),
    )
    return g.where((F.size("spellings") > 1) | (F.size("codes") > 1))


# ---------------------------------------------------------------- SQL
# The same reports in DuckDB SQL over the stored tables, used to test the
# jobs.  Exact half-up rounding of a ratio a/b of integers is written as
# (2*S*a + b) // (2*b) / S.

_GPA_SUMS = """
  SELECT f.student_sk,
         SUM(CAST(f.weighted_points * 100 AS BIGINT)) AS a,
         SUM(CAST(f.credits_taken AS BIGINT)) * 100 AS b
  FROM enrollment_fact f JOIN grade_dim g ON f.grade_sk = g.grade_sk
  WHERE g.passed
  GROUP BY f.student_sk
"""

_GPA = "CAST(CASE WHEN b = 0 THEN NULL ELSE ((2 * 1000000 * a + b) // (2 * b)) / 1000000.0 END AS DECIMAL(12,6))"

STUDENT_GPA_SQL = f"""
WITH sums AS ({_GPA_SUMS})
SELECT s.student_id, s.student_name, {_GPA} AS gpa
FROM sums JOIN student_dim s ON s.student_sk = sums.student_sk
"""

GPA_RANKING_SQL = f"""
WITH gpa AS ({STUDENT_GPA_SQL}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY gpa DESC NULLS LAST, student_id) AS INT) AS rank,
         student_id, student_name, gpa
  FROM gpa
)
SELECT rank, student_id, student_name, gpa,
       CASE WHEN gpa IS NULL THEN NULL
            ELSE CAST(rank AS VARCHAR) || '. ' || student_name || ': ' || format('{{:.2f}}', CAST(gpa AS DOUBLE)) END AS line
FROM ranked
"""

COURSE_FAILURE_RATE_SQL = """
WITH g AS (
  SELECT min(c.course_name) AS course_name,
         SUM(CASE WHEN gr.letter = 'E' THEN 1 ELSE 0 END) AS a, COUNT(*) AS b
  FROM enrollment_fact f
  JOIN course_dim c ON f.course_sk = c.course_sk
  JOIN grade_dim gr ON f.grade_sk = gr.grade_sk
  GROUP BY lower(c.course_name)
), r AS (
  SELECT course_name, CAST(((2 * 10000 * a + b) // (2 * b)) / 10000.0 AS DECIMAL(10,4)) AS failure_rate FROM g
)
SELECT course_name, failure_rate, CAST(CAST(failure_rate * 100 AS DECIMAL(10,2)) AS VARCHAR) || '%' AS failure_pct
FROM r
"""

TERM_GPA_SQL = """
WITH sums AS (
  SELECT f.student_sk, f.term_sk,
         SUM(CAST(f.weighted_points * 100 AS BIGINT)) AS a,
         SUM(CAST(f.credits_taken AS BIGINT)) * 100 AS b
  FROM enrollment_fact f JOIN grade_dim g ON f.grade_sk = g.grade_sk
  WHERE g.passed
  GROUP BY f.student_sk, f.term_sk
)
SELECT s.student_id, t.term_label,
       CAST(CASE WHEN b = 0 THEN NULL ELSE ((2 * 1000000 * a + b) // (2 * b)) / 1000000.0 END AS DECIMAL(12,6)) AS term_gpa,
       CAST(b / 100 AS BIGINT) AS passed_credits
FROM sums JOIN student_dim s ON s.student_sk = sums.student_sk JOIN term_dim t ON t.term_sk = sums.term_sk
"""

CREDITS_SUMMARY_SQL = """
SELECT s.student_id,
       COUNT(*) AS attempts,
       CAST(SUM(f.credits_taken) AS BIGINT) AS credits_taken,
       CAST(SUM(f.credits_earned) AS BIGINT) AS credits_earned,
       CAST(COALESCE(SUM(CASE WHEN g.passed THEN f.credits_taken END), 0) AS BIGINT) AS passed_credits,
       CAST(SUM(CASE WHEN g.letter = 'E' THEN 1 ELSE 0 END) AS BIGINT) AS failed_attempts,
       CAST(SUM(CASE WHEN g.grade_sk IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ungraded_attempts
FROM enrollment_fact f
JOIN student_dim s ON s.student_sk = f.student_sk
LEFT JOIN grade_dim g ON g.grade_sk = f.grade_sk
GROUP BY s.student_id
"""

COURSE_GRADE_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT c.course_code, gr.letter, COUNT(*) AS attempts
  FROM enrollment_fact f
  JOIN course_dim c ON c.course_sk = f.course_sk
  LEFT JOIN grade_dim gr ON gr.grade_sk = f.grade_sk
  GROUP BY c.course_code, gr.letter
)
SELECT course_code, letter, attempts,
       CAST(attempts AS DOUBLE) / SUM(attempts) OVER (PARTITION BY course_code) AS share
FROM g
"""

COURSE_FAILURE_RATE_BY_TERM_SQL = """
WITH g AS (
  SELECT c.course_code, t.term_label, COUNT(*) AS attempts,
         SUM(CASE WHEN gr.letter = 'E' THEN 1 ELSE 0 END) AS failures
  FROM enrollment_fact f
  JOIN course_dim c ON c.course_sk = f.course_sk
  JOIN term_dim t ON t.term_sk = f.term_sk
  JOIN grade_dim gr ON gr.grade_sk = f.grade_sk
  GROUP BY c.course_code, t.term_label
)
SELECT course_code, term_label, attempts, CAST(failures AS BIGINT) AS failures,
       CAST(((2 * 10000 * failures + attempts) // (2 * attempts)) / 10000.0 AS DECIMAL(10,4)) AS failure_rate
FROM g
"""

COURSE_ENROLLMENT_BY_TERM_SQL = """
SELECT c.course_code, t.term_label, COUNT(*) AS attempts, COUNT(DISTINCT f.student_sk) AS students
FROM enrollment_fact f
JOIN course_dim c ON c.course_sk = f.course_sk
JOIN term_dim t ON t.term_sk = f.term_sk
GROUP BY c.course_code, t.term_label
"""

ACTIVE_STUDENTS_BY_TERM_SQL = """
SELECT s.entry_year, t.term_label, COUNT(DISTINCT s.student_id) AS active_students
FROM enrollment_fact f
JOIN student_dim s ON s.student_sk = f.student_sk
JOIN term_dim t ON t.term_sk = f.term_sk
GROUP BY s.entry_year, t.term_label
"""

WAREHOUSE_RECONCILIATION_SQL = """
SELECT (SELECT COUNT(*) FROM student_dim) AS students,
       (SELECT COUNT(*) FROM course_dim) AS courses,
       (SELECT COUNT(*) FROM term_dim) AS terms,
       (SELECT COUNT(*) FROM enrollment_fact) AS facts,
       (SELECT COUNT(*) FROM enrollment_fact WHERE grade_sk IS NULL) AS null_grade_facts,
       (SELECT CAST(COALESCE(SUM(credits_taken), 0) AS BIGINT) FROM enrollment_fact) AS sum_taken,
       (SELECT CAST(COALESCE(SUM(credits_earned), 0) AS BIGINT) FROM enrollment_fact) AS sum_earned,
       (SELECT CAST(COALESCE(SUM(weighted_points), 0) AS DECIMAL(20,2)) FROM enrollment_fact) AS sum_weighted
"""

WEIGHTED_POINTS_MISMATCH_SQL = """
WITH f AS (
  SELECT f.enrollment_pk, f.weighted_points, f.credits_earned, f.credits_taken,
         CAST(g.points * f.credits_taken AS DECIMAL(10,2)) AS expected_weighted,
         CASE WHEN g.passed THEN f.credits_taken ELSE 0 END AS expected_earned
  FROM enrollment_fact f JOIN grade_dim g ON g.grade_sk = f.grade_sk
)
SELECT enrollment_pk,
       CASE WHEN weighted_points IS DISTINCT FROM expected_weighted AND credits_earned IS DISTINCT FROM expected_earned THEN 'both'
            WHEN weighted_points IS DISTINCT FROM expected_weighted THEN 'weighted'
            ELSE 'earned' END AS reason,
       expected_weighted, weighted_points
FROM f
WHERE weighted_points IS DISTINCT FROM expected_weighted OR credits_earned IS DISTINCT FROM expected_earned
"""

_TIMED = """
  SELECT s.student_id, c.course_code, t.term_label,
         t.academic_year * 2 + CASE WHEN t.semester = 'Genap' THEN 1 ELSE 0 END AS term_index,
         g.points, g.letter, g.passed
  FROM enrollment_fact f
  JOIN student_dim s ON s.student_sk = f.student_sk
  JOIN course_dim c ON c.course_sk = f.course_sk
  JOIN term_dim t ON t.term_sk = f.term_sk
"""

REPEATED_ATTEMPTS_SQL = f"""
WITH f AS ({_TIMED} LEFT JOIN grade_dim g ON g.grade_sk = f.grade_sk)
SELECT student_id, course_code, COUNT(*) AS attempts,
       arg_min(term_label, (term_index, term_label)) AS first_term,
       arg_max(term_label, (term_index, term_label)) AS last_term,
       max(points) AS best_points
FROM f GROUP BY student_id, course_code HAVING COUNT(*) >= 2
"""

TIME_TO_PASS_SQL = f"""
WITH f AS ({_TIMED} JOIN grade_dim g ON g.grade_sk = f.grade_sk),
first AS (SELECT student_id, course_code, min(term_index) AS t0 FROM f GROUP BY student_id, course_code),
flags AS (
  SELECT f.student_id, f.course_code, fi.t0,
         bool_or(f.term_index = fi.t0 AND f.letter = 'E') AS first_fail,
         bool_or(f.term_index = fi.t0 AND f.passed) AS first_pass,
         min(CASE WHEN f.term_index > fi.t0 AND f.passed THEN f.term_index END) AS t1
  FROM f JOIN first fi USING (student_id, course_code)
  GROUP BY f.student_id, f.course_code, fi.t0
)
SELECT fl.student_id, fl.course_code,
       (SELECT min(term_label) FROM f WHERE f.student_id = fl.student_id AND f.course_code = fl.course_code AND f.term_index = fl.t0) AS first_term,
       (SELECT min(term_label) FROM f WHERE f.student_id = fl.student_id AND f.course_code = fl.course_code AND f.term_index = fl.t1 AND f.passed) AS pass_term,
       CAST(t1 - t0 AS INT) AS terms_to_pass
FROM flags fl
WHERE first_fail AND NOT first_pass AND t1 IS NOT NULL
"""

_TRANSCRIPT = """
  SELECT s.student_id, s.student_name,
         CAST(row_number() OVER (PARTITION BY s.student_id
                                 ORDER BY t.academic_year NULLS FIRST, t.semester NULLS FIRST, c.course_code NULLS FIRST,
                                          f.enrollment_pk) AS INT) AS position,
         t.term_label, c.course_name, c.credits, g.letter, f.weighted_points
  FROM enrollment_fact f
  JOIN student_dim s ON s.student_sk = f.student_sk
  JOIN term_dim t ON t.term_sk = f.term_sk
  JOIN course_dim c ON c.course_sk = f.course_sk
  JOIN grade_dim g ON g.grade_sk = f.grade_sk
"""

ALL_TRANSCRIPTS_SQL = _TRANSCRIPT

TOP_STUDENT_TRANSCRIPT_SQL = f"""
WITH ranking AS ({GPA_RANKING_SQL}), rows AS ({_TRANSCRIPT})
SELECT rows.* FROM rows JOIN ranking ON ranking.student_id = rows.student_id AND ranking.rank = 1
"""

COURSE_NAME_VARIANTS_SQL = """
SELECT lower(course_name) AS folded_name,
       list_sort(list(DISTINCT course_name)) AS spellings,
       list_sort(list(DISTINCT course_code)) AS codes
FROM course_dim
GROUP BY lower(course_name)
HAVING COUNT(DISTINCT course_name) > 1 OR COUNT(DISTINCT course_code) > 1
"""

COHORT_GPA_SQL = f"""
WITH sums AS ({_GPA_SUMS}),
per AS (
  SELECT s.entry_year, a, b, {_GPA} AS gpa
  FROM sums JOIN student_dim s ON s.student_sk = sums.student_sk
)
SELECT entry_year, COUNT(*) AS students, CAST(AVG(gpa) AS DOUBLE) AS mean_gpa,
       CASE WHEN SUM(b) = 0 THEN NULL ELSE CAST(SUM(a) AS DOUBLE) / CAST(SUM(b) AS DOUBLE) END AS pooled_gpa
FROM per GROUP BY entry_year
"""

TOP_STUDENTS_PER_COHORT_SQL = f"""
WITH sums AS ({_GPA_SUMS}),
per AS (
  SELECT s.entry_year, s.student_id, {_GPA} AS gpa
  FROM sums JOIN student_dim s ON s.student_sk = sums.student_sk
),
ranked AS (
  SELECT entry_year,
         CAST(row_number() OVER (PARTITION BY entry_year ORDER BY gpa DESC NULLS LAST, student_id) AS INT) AS cohort_rank,
         student_id, gpa
  FROM per
)
SELECT * FROM ranked WHERE cohort_rank <= 10
"""

CUMULATIVE_GPA_BY_TERM_SQL = """
WITH per AS (
  SELECT s.student_id, t.term_label, t.academic_year, t.semester,
         SUM(CASE WHEN g.passed THEN CAST(f.weighted_points * 100 AS BIGINT) ELSE 0 END) AS a,
         SUM(CASE WHEN g.passed THEN f.credits_taken ELSE 0 END) AS c,
         bool_or(g.passed) AS any_passed
  FROM enrollment_fact f
  JOIN student_dim s ON s.student_sk = f.student_sk
  JOIN term_dim t ON t.term_sk = f.term_sk
  JOIN grade_dim g ON g.grade_sk = f.grade_sk
  GROUP BY s.student_id, t.term_label, t.academic_year, t.semester
), run AS (
  SELECT student_id, term_label,
         SUM(a) OVER w AS a, SUM(c) OVER w * 100 AS b, SUM(c) OVER w AS c,
         bool_or(any_passed) OVER w AS passed_yet
  FROM per
  WINDOW w AS (PARTITION BY student_id ORDER BY academic_year NULLS FIRST, semester NULLS FIRST, term_label
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT student_id, term_label,
       CAST(CASE WHEN NOT passed_yet OR b = 0 THEN NULL ELSE ((2 * 1000000 * a + b) // (2 * b)) / 1000000.0 END AS DECIMAL(12,6)) AS cumulative_gpa,
       CAST(c AS BIGINT) AS cumulative_credits
FROM run
"""
