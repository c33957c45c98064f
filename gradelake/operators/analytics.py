"""Approximate and sampled views for dashboards and audits.

These trade exactness for a single pass with small partial state: sketches
merge map-side, so no step holds a course's or the table's full set of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.numeric import gpa_of
from gradelake.operators.reports import student_gpa_sums
from gradelake.sources.warehouse import Warehouse

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
# Theta sketches keep every hash below 2**lg_k entries, so counts under that
# size are exact; above it the relative error is about 1/sqrt(2**lg_k).
THETA_LG_K = 12


def approx_distinct_students_per_course(wh: Warehouse) -> DataFrame:
    f = wh.enrollment_fact.where(F.col("student_sk").isNotNull()).join(
        wh.course_dim.select("course_sk", "course_code"), "course_sk"
    )
    g = f.groupBy("course_code").agg(F.theta_sketch_agg("student_sk", THETA_LG_K).alias("sketch"))
    return g.select("course_code", F.theta_sketch_estimate("sketch").cast("long").alias("students"))


def approx_gpa_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Deciles of the non-null student GPAs, rank error at most 1/accuracy."""
    gpa = student_gpa_sums(wh).select(gpa_of(F.col("sum_weighted"), F.col("sum_credits")).cast("double").alias("gpa"))
    q = gpa.where(F.col("gpa").isNotNull()).agg(
        F.percentile_approx("gpa", F.array(*[F.lit(x) for x in DECILES]), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in DECILES]).alias("q"), F.col("v").alias("gpa"))
    return q.select(F.explode(pairs).alias("p")).select(F.col("p.q").cast("double").alias("q"), F.col("p.gpa").cast("double").alias("gpa"))


def audit_sample(student_dim: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Each student is drawn independently with probability ``fraction``.

    The draw is a hash of the seed and the student id mapped to [0, 1), so the
    same seed and table give the same sample however the table is split into
    partitions or files, and every entry-year stratum is sampled at the same
    rate.
    """
    u = (F.xxhash64(F.lit(seed), F.col("student_id")).bitwiseAND((1 << 53) - 1).cast("double")) / float(1 << 53)
    return student_dim.where(u < fraction).select("student_id", "entry_year")
