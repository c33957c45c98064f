"""Models fitted on the stored grades.

The heavy passes (per-student and per-course sums over all facts) are Spark
aggregations.  Only vectors indexed by course, whose length is bounded by the
course dimension and checked before they are collected, live on the Spark
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.numeric import gpa_of
from gradelake.operators.reports import FAIL_LETTER, spread_facts, student_gpa_sums, term_index
from gradelake.session import checkpoint_dir
from gradelake.sources.tables import stored
from gradelake.sources.warehouse import Warehouse

# Largest course vector kept on the Spark driver.
MAX_COURSES = 2_000_000


def _graded_facts(wh: Warehouse) -> DataFrame:
    return (
        wh.enrollment_fact.join(wh.student_dim.select("student_sk"), "student_sk")
        .join(wh.course_dim.select("course_sk", "course_code"), "course_sk")
        .join(wh.grade_dim.select("grade_sk", "points"), "grade_sk")
        .select("student_sk", "course_code", F.col("points").cast("double").alias("p"))
    )


def course_difficulty(wh: Warehouse, reg: float = 1.0, tol: float = 1e-11, max_iter: int = 500) -> DataFrame:
    """Ability a (per student) and difficulty d (per course) minimising
    Σ (points - a + d)² + reg·(Σa² + Σd²) over graded facts.

    Students are eliminated exactly (a_s = (P_s + Σ d)/(n_s + reg)), leaving a
    symmetric positive definite system in d that preconditioned conjugate
    gradients solves.  Each product with that system is one pass over the
    facts: sum d per student, scale, then sum per course.
    """
    spark = wh.student_dim.sparkSession
    checkpoint_dir(spark)
    facts = _graded_facts(wh)
    per_student = facts.groupBy("student_sk").agg(F.count(F.lit(1)).alias("n_s"), F.sum("p").alias("P_s"))
    f = (
        facts.join(per_student, "student_sk")
        .select("student_sk", "course_code", "p", (F.lit(1.0) / (F.col("n_s") + reg)).alias("w"), "P_s")
        .checkpoint(eager=True)
    )
    pairs = f.groupBy("student_sk", "course_code").agg(F.count(F.lit(1)).alias("k"), F.first("w").alias("w"))
    course_stats = (
        f.groupBy("course_code")
        .agg(
            F.count(F.lit(1)).alias("n_c"),
            F.sum("p").alias("Q_c"),
            F.sum(F.col("P_s") * F.col("w")).alias("PW_c"),
        )
        .join(pairs.groupBy("course_code").agg(F.sum(F.col("k") * F.col("k") * F.col("w")).alias("kkw")), "course_code")
    )
    if course_stats.count() > MAX_COURSES:
        raise ValueError("too many courses to keep the difficulty vector on the Spark driver")
    stats = course_stats.orderBy("course_code").collect()
    codes = [r.course_code for r in stats]
    index = {c: i for i, c in enumerate(codes)}
    n_c = np.array([r.n_c for r in stats], dtype=float)
    rhs = np.array([r.PW_c - r.Q_c for r in stats], dtype=float)
    diag = (n_c + reg) - np.array([r.kkw for r in stats], dtype=float)

    def matvec(d: np.ndarray) -> np.ndarray:
        vec = spark.createDataFrame(list(zip(codes, d.tolist())), "course_code string, d double")
        t = f.join(F.broadcast(vec), "course_code").groupBy("student_sk").agg(
            (F.sum("d") * F.first("w")).alias("u")
        )
        v = f.select("student_sk", "course_code").join(t, "student_sk").groupBy("course_code").agg(F.sum("u").alias("v"))
        out = np.zeros(len(codes))
        for r in v.collect():
            out[index[r.course_code]] = r.v
        return (n_c + reg) * d - out

    d = np.zeros(len(codes))
    r = rhs.copy()
    z = r / diag
    p = z.copy()
    rz = float(r @ z)
    norm0 = float(np.linalg.norm(rhs)) or 1.0
    for _ in range(max_iter):
        if float(np.linalg.norm(r)) <= tol * norm0:
            break
        q = matvec(p)
        alpha = rz / float(p @ q)
        d += alpha * p
        r -= alpha * q
        z = r / diag
        rz_new = float(r @ z)
        p = z + (rz_new / rz) * p
        rz = rz_new
    rows = [(c, float(x), int(n)) for c, x, n in zip(codes, d, n_c)]
    return spark.createDataFrame(rows, "course_code string, difficulty double, attempts bigint")


# ---------------------------------------------------------------- failure risk

TARGET_TERM = "Genap 2024/2025"


def _attempts(wh: Warehouse) -> DataFrame:
    return (
        spread_facts(wh, ["enrollment_pk", "course_sk", "term_sk", "grade_sk", "credits_taken", "weighted_points"]).join(wh.student_dim.select("student_sk", "student_id"), "student_sk")
        .join(wh.course_dim.select("course_sk", "course_code"), "course_sk")
        .join(wh.term_dim.select("term_sk", "term_label", "academic_year", "semester"), "term_sk")
        .join(wh.grade_dim.select("grade_sk", "letter", "points", "passed"), "grade_sk")
        .withColumn("t", term_index(F.col("academic_year"), F.col("semester")))
        .withColumn("fail", (F.col("letter") == FAIL_LETTER).cast("double"))
        .withColumn("pts", F.col("points").cast("double"))
    )


def _prior(per_term: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Running sums over a key's earlier terms only (this term excluded).
    ``per_term`` holds one row per key and term, so each window is short."""
    w = Window.partitionBy(key).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    return per_term.select(key, "t", *[F.coalesce(F.sum(c).over(w), F.lit(0.0)).alias(f"prior_{c}") for c in cols])


def risk_features(wh: Warehouse) -> DataFrame:
    """Per graded attempt: label and features from strictly earlier terms.

    A student's attempts are few and already lie in one task, so windows look
    back over them; courses are first reduced to one row per term."""
    a = _attempts(wh).where("t is not null")
    c_term = a.groupBy("course_code", "t").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("fail").alias("e"))
    cp = _prior(c_term, "course_code", ["n", "e"]).withColumnsRenamed({"prior_n": "c_n", "prior_e": "c_e"})
    before = Window.partitionBy("student_sk").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    sums = {"prior_n": F.count(F.lit(1)).over(before).cast("double")}
    sums |= {f"prior_{name}": F.coalesce(F.sum(c).over(before), F.lit(0.0)) for name, c in (("e", "fail"), ("pt", "pts"))}
    first = F.min("t").over(Window.partitionBy("student_sk", "course_code"))
    j = a.withColumns(sums).withColumn("t_first", first).join(cp, ["course_code", "t"])
    # Smoothed rates: a new student or course starts at the overall prior.
    return j.select(
        "enrollment_pk",
        "student_id",
        "course_code",
        "term_label",
        "t",
        F.col("fail").alias("label"),
        ((F.col("prior_e") + 1.0) / (F.col("prior_n") + 10.0)).alias("student_fail_rate"),
        ((F.col("prior_pt") + 3.0) / (F.col("prior_n") + 1.0)).alias("student_mean_points"),
        F.log1p("prior_n").alias("student_attempts"),
        ((F.col("c_e") + 1.0) / (F.col("c_n") + 10.0)).alias("course_fail_rate"),
        (F.col("t_first") < F.col("t")).cast("double").alias("retake"),
    )


RISK_FEATURES = ["student_fail_rate", "student_mean_points", "student_attempts", "course_fail_rate", "retake"]


def failure_risk(wh: Warehouse, target_term: str = TARGET_TERM) -> DataFrame:
    """Probability that each graded attempt of ``target_term`` fails, from a
    logistic regression trained on all earlier attempts."""
    feats = stored(risk_features(wh), "risk-features")
    target = wh.term_dim.where(F.col("term_label") == target_term).select(
        term_index(F.col("academic_year"), F.col("semester")).alias("t_target")
    )
    t_target = target.first()
    if t_target is None:
        return feats.limit(0).select("enrollment_pk", "student_id", "course_code", F.lit(0.0).alias("probability"))
    tt = t_target.t_target
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4)
    model = Pipeline(stages=[assembler, lr]).fit(feats.where(F.col("t") < tt))
    scored = model.transform(feats.where(F.col("term_label") == target_term))
    return scored.select(
        "enrollment_pk",
        "student_id",
        "course_code",
        vector_to_array("probability")[1].alias("probability"),
    )


# ---------------------------------------------------------------- GPA forecast

def first_year_features(wh: Warehouse) -> DataFrame:
    """Per student: grades of the first two terms of attendance."""
    a = _attempts(wh).select("student_sk", "student_id", "t", "pts", "fail", "passed", "credits_taken", "weighted_points")
    first = a.groupBy("student_sk").agg(F.min("t").alias("t0"), F.countDistinct("t").alias("terms"))
    y1 = a.join(first, "student_sk").where(F.col("t") <= F.col("t0") + 1)
    return y1.groupBy("student_sk", "student_id", "terms").agg(
        F.avg("pts").alias("y1_mean_points"),
        F.sum("fail").alias("y1_failures"),
        F.count(F.lit(1)).cast("double").alias("y1_attempts"),
        F.sum(F.when(F.col("passed"), F.col("weighted_points")).otherwise(0)).cast("double").alias("y1_w"),
        F.sum(F.when(F.col("passed"), F.col("credits_taken")).otherwise(0)).cast("double").alias("y1_c"),
    ).select(
        "student_sk",
        "student_id",
        "terms",
        "y1_mean_points",
        "y1_failures",
        "y1_attempts",
        F.when(F.col("y1_c") > 0, F.col("y1_w") / F.col("y1_c")).otherwise(F.col("y1_mean_points")).alias("y1_gpa"),
    )


FORECAST_FEATURES = ["y1_gpa", "y1_mean_points", "y1_failures", "y1_attempts"]


def gpa_forecast(wh: Warehouse, min_terms: int = 6) -> DataFrame:
    """Forecast of each student's final GPA from the first year of grades.

    A linear regression is trained on students with at least ``min_terms``
    terms of grades, whose current GPA stands in for the final one, and
    applied to every student with first-year grades.
    """
    feats = first_year_features(wh)
    gpa = student_gpa_sums(wh).select(
        "student_sk", gpa_of(F.col("sum_weighted"), F.col("sum_credits")).cast("double").alias("gpa")
    )
    data = feats.join(gpa, "student_sk", "left")
    train = data.where((F.col("terms") >= min_terms) & F.col("gpa").isNotNull())
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="gpa", regParam=1e-3)
    model = Pipeline(stages=[assembler, reg]).fit(train)
    out = model.transform(data)
    return out.select(
        "student_id",
        F.col("y1_gpa").alias("first_year_gpa"),
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(4.0)).alias("forecast_gpa"),
        F.col("gpa").alias("current_gpa"),
        F.col("terms").cast("int").alias("terms"),
    )


# ---------------------------------------------------------------- profiles

def grade_profiles(wh: Warehouse) -> tuple[DataFrame, list[str]]:
    """Mean grade points per student in each course group (the two-letter
    prefix of the course code); groups a student never took are 0."""
    courses = wh.course_dim.select("course_sk", F.substring("course_code", 1, 2).alias("grp"))
    a = (
        spread_facts(wh, ["course_sk", "term_sk", "grade_sk"]).join(courses, "course_sk").join(wh.term_dim.select("term_sk"), "term_sk")
        .join(wh.grade_dim.select("grade_sk", F.col("points").cast("double").alias("pts")), "grade_sk")
    )
    # Two capital letters: at most 676 groups.
    taken = courses.join(wh.enrollment_fact.select("course_sk").distinct(), "course_sk", "left_semi")
    groups = sorted(r.grp for r in taken.where("grp is not null").select("grp").distinct().collect())
    means = a.groupBy("student_sk").pivot("grp", groups).agg(F.avg("pts")).fillna(0.0, subset=groups)
    return means.join(wh.student_dim.select("student_sk", "student_id"), "student_sk"), groups


def student_profile_clusters(wh: Warehouse, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means clusters of students' grade profiles over course groups."""
    prof, groups = grade_profiles(wh)
    prof = stored(prof, "profiles")  # read again by every step of the fit
    assembler = VectorAssembler(inputCols=groups, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    return model.transform(prof).select("student_id", F.col("cluster").cast("int").alias("cluster"))
