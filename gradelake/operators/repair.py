"""Repair of a stored warehouse that breaks its own key rules.

Repeated dimension rows and facts are merged as loads would have left them;
facts that point nowhere are set aside with the keys that matched nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake import schemas as S
from gradelake.operators.upsert import MEASURES, TRIPLE
from gradelake.sources.tables import stored
from gradelake.sources.warehouse import Warehouse, in_buckets

#: What makes a dimension row unique, beside its surrogate key.
NATURAL = {"student_dim": "student_id", "course_dim": "course_code", "term_dim": "term_label", "grade_dim": "letter"}


def merged_dimension(dim: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The dimension with one row per natural key, the one with the smallest
    surrogate key, and a table (old key, ``kept`` key) of all surrogate keys.
    Rows without a natural key stay as they are."""
    columns = S.WAREHOUSE_TABLES[name].fieldNames()
    key, natural = columns[0], NATURAL[name]
    # Rows that share a surrogate key can't be told apart by facts: one stays.
    rows = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(natural, *[c for c in columns[1:] if c != natural])).alias("row")).select(key, "row.*")
    alone = F.when(F.col(natural).isNull(), F.col(key))
    firsts = rows.groupBy(natural, alone.alias("_alone")).agg(F.min(key).alias("kept"))
    placed = stored(
        rows.withColumn("_alone", alone).alias("r")
        .join(firsts.alias("f"), F.col(f"r.{natural}").eqNullSafe(F.col(f"f.{natural}")) & F.col("r._alone").eqNullSafe(F.col("f._alone")))
        .select("r.*", "kept").drop("_alone"),
        "repair-keys",
    )
    return placed.where(F.col(key) == F.col("kept")).select(*columns), placed.select(key, "kept")


def _one_per_key(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts with one row per ``enrollment_pk``, the smallest, and the others,
    without exact copies of the row kept."""
    key, *rest = facts.columns
    repeated = stored(facts.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated-facts")
    twice = facts.join(repeated, key).select(key, F.struct(*rest).alias("row"))
    first = twice.groupBy(key).agg(F.min("row").alias("first"))
    others = twice.join(first, key).where(~F.col("row").eqNullSafe(F.col("first"))).select(key, "row.*").distinct()
    return facts.join(repeated, key, "left_anti").unionByName(first.select(key, "first.*")), others


def repair(wh: Warehouse, buckets: int | None = None) -> tuple[Warehouse, DataFrame]:
    """The warehouse with all key rules kept, and the facts set aside.

    Dimension rows alike in their natural key become one, and facts follow it.
    A fact set aside has the names of its key columns that match nothing in
    ``unmatched``.  Facts of one student, course and term become one: key and
    grade of the first, measures of the last, as repeated loads leave them.
    Facts with a null key are legal and stay.

    With ``buckets``, facts are merged where they will be written: they lie in that
    many, named in the column ``bucket``.
    """
    dims, facts, columns = {}, wh.enrollment_fact, S.ENROLLMENT_FACT.fieldNames()
    facts, others = _one_per_key(facts.select(*columns))
    unmatched = []
    for name in NATURAL:
        key = S.WAREHOUSE_TABLES[name].fieldNames()[0]
        dims[name], keys = merged_dimension(getattr(wh, name), name)
        facts = facts.join(keys.withColumnRenamed("kept", f"_{key}"), key, "left")
        unmatched.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.lit(key)))
    judged = stored(facts.withColumn("unmatched", F.array_compact(F.array(*unmatched))), "judged-facts")
    aside = judged.where(F.size("unmatched") > 0).select(*columns, "unmatched").unionByName(
        others.withColumn("unmatched", F.array(F.lit("enrollment_pk")))
    )
    kept = judged.where(F.size("unmatched") == 0).withColumns({k: F.col(f"_{k}") for k in (*TRIPLE, "grade_sk")}).select(*columns)
    place = [] if buckets is None else ["bucket"]
    if place:
        kept = in_buckets(kept, "enrollment_fact", buckets)

    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in TRIPLE])
    merged = kept.where(whole).groupBy(*place, *TRIPLE).agg(
        F.min("enrollment_pk").alias("first"),
        F.min_by("grade_sk", "enrollment_pk").alias("grade_sk"),
        *[F.max_by(m, "enrollment_pk").alias(m) for m in MEASURES],
    ).withColumnRenamed("first", "enrollment_pk")
    return Warehouse(**dims, enrollment_fact=kept.where(~whole).unionByName(merged.select(*columns, *place))), aside


def _kept_keys_sql(name: str) -> str:
    key, natural = S.WAREHOUSE_TABLES[name].fieldNames()[0], NATURAL[name]
    return f"(SELECT {key} AS old, min({key}) OVER (PARTITION BY {natural}, CASE WHEN {natural} IS NULL THEN {key} END) AS kept FROM {name})"


REPAIRED_FACTS_SQL = f"""
WITH f AS (
  SELECT enrollment_pk, s.kept AS student_sk, c.kept AS course_sk, t.kept AS term_sk, g.kept AS grade_sk,
         credits_taken, credits_earned, weighted_points
  FROM enrollment_fact e
  LEFT JOIN {_kept_keys_sql("student_dim")} s ON s.old = e.student_sk
  LEFT JOIN {_kept_keys_sql("course_dim")} c ON c.old = e.course_sk
  LEFT JOIN {_kept_keys_sql("term_dim")} t ON t.old = e.term_sk
  LEFT JOIN {_kept_keys_sql("grade_dim")} g ON g.old = e.grade_sk
  WHERE (e.student_sk IS NULL OR s.kept IS NOT NULL) AND (e.course_sk IS NULL OR c.kept IS NOT NULL)
    AND (e.term_sk IS NULL OR t.kept IS NOT NULL) AND (e.grade_sk IS NULL OR g.kept IS NOT NULL)
), w AS (
  SELECT *, student_sk IS NULL OR course_sk IS NULL OR term_sk IS NULL AS loose,
         row_number() OVER (PARTITION BY student_sk, course_sk, term_sk ORDER BY enrollment_pk) AS n,
         last_value(struct_pack(a := credits_taken, b := credits_earned, c := weighted_points)) OVER (
           PARTITION BY student_sk, course_sk, term_sk ORDER BY enrollment_pk
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS m
  FROM f
)
SELECT enrollment_pk, student_sk, course_sk, term_sk, grade_sk,
       CASE WHEN loose THEN credits_taken ELSE m.a END AS credits_taken,
       CASE WHEN loose THEN credits_earned ELSE m.b END AS credits_earned,
       CASE WHEN loose THEN weighted_points ELSE m.c END AS weighted_points
FROM w WHERE loose OR n = 1
"""
