"""Schema rules of the relational store, checked over stored tables.

Every check is a filter or an aggregation; nothing is collected.  The column
rules come from ``gradelake.schemas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake import schemas as S
from gradelake.sources.tables import stored
from gradelake.sources.warehouse import Warehouse

RULE_COLUMNS = "table_name string, row_key string, column_name string, rule string"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_columns(wh: Warehouse) -> DataFrame:
    """One row per (table, row, column, rule) broken: not_null, max_length
    (characters) or range (32-bit ints, decimal magnitudes)."""
    frames = []
    for table, df in wh.tables().items():
        key = S.WAREHOUSE_TABLES[table].fieldNames()[0]
        checks = []
        for col in S.NOT_NULL[table]:
            checks.append((col, "not_null", F.col(col).isNull()))
        for col, limit in S.MAX_LENGTH[table].items():
            checks.append((col, "max_length", F.length(col) > limit))
        for col in S.INT_COLUMNS[table]:
            checks.append((col, "range", (F.col(col) < S.INT_MIN) | (F.col(col) > S.INT_MAX)))
        for col, limit in S.DECIMAL_LIMITS.get(table, {}).items():
            checks.append((col, "range", F.abs(F.col(col)) > F.lit(limit).cast("decimal(38,2)")))
        flags = F.array(
            *[F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"))) for col, rule, cond in checks]
        )
        broken = df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array_compact(flags)).alias("b"))
        frames.append(broken.select(F.lit(table).alias("table_name"), "row_key", "b.column_name", "b.rule"))
    return _union(frames)


#: Column sets of the fact table that its key rules count.
FACT_KEYS = [["enrollment_pk"], ["student_sk", "course_sk", "term_sk"], ["student_sk"], ["course_sk"], ["term_sk"], ["grade_sk"]]


def _fact_key_counts(facts: DataFrame) -> DataFrame:
    """(column_name, key_value, rows) of every non-null key of the fact table:
    grouping sets count all of them in one scan.  Keys of the facts themselves
    are only kept when they repeat."""
    columns = ["enrollment_pk", "student_sk", "course_sk", "term_sk", "grade_sk"]
    counted = facts.groupingSets([[F.col(c) for c in k] for k in FACT_KEYS], *columns).agg(F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("rows"))
    key = F.lit(None)
    for i, k in enumerate(FACT_KEYS):
        left_out = sum(1 << (len(columns) - 1 - at) for at, c in enumerate(columns) if c not in k)
        wanted = F.lit(i >= 2) | (F.col("rows") > 1)
        for c in k:
            wanted = wanted & F.col(c).isNotNull()
        key = F.when((F.col("left_out") == left_out) & wanted, F.struct(F.lit(",".join(k)).alias("column_name"), F.concat_ws(",", *k).alias("key_value"))).otherwise(key)
    return stored(counted.select(key.alias("k"), "rows").where(F.col("k").isNotNull()).select("k.*", "rows"), "fact-keys")


def check_keys(wh: Warehouse) -> DataFrame:
    """Primary, unique and foreign key violations, one row per key value."""
    frames = []

    def repeated(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
        g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        return g.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key_value"), "rows")

    unique = {"student_dim": "student_id", "course_dim": "course_code", "term_dim": "term_label", "grade_dim": "letter"}
    for table, column in unique.items():
        dim = getattr(wh, table)
        frames.append(repeated(dim, table, "primary_key", S.WAREHOUSE_TABLES[table].fieldNames()[0]))
        frames.append(repeated(dim, table, "unique", column))

    counts = _fact_key_counts(wh.enrollment_fact)
    own = {",".join(k): rule for k, rule in zip(FACT_KEYS, ("primary_key", "unique"))}
    for column, rule in own.items():
        frames.append(counts.where(F.col("column_name") == column).select(F.lit("enrollment_fact").alias("table_name"), F.lit(rule).alias("rule"), "column_name", "key_value", "rows"))
    dims = {"student_sk": wh.student_dim, "course_sk": wh.course_dim, "term_sk": wh.term_dim, "grade_sk": wh.grade_dim}
    known = _union([dim.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c, dim in dims.items()])
    dangling = counts.where(F.col("column_name").isin(*dims)).join(known, ["column_name", "key_value"], "left_anti")
    frames.append(dangling.select(F.lit("enrollment_fact").alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name", "key_value", "rows"))
    return _union(frames)
