"""The five-table star schema: reading, seeding and versioned writing.

A load never overwrites the tables it reads.  It writes under a new folder and
puts a manifest there last; a folder without a manifest is an unfinished load and
is never read as a warehouse.

Students and facts, the tables that grow, lie in buckets by a hash of the student.
A load writes only the buckets that its batch touches.  The manifest names the
folder of every bucket, so the others stay where an earlier load left them: keep
those folders, or copy the warehouse with ``write_warehouse``.  Each bucket of
facts has its students' GPA sums beside it, so rankings need not read the facts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradelake import schemas as S
from gradelake.operators.numbering import number_rows
from gradelake.sources.tables import read_table

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, bucket int, path string, max_key long, buckets int"
#: The column that decides a row's bucket.
BUCKET_COLUMN = {"student_dim": "student_id", "enrollment_fact": "student_sk", "student_sums": "student_sk"}
SCHEMAS = {**S.WAREHOUSE_TABLES, "student_sums": S.STUDENT_SUMS}
#: A new warehouse has at least this many buckets, of about this many rows at most:
#: one task sorts a bucket in memory.
LEAST_BUCKETS, BUCKET_ROWS = 16, 1_000_000
#: Where a merge leaves new facts until they have keys; no bucket of the warehouse.
NEW_ROWS = -1


class Bucket(NamedTuple):
    path: str
    max_key: int


@dataclass(frozen=True)
class Buckets:
    """The buckets of one table; those without rows are missing."""

    count: int
    found: dict[int, Bucket] = field(default_factory=dict)

    def max_key(self) -> int:
        return max((b.max_key for b in self.found.values()), default=0)


@dataclass(frozen=True)
class Warehouse:
    student_dim: DataFrame
    course_dim: DataFrame
    term_dim: DataFrame
    grade_dim: DataFrame
    enrollment_fact: DataFrame
    student_sums: DataFrame | None = None
    buckets: dict[str, Buckets] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.WAREHOUSE_TABLES}

    def max_key(self, name: str) -> int:
        """The largest surrogate key of a table, 0 for an empty one."""
        if name in self.buckets:
            return self.buckets[name].max_key()
        return getattr(self, name).agg(F.max(S.WAREHOUSE_TABLES[name].fieldNames()[0])).first()[0] or 0


def read_stored(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse that a load committed under ``folder``, the last one of the
    ingest runs there, or else the snapshot stored as ``<folder>/<table>.parquet``."""
    base = folder.rstrip("/")
    for loaded in (f"{base}/warehouse", *(f"{base}/run={n}/load/warehouse" for n in reversed(_numbers(spark, base, "run=")))):
        if is_committed(spark, loaded):
            return read_written(spark, loaded)
    return Warehouse(
        **{name: read_table(spark, folder, name, schema) for name, schema in S.WAREHOUSE_TABLES.items()}
    )


def grade_scale(spark: SparkSession) -> DataFrame:
    """The seeded seven-row grade scale, keys 1 to 7."""
    rows = [(i + 1, letter, Decimal(points), passed) for i, (letter, points, passed) in enumerate(S.GRADE_SCALE)]
    return spark.createDataFrame(rows, S.GRADE_DIM)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Empty tables with the seeded grade scale, as a fresh warehouse starts."""
    def empty(schema):
        return spark.createDataFrame([], schema)

    return Warehouse(
        student_dim=empty(S.STUDENT_DIM),
        course_dim=empty(S.COURSE_DIM),
        term_dim=empty(S.TERM_DIM),
        grade_dim=grade_scale(spark),
        enrollment_fact=empty(S.ENROLLMENT_FACT),
    )


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers n of all subfolders named ``<prefix>n``, in order."""
    fs, path = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return bool(fs.exists(path))


def is_committed(spark: SparkSession, location: str) -> bool:
    return exists(spark, f"{location.rstrip('/')}/{MANIFEST}/_SUCCESS")


def write_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write one warehouse table whole under ``location`` and return it read back."""
    path = f"{location.rstrip('/')}/{name}"
    df.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[name]).parquet(path)


def changed_buckets(before: Warehouse, after: Warehouse, name: str) -> tuple[DataFrame, DataFrame]:
    """A table's rows before and after, without the buckets that both share."""
    old, new = before.buckets.get(name), after.buckets.get(name)
    if not old or not new or old.count != new.count:
        return getattr(before, name), getattr(after, name)
    spark, differ = after.student_dim.sparkSession, [i for i, b in new.found.items() if old.found.get(i) != b]
    return tuple(read_buckets(spark, name, [t.found[i] for i in differ if i in t.found]) for t in (old, new))


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def bucket_count(df: DataFrame) -> int:
    return max(LEAST_BUCKETS, -(-df.count() // BUCKET_ROWS))


def read_buckets(spark: SparkSession, name: str, buckets: Iterable[Bucket]) -> DataFrame:
    paths = [b.path for b in buckets]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def touched_part(wh: Warehouse, name: str, batch: DataFrame) -> tuple[DataFrame, int]:
    """The stored rows of all buckets that ``batch`` has keys in, and the number
    of buckets.  A table that isn't in buckets yet is touched as a whole."""
    stored = wh.buckets.get(name)
    if stored is None:
        table = getattr(wh, name)
        return table, bucket_count(table)
    hit = {r[0] for r in batch.select(bucket_of(BUCKET_COLUMN[name], stored.count)).distinct().collect()}
    return read_buckets(batch.sparkSession, name, [b for i, b in stored.found.items() if i in hit]), stored.count


def in_buckets(df: DataFrame, name: str, count: int) -> DataFrame:
    """``df`` with the ``bucket`` of each row, every bucket in a task of its own."""
    return df.withColumn("bucket", bucket_of(BUCKET_COLUMN[name], count)).repartitionById(count, "bucket")


def _put_in_buckets(df: DataFrame, name: str, path: str, mode: str = "overwrite", more: Iterable[str] = ()) -> None:
    """Write dealt rows to their buckets, sorted, so that a lookup by student skips
    most of a file."""
    columns = SCHEMAS[name].fieldNames()
    order = [c for c in ("student_sk", "course_sk", "term_sk") if c in columns]
    df.select("bucket", *columns, *more).sortWithinPartitions("bucket", *order).write.mode(mode).partitionBy("bucket").parquet(path)


def _written_buckets(spark: SparkSession, name: str, path: str, count: int, before: Buckets | None) -> Buckets:
    """The buckets under ``path``, and those ``before`` that it doesn't hold."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(path).where(F.col("bucket") != NEW_ROWS)
    new = {i: Bucket(f"{path}/bucket={i}", top) for i, top in rows.groupBy("bucket").agg(F.coalesce(F.max(schema[0].name), F.lit(0))).collect()}
    return Buckets(count, {**(before.found if before else {}), **new})


def write_buckets(df: DataFrame, name: str, location: str, count: int, before: Buckets | None = None) -> Buckets:
    """Write the buckets that ``df`` has rows in; the others stay as they were
    ``before``.  Rows that have a ``bucket`` already lie as ``in_buckets`` deals them."""
    path = f"{location.rstrip('/')}/{name}"
    _put_in_buckets(df if "bucket" in df.columns else in_buckets(df.select(*SCHEMAS[name].fieldNames()), name, count), name, path)
    return _written_buckets(df.sparkSession, name, path, count, before)


def write_merged_facts(merged: DataFrame, location: str, count: int, start: int, before: Buckets | None = None) -> Buckets:
    """Write facts that lie in buckets already.  Those in the bucket ``NEW_ROWS`` are
    read back, get keys after ``start`` in the order of ``first_seq``, and join the
    others in their own buckets."""
    spark, name = merged.sparkSession, "enrollment_fact"
    path = f"{location.rstrip('/')}/{name}"
    _put_in_buckets(merged, name, path, more=["first_seq"])
    schema = T.StructType([*SCHEMAS[name].fields, merged.schema["first_seq"], T.StructField("bucket", T.IntegerType())])
    new = spark.read.schema(schema).parquet(path).where(F.col("bucket") == NEW_ROWS).drop("enrollment_pk", "bucket")
    numbered = number_rows(new, [F.col("first_seq")], "enrollment_pk", start=start)
    _put_in_buckets(in_buckets(numbered.select(*SCHEMAS[name].fieldNames()), name, count), name, path, "append")
    return _written_buckets(spark, name, path, count, before)


def commit(spark: SparkSession, location: str, tables: dict[str, Buckets | str]) -> None:
    """Make a folder a warehouse whose tables lie in these buckets or paths."""
    rows = []
    for name, where in tables.items():
        if isinstance(where, str):
            rows.append((name, None, where, None, None))
        else:
            rows += [(name, None, None, None, where.count), *((name, i, b.path, b.max_key, where.count) for i, b in sorted(where.found.items()))]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{location.rstrip('/')}/{MANIFEST}")


def write_warehouse(wh: Warehouse, location: str, fact_buckets: int | None = None) -> Warehouse:
    """A full copy under ``location`` that needs no earlier load's folders; the
    number of buckets follows the present size, unless facts lie in ``fact_buckets``
    already."""
    spark, base = wh.student_dim.sparkSession, location.rstrip("/")
    places = {}
    for name in ("course_dim", "term_dim", "grade_dim"):
        write_table(getattr(wh, name), name, base)
        places[name] = f"{base}/{name}"
    for name, count in (("student_dim", None), ("enrollment_fact", fact_buckets)):
        places[name] = write_buckets(getattr(wh, name), name, base, count or bucket_count(getattr(wh, name)))
    places["student_sums"] = write_sums(spark, wh.grade_dim, places["enrollment_fact"], base)
    commit(spark, base, places)
    return read_written(spark, base)


def passed_sums(facts: DataFrame, grade_dim: DataFrame) -> DataFrame:
    """Σ weighted points and Σ credits of passed facts per student key."""
    return facts.join(grade_dim.where(F.col("passed")).select("grade_sk"), "grade_sk").groupBy("student_sk").agg(
        F.sum("weighted_points").alias("sum_weighted"), F.sum("credits_taken").alias("sum_credits")
    )


def write_sums(spark: SparkSession, grade_dim: DataFrame, facts: Buckets, location: str, before: Buckets | None = None) -> Buckets:
    """The GPA sums of all buckets of facts that lie under ``location``."""
    fresh = [b for b in facts.found.values() if b.path.startswith(f"{location.rstrip('/')}/")]
    return write_buckets(passed_sums(read_buckets(spark, "enrollment_fact", fresh), grade_dim), "student_sums", location, facts.count, before)


def read_written(spark: SparkSession, location: str) -> Warehouse:
    """The warehouse that was committed at ``location``; refuses an unfinished one."""
    base = location.rstrip("/")
    if not is_committed(spark, base):
        raise FileNotFoundError(f"no committed warehouse at {base}")
    tables, buckets = {}, {}
    for r in spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/{MANIFEST}").collect():
        if r.buckets is None:
            tables[r.table_name] = spark.read.schema(SCHEMAS[r.table_name]).parquet(r.path)
        else:
            found = buckets.setdefault(r.table_name, Buckets(r.buckets)).found
            if r.bucket is not None:
                found[r.bucket] = Bucket(r.path, r.max_key)
    for name, parts in buckets.items():
        tables[name] = read_buckets(spark, name, parts.found.values())
    return Warehouse(**tables, buckets=buckets)


def with_natural_keys(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Facts shown by natural keys: enrollment_pk, student_id, course_code,
    term_label, letter and the three measures.  A key that matches no
    dimension row shows null."""
    f = wh.enrollment_fact if facts is None else facts
    students = wh.student_dim.select("student_sk", "student_id")
    courses = wh.course_dim.select("course_sk", "course_code")
    terms = wh.term_dim.select("term_sk", "term_label")
    grades = wh.grade_dim.select("grade_sk", "letter")
    return (
        f.join(students, "student_sk", "left")
        .join(courses, "course_sk", "left")
        .join(terms, "term_sk", "left")
        .join(grades, "grade_sk", "left")
        .select(
            "enrollment_pk",
            "student_id",
            "course_code",
            "term_label",
            "letter",
            "credits_taken",
            "credits_earned",
            "weighted_points",
        )
    )
