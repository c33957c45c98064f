"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema keeps a job from inferring types from whatever
files happen to be present, and makes an empty or missing input a typed empty
DataFrame rather than an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

CELLS = T.ArrayType(T.StringType())
TABLES = T.ArrayType(T.ArrayType(CELLS))

# One decoded page of a transcript document.
PAGES = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tables", TABLES),
        T.StructField("error", T.StringType()),
    ]
)

# A binary file listing, as Spark's binaryFile source produces it.
FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

LOAD_SEQ = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("table_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
    ]
)

# One course attempt read from a transcript, stamped with its load order.
STAGED = T.StructType(
    [
        T.StructField("student_id", T.StringType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("entry_year", T.IntegerType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("credits", T.IntegerType()),
        T.StructField("letter", T.StringType()),
        T.StructField("term_label", T.StringType()),
        T.StructField("load_seq", LOAD_SEQ),
    ]
)

STUDENT_DIM = T.StructType(
    [
        T.StructField("student_sk", T.LongType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("entry_year", T.IntegerType()),
        T.StructField("study_program", T.StringType()),
    ]
)

COURSE_DIM = T.StructType(
    [
        T.StructField("course_sk", T.LongType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("credits", T.IntegerType()),
        T.StructField("course_type", T.StringType()),
    ]
)

TERM_DIM = T.StructType(
    [
        T.StructField("term_sk", T.LongType()),
        T.StructField("term_label", T.StringType()),
        T.StructField("academic_year", T.IntegerType()),
        T.StructField("semester", T.StringType()),
    ]
)

GRADE_DIM = T.StructType(
    [
        T.StructField("grade_sk", T.LongType()),
        T.StructField("letter", T.StringType()),
        T.StructField("points", T.DecimalType(3, 2)),
        T.StructField("passed", T.BooleanType()),
    ]
)

ENROLLMENT_FACT = T.StructType(
    [
        T.StructField("enrollment_pk", T.LongType()),
        T.StructField("student_sk", T.LongType()),
        T.StructField("course_sk", T.LongType()),
        T.StructField("term_sk", T.LongType()),
        T.StructField("grade_sk", T.LongType()),
        T.StructField("credits_taken", T.IntegerType()),
        T.StructField("credits_earned", T.IntegerType()),
        T.StructField("weighted_points", T.DecimalType(5, 2)),
    ]
)

# Sums over a student's passed attempts, kept beside the facts they come from.
STUDENT_SUMS = T.StructType(
    [
        T.StructField("student_sk", T.LongType()),
        T.StructField("sum_weighted", T.DecimalType(15, 2)),
        T.StructField("sum_credits", T.LongType()),
    ]
)

WAREHOUSE_TABLES = {
    "student_dim": STUDENT_DIM,
    "course_dim": COURSE_DIM,
    "term_dim": TERM_DIM,
    "grade_dim": GRADE_DIM,
    "enrollment_fact": ENROLLMENT_FACT,
}

# The grade scale the warehouse is seeded with: letter, points, passed.
GRADE_SCALE = [
    ("A", "4.00", True),
    ("AB", "3.50", True),
    ("B", "3.00", True),
    ("BC", "2.50", True),
    ("C", "2.00", True),
    ("D", "1.00", True),
    ("E", "0.00", False),
]

# Column rules of the relational store: NOT NULL columns, VARCHAR limits in
# characters, and the declared numeric types.
NOT_NULL = {
    "student_dim": ["student_sk", "student_id", "student_name"],
    "course_dim": ["course_sk", "course_code", "course_name", "credits"],
    "term_dim": ["term_sk", "term_label"],
    "grade_dim": ["grade_sk", "letter", "points", "passed"],
    "enrollment_fact": ["enrollment_pk", "credits_taken", "credits_earned", "weighted_points"],
}
MAX_LENGTH = {
    "student_dim": {"student_id": 20, "student_name": 255, "study_program": 100},
    "course_dim": {"course_code": 20, "course_name": 255, "course_type": 50},
    "term_dim": {"term_label": 50, "semester": 10},
    "grade_dim": {"letter": 5},
    "enrollment_fact": {},
}
INT_COLUMNS = {
    "student_dim": ["student_sk", "entry_year"],
    "course_dim": ["course_sk", "credits"],
    "term_dim": ["term_sk", "academic_year"],
    "grade_dim": ["grade_sk"],
    "enrollment_fact": [
        "enrollment_pk",
        "student_sk",
        "course_sk",
        "term_sk",
        "grade_sk",
        "credits_taken",
        "credits_earned",
    ],
}
# Decimal columns and the largest magnitude their declared type can hold.
DECIMAL_LIMITS = {
    "grade_dim": {"points": "9.99"},
    "enrollment_fact": {"weighted_points": "999.99"},
}
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
