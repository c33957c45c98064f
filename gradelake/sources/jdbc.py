"""Export of the warehouse to a relational database through Spark's JDBC writer.

The five tables are created with their keys and constraints (DDL run by the
caller's database through ``createTableColumnTypes`` and ``createTableOptions``
is limited, so key and foreign-key constraints are added with one statement
per table after the rows are written).  Rows are written in parallel, one
connection per partition, with ``numPartitions`` capping the connections.
"""

from __future__ import annotations

from gradelake import schemas as S
from gradelake.sources.warehouse import Warehouse

# Column types of the relational store, per table.
COLUMN_TYPES = {
    "student_dim": "student_sk INT, student_id VARCHAR(20), student_name VARCHAR(255), entry_year INT, study_program VARCHAR(100)",
    "course_dim": "course_sk INT, course_code VARCHAR(20), course_name VARCHAR(255), credits INT, course_type VARCHAR(50)",
    "term_dim": "term_sk INT, term_label VARCHAR(50), academic_year INT, semester VARCHAR(10)",
    "grade_dim": "grade_sk INT, letter VARCHAR(5), points DECIMAL(3,2), passed BOOLEAN",
    "enrollment_fact": "enrollment_pk INT, student_sk INT, course_sk INT, term_sk INT, grade_sk INT, credits_taken INT, credits_earned INT, weighted_points DECIMAL(5,2)",
}

# Constraints added after loading: primary keys, natural keys, the fact's
# (student, course, term) key and its four foreign keys.
CONSTRAINTS = [
    "ALTER TABLE student_dim ADD PRIMARY KEY (student_sk)",
    "ALTER TABLE student_dim ADD UNIQUE (student_id)",
    "ALTER TABLE course_dim ADD PRIMARY KEY (course_sk)",
    "ALTER TABLE course_dim ADD UNIQUE (course_code)",
    "ALTER TABLE term_dim ADD PRIMARY KEY (term_sk)",
    "ALTER TABLE term_dim ADD UNIQUE (term_label)",
    "ALTER TABLE grade_dim ADD PRIMARY KEY (grade_sk)",
    "ALTER TABLE grade_dim ADD UNIQUE (letter)",
    "ALTER TABLE enrollment_fact ADD PRIMARY KEY (enrollment_pk)",
    "ALTER TABLE enrollment_fact ADD UNIQUE (student_sk, course_sk, term_sk)",
    "ALTER TABLE enrollment_fact ADD FOREIGN KEY (student_sk) REFERENCES student_dim (student_sk)",
    "ALTER TABLE enrollment_fact ADD FOREIGN KEY (course_sk) REFERENCES course_dim (course_sk)",
    "ALTER TABLE enrollment_fact ADD FOREIGN KEY (term_sk) REFERENCES term_dim (term_sk)",
    "ALTER TABLE enrollment_fact ADD FOREIGN KEY (grade_sk) REFERENCES grade_dim (grade_sk)",
]


def export_warehouse(wh: Warehouse, url: str, properties: dict, max_connections: int = 8) -> None:
    """Write the five tables (replacing existing ones), then add constraints.

    Run ``integrity.check_columns`` and ``integrity.check_keys`` first: a
    violation makes the constraint statements fail in the database.
    """
    for name, df in wh.tables().items():
        (
            df.select(*S.WAREHOUSE_TABLES[name].fieldNames())
            .write.format("jdbc")
            .mode("overwrite")
            .option("url", url)
            .option("dbtable", name)
            .option("createTableColumnTypes", COLUMN_TYPES[name])
            .option("numPartitions", str(max_connections))
            .options(**properties)
            .save()
        )
    spark = wh.student_dim.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = conn.createStatement()
        for sql in CONSTRAINTS:
            statement.execute(sql)
    finally:
        conn.close()
