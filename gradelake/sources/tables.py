"""Reading the input tables with declared schemas.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of part
files).  Column pruning and filters reach the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gradelake import schemas as S
from gradelake.session import run_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transcript pages: doc_id, page_no, text, tables, error."""
    return read_table(spark, folder, "transcript_pages", S.PAGES)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stored binary file listing: path, modification_time, length, content."""
    return read_table(spark, folder, "transcript_files", S.FILES)


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result to the shared folder and return it read back.
    It is computed once, and Spark then knows its size and plans joins by it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
