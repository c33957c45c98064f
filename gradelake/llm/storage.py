"""Intermediate tables of one run, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.session import run_folder

#: Rows of a narrow table that may be sent to every task (tens of megabytes).
BROADCAST_ROWS = 1_000_000


class Stage:
    """Writes tables under a fresh folder and reads them back: later steps
    then start from stored rows, whatever executor is lost."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, name), 0
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(written)] = path
        return written

    def discard(self, written: DataFrame) -> None:
        """Delete a table that ``write`` returned and that no later step reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(written)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_side(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of a few fixed-width columns, marked for broadcast if it
    has at most ``rows`` rows; else Spark joins it by a shuffle."""
    return F.broadcast(stored) if stored.count() <= rows else stored
