"""Shapes of lines and rows that no layout reads yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.text import clean_cells
from gradelake.operators.extract import document_text, table_rows


def shape_of(c: Column) -> Column:
    """A string with its digits, words and spaces made alike:
    'NRP : 5026 / Budi' becomes 'A : 9999 / Aa'."""
    c = F.btrim(F.regexp_replace(c, r"(?U)\s+", " "))
    c = F.regexp_replace(c, "[0-9]", "9")
    c = F.regexp_replace(c, r"[\p{L}&&[^\p{Lu}]]+", "a")
    return F.regexp_replace(c, r"\p{Lu}+", "A")


def document_shapes(pages: DataFrame, status: DataFrame) -> DataFrame:
    """One row per (status, kind, shape) of the documents in ``status`` (doc_id,
    status), with the number of documents and an example.

    Lines come from all of them, table rows (cells joined by ' | ') only from
    those with a header, whose course rows are what is missing.
    """
    lines = document_text(pages).select("doc_id", F.lit("line").alias("kind"), F.explode(F.split("text", "\n")).alias("example"))
    rows = table_rows(pages).select("doc_id", F.lit("row").alias("kind"), F.array_join(clean_cells(F.col("cells")), " | ").alias("example"))
    found = lines.join(status, "doc_id").unionByName(rows.join(status.where("status = 'no_rows'"), "doc_id"))
    shaped = found.withColumn("shape", shape_of(F.col("example"))).where("shape != ''")
    # Once per document first, so a shape found everywhere is counted by many tasks.
    once = shaped.groupBy("status", "kind", "shape", "doc_id").agg(F.min("example").alias("example"))
    return once.groupBy("status", "kind", "shape").agg(F.count(F.lit(1)).alias("documents"), F.min("example").alias("example"))
