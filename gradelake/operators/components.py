"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every step re-points edges at the
smallest neighbour, so paths shorten by a constant factor and the number of
steps grows with the logarithm of the longest path.  A node's smallest
neighbour comes from an aggregation with a map-side combine and a join, so no
node's neighbours ever meet in one group.  Each step is written to the shared
run folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.session import run_folder


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the
    smallest node that can be reached.  Edges with a null end are ignored and
    an empty table gives an empty result."""
    spark, out = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def kept(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{out}/{step}")
        return spark.read.schema(df.schema).parquet(f"{out}/{step}")

    def star(pairs: DataFrame, small: bool) -> DataFrame:
        """Re-point each node's larger (or, in the small step, smaller)
        neighbours at its smallest one."""
        both = pairs if small else pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.join(least, "u").where(F.col("v") != F.col("m") if small else F.col("v") > F.col("u"))
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        if small:
            moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
        return moved.where("u != v").distinct()

    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    # Every edge points from the larger node to the smaller one.
    current = kept(
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"), F.col(src).alias("a"), F.col(dst).alias("b"))
        .where("a is not null and b is not null and u != v")
        .select("u", "v")
        .distinct(),
        0,
    )
    before, step = mark(current), 0
    while before[0]:
        step += 1
        current = kept(star(star(current, small=False), small=True), step)
        after = mark(current)
        if after == before:
            break
        before = after
    alone = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst))).where("node is not null").distinct()
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return alone.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
