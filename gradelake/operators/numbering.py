"""Consecutive numbering of rows in a total order.

``row_number()`` over an unpartitioned window would move every row into one
task.  Instead rows are range-partitioned on the sort key and sorted inside each
partition; each row's partition and position come from
``monotonically_increasing_id`` (partition id in the upper bits, position in the
lower 33).  The tagged rows are checkpointed so every later read sees the same
partitions, then per-partition counts (one row per partition) give each
partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.session import checkpoint_dir

_POSITION_BITS = 33


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``, which must
    be a total order (ties would be numbered arbitrarily)."""
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    # One row per partition, so the running sum below is bounded by the
    # partition count, and so is the broadcast of its result.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.lit(start).cast("long") + F.col("_off") + F.col("_pos") + 1)
        .drop("_mid", "_part", "_pos", "_off")
    )
