"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are its best-scoring rows of the same label.  Its hard
negatives are rows of other labels that score almost as well: within a window
below each positive's score.  Both searches are one: the best rows in windows of
scores.

Rows lie in blocks of one label.  A block lists its rows in the order of each
dimension.  A search reads all lists from the end that the anchor's sign favours,
scores every row it meets, and stops once no unread row can score as much as the
last one wanted in any window.  What it found in one block shortens the search in
the next.  Anchors come in slices of bounded size, each sent to all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage

#: Rows of a block, about.
BLOCK_ROWS = 8192
#: Bytes of the anchors that one job sends to its tasks.
SLICE_BYTES = 16 << 20
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
#: Scaled components are held to this size; sums of 32,768 products then fit 64 bits.
COMPONENT_LIMIT = 1 << 24


class Wanted(NamedTuple):
    """What one anchor looks for: the first rows of each window of scores."""

    low: np.ndarray
    high: np.ndarray


class Found(NamedTuple):
    """Rows by falling score, then by id."""

    ids: np.ndarray
    scores: np.ndarray


ANY = Wanted(np.array([1 - 2**63]), np.array([2**63 - 1]))
NOTHING = Found(np.zeros(0, np.int64), np.zeros(0, np.int64))


class Block:
    """Rows of one label and, for each dimension, the order of their values."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        rising = np.argsort(values, axis=0, kind="stable").T
        self.lists = np.stack([rising, rising[:, ::-1]])
        self.sizes = np.abs(values).max(axis=0, initial=0).astype(float)
        self._real = values.astype(np.float64)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products, in floating point where that is exact."""
        if self.sizes @ np.abs(anchor) < 2**53:
            return (self._real[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.values[rows] @ anchor


def first_in_windows(found: Found, wanted: Wanted, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window's first ``count`` rows begin and end in ``found``."""
    begin = np.searchsorted(-found.scores, -wanted.high)
    return begin, np.minimum(begin + count, np.maximum(begin, np.searchsorted(-found.scores, -wanted.low, side="right")))


def search(block: Block, anchor_id: int, anchor: np.ndarray, wanted: Wanted, count: int, found: Found = NOTHING) -> Found:
    """``found`` and the block's rows, as far as they are among the first
    ``count`` of a window.  Rows with the anchor's own id are left out."""
    n, dims = len(block.ids), np.flatnonzero(anchor)
    side = (anchor[dims] > 0).astype(int)
    seen, depth, step = np.zeros(n, bool), 0, max(1, n // (4 * len(anchor)))
    floor = wanted.low
    while depth < n:
        to = min(n, depth + step)
        met = np.zeros(n, bool)
        if len(dims):
            met[block.lists[side, dims, depth:to]] = True
        else:  # every row scores 0
            met[:] = True
        rows = np.flatnonzero(met & ~seen)
        seen |= met
        scores = block.scores(rows, anchor)
        fits = (scores >= floor.min()) & (scores <= wanted.high.max()) & (block.ids[rows] != anchor_id)
        ids, scores = np.concatenate([found.ids, block.ids[rows[fits]]]), np.concatenate([found.scores, scores[fits]])
        order = np.lexsort((ids, -scores))
        found = Found(ids[order], scores[order])
        begin, end = first_in_windows(found, wanted, count)
        full = end - begin == count
        floor = np.where(full, found.scores[np.maximum(end, 1) - 1] if len(order) else 0, wanted.low)
        edge = block.values[block.lists[side, dims, to - 1], dims]
        if edge @ anchor[dims] < floor.min() or seen.all():
            break
        depth, step = to, 2 * step
    kept = np.zeros(len(found.ids), bool)
    for a, b in zip(*first_in_windows(found, wanted, count)):
        kept[a:b] = True
    return Found(found.ids[kept], found.scores[kept])


def _matrix(column: pa.ChunkedArray, rows: int, dims: int) -> np.ndarray:
    """A column of equally long arrays."""
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate([np.zeros(0, np.int64), *values]).astype(np.int64).reshape(rows, dims)


def _pack(table: pa.Table) -> pa.Table:
    """One group of rows as one row: label, ids and values as bytes."""
    values = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table["vector"].chunks]).astype(np.int32)
    return pa.table({
        "label": table["label"].slice(0, 1),
        "ids": pa.array([table["id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([values.tobytes()], pa.binary()),
    })


def usable_rows(vectors: DataFrame, anchors: Column, vec_id: str, label: str, vector: str) -> DataFrame:
    """(id, label, vector, anchor) of rows that can take part, each once."""
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = lambda x: F.greatest(F.lit(-COMPONENT_LIMIT), F.least(F.lit(COMPONENT_LIMIT), F.floor(x.cast("double") * SCALE))).cast("int")
    return (
        vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, whole))
        .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(vector, scaled).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
        .distinct()
    )


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _searches(anchors: Anchors, wanted: dict[int, Wanted], count: int, same_label: bool) -> Callable:
    """A function over blocks that gives each anchor's best rows in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for label, ids, vectors in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids = np.frombuffer(ids, np.int64)
                block = Block(ids, np.frombuffer(vectors, np.int32).astype(np.int64).reshape(len(ids), -1))
                for i in np.flatnonzero((anchors.labels == label) == same_label).tolist():
                    if i in wanted:
                        best[i] = search(block, anchors.ids[i], anchors.vectors[i], wanted[i], count, best.get(i, NOTHING))
        at = np.repeat(np.array(list(best), np.int64), [len(f.ids) for f in best.values()])
        ids, scores = (np.concatenate([x, *(f[k] for f in best.values())]) for k, x in enumerate(NOTHING))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, anchors.ids[at], ids, scores)], ["anchor", "anchor_id", "id", "score"])

    return run


_FOUND = "anchor long, anchor_id long, id long, score long"


def _first(found: DataFrame, count: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _windows(positives: pa.Table, low: int, high: int) -> dict[int, Wanted]:
    """Each anchor's windows of negative scores, from its positives' scores."""
    scores = {}
    for anchor, score in zip(positives.column("anchor").to_pylist(), positives.column("score").to_pylist()):
        if -(-low * score // 100) <= high * score // 100:
            scores.setdefault(anchor, []).append(score)
    return {i: Wanted(np.array([-(-low * s // 100) for s in of]), np.array([high * s // 100 for s in of])) for i, of in scores.items()}


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of scaled integer vectors; equal ones go by id.
    Each row where ``anchors`` holds gets its first ``positives`` other rows of
    its label, and for each of these the first ``negatives`` rows of other labels
    that score between ``low_percent`` and ``high_percent`` of the positive.

    Rows with a null id or label, a null vector, or a component that is null or
    not finite take no part.  Repeated rows count once.  Shorter vectors are
    filled up with zeros.  An anchor without positives, or with none above 0, has
    no rows in the result; so has an empty table.  Other columns are ignored.
    """
    stage = Stage(vectors.sparkSession, "negatives")
    rows = usable_rows(vectors, anchors, vec_id, label, vector)
    sizes = stage.write(rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("dims"), F.count_if("anchor").alias("anchors")))
    dims, n_anchors = sizes.agg(F.greatest(F.max("dims"), F.lit(1)), F.coalesce(F.sum("anchors"), F.lit(0))).first()
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(dims or 1) - F.size("vector"))))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("rows") / BLOCK_ROWS))
    blocks = stage.write(
        filled.join(sizes.select("label", "rows"), "label").withColumn("part", part).drop("rows", "anchor")
        .groupBy("label", "part").applyInArrow(_pack, "label long, ids binary, vectors binary")
    )
    chosen = stage.write(filled.where("anchor").drop("anchor"))
    slices = max(1, -(-n_anchors * (dims or 1) * 8 // SLICE_BYTES))
    found = []
    for i in range(slices):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toArrow().combine_chunks()
        some = Anchors(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], table.num_rows, dims or 1))
        near = stage.write(_first(blocks.mapInArrow(_searches(some, dict.fromkeys(range(table.num_rows), ANY), positives, True), _FOUND), positives, "anchor"))
        wanted = _windows(near.select("anchor", "score").toArrow(), low_percent, high_percent)
        far = blocks.mapInArrow(_searches(some, wanted, negatives, False), _FOUND).select("anchor", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        pairs = near.select("anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(far, "anchor")
        inside = (100 * F.col("negative_score")).between(low_percent * F.col("positive_score"), high_percent * F.col("positive_score"))
        order = Window.partitionBy("anchor", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        ranked = pairs.where(inside).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        found.append(stage.write(ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    return reduce(DataFrame.unionByName, found)
