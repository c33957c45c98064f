"""Similarity join of documents on their word n-grams.

Documents link when their shingle sets have a Jaccard similarity of at least
``percent``.  Two such sets share a shingle among their first ones in any fixed
order, so only that prefix is indexed:

1. Equal sets become one class; only classes are compared.
2. The order is rare first.  Each task counts the shingles of its classes and
   reports those it saw more than once; the ``FREQUENT`` commonest of all are
   sent to the tasks and come last in the order.  The list has a fixed size and
   only decides the order, never the result.
3. Classes that share a prefix shingle meet at the one with the fewest rarer
   shingles before it, its centre.  Length, positional and suffix filters drop
   hopeless pairs; the others are verified once on their whole sets.
4. Linked classes take the smallest label within a few links.  Where a shingle
   still joins several labels, the pairs between these are verified too.  So
   every link is found or implied, without emitting all pairs of a group of
   copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage, small_side
from gradelake.llm.words import mixed, pieces, shingle_sets, split_words
from gradelake.operators.components import connected_components

FREQUENT = 1 << 17
#: Hash ranges whose shingle counts bound what two sets can share; a count of
#: ``FULL`` stands for that many or more.
SUFFIX_PARTS, FULL = 256, 127
#: Shingles that a task counts at once: some 100 MB.
_COUNT_AT_ONCE = 1_000_000


def _set_id(shingles: np.ndarray) -> np.uint64:
    """An order-free 64-bit hash of a set."""
    total = np.add.reduce(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), initial=np.uint64(len(shingles)))
    return mixed(np.array([total], np.uint64))[0]


def _long(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _signatures(size: int):
    """Rows (id, text_hash, set_id, n, parts): parts counts the shingles of each
    of ``SUFFIX_PARTS`` hash ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 2):
            ids, ns, parts = [], [], []
            for s in shingle_sets(split_words(piece.column(2), lower=True), size):
                ids.append(_set_id(s) if len(s) else 0)
                ns.append(len(s))
                parts.append(np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=SUFFIX_PARTS), FULL).astype(np.int8))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(1), _long(ids), pa.array(ns, pa.int64()), pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * SUFFIX_PARTS, np.concatenate(parts))],
                ["id", "text_hash", "set_id", "n", "parts"],
            )

    return run


def _repeated(size: int):
    """Rows (shingle, seen) of the shingles that a task saw in two or more of
    its classes, at most ``FREQUENT``, the commonest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        keys, counts, waiting, held = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def merge():
            nonlocal keys, counts, waiting, held
            every = np.concatenate([keys, *waiting])
            weights = np.concatenate([counts, np.ones(len(every) - len(keys), np.int64)])
            order = np.argsort(every)
            every, weights = every[order], weights[order]
            firsts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
            keys, counts = every[firsts], np.add.reduceat(weights, firsts) if len(firsts) else counts[:0]
            if len(keys) > 2 * _COUNT_AT_ONCE:  # memory stays bounded; rare ones may be forgotten
                best = np.sort(np.argsort(counts)[-_COUNT_AT_ONCE:])
                keys, counts = keys[best], counts[best]
            waiting, held = [], 0

        for piece in pieces(batches, 0):
            for s in shingle_sets(split_words(piece.column(0), lower=True), size):
                if len(s) and (own := int(_set_id(s))) not in known:
                    known.add(own)
                    waiting.append(s)
                    held += len(s)
            if held > _COUNT_AT_ONCE:
                merge()
        merge()
        often = np.flatnonzero(counts > 1)
        often = often[np.argsort(-counts[often], kind="stable")[:FREQUENT]]
        yield pa.RecordBatch.from_arrays([_long(keys[often]), pa.array(counts[often])], ["shingle", "seen"])

    return run


def _prefixes(size: int, percent: int, shared):
    """Rows (shingle, set_id, n, pos) of each class's prefix, rare first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        known: set[int] = set()
        for piece in pieces(batches, 0):
            keys, ids, ns, ks = [], [], [], []
            for s in shingle_sets(split_words(piece.column(0), lower=True), size):
                if not len(s) or (own := int(_set_id(s))) in known:
                    continue
                known.add(own)
                k = len(s) - -(-percent * len(s) // 100) + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    listed = frequent[at] == s
                    rare = s[~listed]
                    if len(rare) < k:
                        common = s[listed]
                        rare = np.concatenate([rare, common[np.argsort(rank[at[listed]])]])
                    s, n = rare, len(s)
                else:
                    n = len(s)
                keys.append(s[:k])
                ids.append(own)
                ns.append(n)
                ks.append(k)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [
                        _long(np.concatenate(keys)),
                        _long(np.repeat(np.array(ids, np.uint64), ks)),
                        pa.array(np.repeat(np.array(ns, np.int32), ks)),
                        pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in ks])),
                    ],
                    ["shingle", "set_id", "n", "pos"],
                )

    return run


def _sets(size: int):
    """Rows (set_id, shingles) of whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            sets = list(shingle_sets(split_words(piece.column(1), lower=True), size))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = _long(np.concatenate(sets))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], ["set_id", "shingles"])

    return run


def _meetings(prefixes: DataFrame) -> DataFrame:
    """Rows (meeting, a, a_n, a_pos, b, b_n, b_pos): class b meets centre a.

    All shingles of a shared passage lie in the same classes.  Pairs of these
    stand at the first such shingle in the order, so one meeting is kept for
    each set of classes: where the sum of positions is smallest.
    """
    same = Window.partitionBy("shingle")
    mark = F.xxhash64("set_id")
    halves = [F.sum(half).over(same) for half in (F.shiftrightunsigned(mark, 33), mark.bitwiseAND(F.lit((1 << 31) - 1)))]
    # Shuffled first, so that only the four columns travel.
    placed = prefixes.repartition("shingle").select(
        "set_id", "n", "pos", F.xxhash64(*halves).alias("meeting"), F.sum("pos").over(same).alias("place"),
        F.min(F.struct("pos", "n", "set_id")).over(same).alias("c"),
        (F.min("set_id").over(same) != F.max("set_id").over(same)).alias("shared"),
    )
    firsts = placed.where("shared").groupBy("meeting", "set_id").agg(F.min(F.struct("place", "n", "pos", "c")).alias("r"))
    return firsts.where("set_id != r.c.set_id").select(
        "meeting", F.col("r.c.set_id").alias("a"), F.col("r.c.n").alias("a_n"), F.col("r.c.pos").alias("a_pos"),
        F.col("set_id").alias("b"), F.col("r.n").alias("b_n"), F.col("r.pos").alias("b_pos"),
    )


def _needed(percent: int, a: str = "a_n", b: str = "b_n") -> Column:
    """The smallest intersection of two sets that link."""
    return F.ceil((F.col(a) + F.col(b)).cast("long") * percent / F.lit(100 + percent) - 1e-9)


def _may_link(percent: int) -> Column:
    """Length filter, and the positional filter: from the first shingle that two
    sets share, the shorter rest bounds what they share.  At a later shingle the
    filter may drop the pair, which then stands at its first one."""
    short, long = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    rest = F.least(F.col("a_n") - F.col("a_pos"), F.col("b_n") - F.col("b_pos"))
    return (short * 100 >= long * percent) & (rest >= _needed(percent))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int, stage: Stage) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets link, as (src, dst)."""
    side = lambda x: classes.select(F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("parts").alias(f"{x}_parts"))
    least = F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y))
    shared = F.when(F.array_contains(least, F.lit(FULL).cast("tinyint")), F.least("a_n", "b_n")).otherwise(F.aggregate(least, F.lit(0), lambda s, x: s + x))
    pairs = stage.write(pairs.join(side("a"), "a").join(side("b"), "b").where(shared >= _needed(percent)).select("a", "b", "a_n", "b_n"))
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stage.write(classes.join(ends, "set_id").select("id", "text_hash", "set_id"))
    texts = docs.join(
        small_side(wanted), docs["id"].eqNullSafe(wanted["id"]) & (docs["text_hash"] == wanted["text_hash"])
    ).select("set_id", "text")
    sets = stage.write(texts.mapInArrow(_sets(size), "set_id long, shingles array<long>").dropDuplicates(["set_id"]))
    both = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .withColumn("same", F.size(F.array_intersect("a_set", "b_set")))
    )
    linked = F.col("same") * 100 >= (F.col("a_n") + F.col("b_n") - F.col("same")) * percent
    return stage.write(both.where(linked).select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _near_labels(links: DataFrame, reach: int = 4) -> DataFrame:
    """(node, component): the smallest node within ``reach`` links.  Nodes with
    the same label are connected; the reverse needn't hold."""
    both = links.union(links.select("dst", "src")).union(links.select("src", "src")).union(links.select("dst", "dst")).distinct()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    for _ in range(reach - 1):
        near = both.join(labels, both["dst"] == labels["node"])
        labels = near.groupBy(F.col("src").alias("node")).agg(F.min("component").alias("component"))
    return labels


def ngram_components(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest id that links reach.  A document without
    words (or with a null text) has no shingles and links with nothing, so its
    component is its own id.  Null ids take part but never name a component
    unless no other id does.  Repeated rows stay; other columns are ignored.
    """
    spark = documents.sparkSession
    stage = Stage(spark, "ngram-join")
    docs = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    signed = stage.write(docs.mapInArrow(_signatures(size), f"id {kind}, text_hash long, set_id long, n long, parts array<tinyint>"))
    classes = stage.write(
        signed.where("n > 0").groupBy("set_id").agg(F.min_by(F.struct("id", "text_hash", "n", "parts"), F.struct("id", "text_hash")).alias("r"), F.min("id").alias("least_id"))
        .select("set_id", "r.id", "r.text_hash", "r.n", "r.parts", "least_id")
    )

    top = (
        docs.select("text").mapInArrow(_repeated(size), "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "shingle").limit(FREQUENT).toPandas()
    )
    keys = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    # The commonest shingle has the highest rank.
    shared = spark.sparkContext.broadcast((keys[order], (len(keys) - np.arange(len(keys)))[order]))
    prefixes = docs.select("text").mapInArrow(_prefixes(size, percent, shared), "shingle long, set_id long, n int, pos int")

    met = stage.write(_meetings(prefixes))
    ordered = lambda df: df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = stage.write(ordered(met.where(_may_link(percent))))
    links = _verified(first, classes, docs, size, percent, stage)
    roots = stage.write(_near_labels(links))

    # Meetings that still join several labels: compare across these.
    members = (
        met.select("meeting", F.col("b").alias("set_id"), F.col("b_n").alias("n"), F.col("b_pos").alias("pos"))
        .union(met.select("meeting", "a", "a_n", "a_pos")).distinct()
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    open_keys = members.groupBy("meeting").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("meeting")
    members = stage.write(members.join(open_keys, "meeting"))
    side = lambda x: members.select("meeting", F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("pos").alias(f"{x}_pos"), F.col("component").alias(f"{x}_c"))
    across = side("a").join(side("b"), "meeting").where((F.col("a_c") < F.col("b_c")) & _may_link(percent))
    second = stage.write(ordered(across).join(first, ["a", "b"], "left_anti"))
    links = links.union(_verified(second, classes, docs, size, percent, stage))

    roots = connected_components(links)
    grouped = classes.select("set_id", "least_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = stage.write(grouped.withColumn("component", F.coalesce("component", "set_id")))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select("set_id", "component_id")
    linked = signed.where("n > 0").join(named, "set_id").select("id", "n", "component_id")
    alone = signed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "component_id")


def first_of_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of linked texts: the one with
    the smallest id.  Of rows that repeat this id one stays.  Texts without
    words and rows without an id all stay."""
    stage = Stage(documents.sparkSession, "first-of-groups")
    found = stage.write(ngram_components(documents, doc_id, text).select(F.col(doc_id).alias("known_id"), "n_shingles", "component_id"))
    copies = stage.write(found.where("known_id != component_id").select("known_id").distinct())
    again = stage.write(found.where("n_shingles > 0 and known_id is not null").groupBy("known_id").count().where("count > 1").select("known_id"))
    firsts = documents.join(small_side(copies), documents[doc_id] == copies["known_id"], "left_anti")
    single = firsts.join(small_side(again), firsts[doc_id] == again["known_id"], "left_anti")
    return single.union(firsts.join(small_side(again), firsts[doc_id] == again["known_id"], "left_semi").dropDuplicates([doc_id]))
