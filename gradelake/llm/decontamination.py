"""Find benchmark items inside documents, by containment of their shingles.

Items are short and documents long, so whole-document similarity says nothing.
Items are partitioned by size; each partition sets how many of an item's
smallest shingle hashes (its MinHash sketch) are looked up in all documents.  An
item of n shingles that is contained to ``percent`` misses few of them, which
gives the number of hits that a candidate needs: no contained item is lost.
Candidates are verified on the whole shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage, small_side

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so punctuation hides nothing."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _shingles(words: Column, size: int) -> Column:
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    # ``words`` must be a column: an expression would run again for each place.
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(size)]))
    return F.coalesce(F.array_distinct(runs), F.array().cast("array<bigint>"))


def contained_items(
    documents: DataFrame, items: DataFrame, size: int = 5, percent: int = 75,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(doc_id, text_hash, item_id, n_shingles, n_found, containment) for every
    document row and item of which it holds at least ``percent`` of the shingles.

    An item of fewer than ``size`` words is one shingle of its own length; items
    and documents without words match nothing.  Copies of a document each give
    their own rows; repeated item rows count once.
    """
    stage = Stage(documents.sparkSession, "decontamination")
    docs = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    worded = items.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("words")).where(F.size("words") > 0).distinct()
    worded = stage.write(worded.withColumn("length", F.least(F.size("words"), F.lit(size))))
    lengths = sorted(r["length"] for r in worded.select("length").distinct().collect())  # at most ``size`` values

    found = None
    for length in lengths:
        own = stage.write(
            worded.where(F.col("length") == length).withColumn("shingles", _shingles(F.col("words"), length))
            .withColumn("item_key", F.xxhash64("item", "words")).withColumn("n", F.size("shingles")).drop("words", "length")
        )
        # Sizes fall into partitions that double; half of the largest size is looked up.
        may_miss = F.floor(F.col("n") * (100 - percent) / 100)
        largest = F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int")
        taken = F.least(F.col("n"), F.greatest(F.floor(largest / 2), may_miss) + 1).cast("int")
        sketches = stage.write(
            own.withColumn("taken", taken)
            .select("item_key", (F.col("taken") - may_miss).alias("least"), F.explode(F.slice(F.array_sort("shingles"), F.lit(1), F.col("taken"))).alias("shingle"))
        )
        hits = docs.withColumn("words", _words(F.col("text"))).select("text_hash", F.explode(_shingles(F.col("words"), length)).alias("shingle")).join(small_side(sketches), "shingle")
        candidates = stage.write(
            hits.groupBy("text_hash", "item_key", "least").agg(F.collect_set("shingle").alias("s"))
            .where(F.size("s") >= F.col("least")).select("text_hash", "item_key")
        )
        verified = (
            docs.join(small_side(candidates), "text_hash").withColumn("words", _words(F.col("text")))
            .select("doc", "text_hash", "item_key", _shingles(F.col("words"), length).alias("all"))
            .join(own, "item_key").withColumn("n_found", F.size(F.array_intersect("all", "shingles")))
            .where(F.col("n_found") * 100 >= F.col("n") * percent)
            .select(F.col("doc").alias(doc_id), "text_hash", F.col("item").alias(item_id), F.col("n").alias("n_shingles"), "n_found",
                    (F.col("n_found") / F.col("n")).alias("containment"))
        )
        found = verified if found is None else found.union(verified)
    if found is None:
        return docs.join(items.select(F.col(item_id).alias("item")).limit(0), F.lit(False)).select(
            F.col("doc").alias(doc_id), "text_hash", F.col("item").alias(item_id), F.lit(0).alias("n_shingles"), F.lit(0).alias("n_found"), F.lit(0.0).alias("containment")
        )
    return found


def remove_contaminated(documents: DataFrame, items: DataFrame, text: str = "text", **names: str) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    stage = Stage(documents.sparkSession, "decontaminated")
    leaks = stage.write(contained_items(documents, items, text=text, **names).select("text_hash").distinct())
    hashed = F.xxhash64(documents[text])
    return documents.join(small_side(leaks), hashed == leaks["text_hash"], "left_anti")
