"""Shards of equal row counts along a Hilbert curve.

Several metadata columns are quantised to cells of about equal row counts.  The
Hilbert curve visits neighbouring cells one after another, so runs of rows along
it are narrow in every column: a reader that filters by any of them skips most
files.  Rows are range-partitioned along the curve and numbered by partition
offsets; no task sees more than its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gradelake.llm.storage import Stage

CELL_BITS = 5
_POSITION_BITS = 33


def hilbert_steps(dims: int) -> list[tuple[int, int]]:
    """(rank, next state) for every state and corner of a ``dims``-cube, at
    state * 2**dims + corner.  A state is the entry corner and the direction of
    the curve in a cube; corners are visited in Gray-code order."""
    size = 1 << dims
    gray = lambda i: i ^ (i >> 1)
    back = {gray(i): i for i in range(size)}
    turn = lambda x, by: ((x >> by % dims) | (x << (dims - by % dims))) & (size - 1)
    trailing = lambda i: (~i & (i + 1)).bit_length() - 1
    entry = lambda i: gray(2 * ((i - 1) // 2)) if i else 0
    along = lambda i: 0 if not i else trailing(i if i & 1 else i - 1) % dims
    steps = []
    for state in range(size * dims):
        start, direction = divmod(state, dims)
        for corner in range(size):
            rank = back[turn(corner ^ start, direction + 1)]
            new_start = start ^ turn(entry(rank), dims - (direction + 1) % dims)
            steps.append((rank, new_start * dims + (direction + along(rank) + 1) % dims))
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of integer ``cells`` below 2**bits."""
    dims = len(cells)
    steps = hilbert_steps(dims)
    ranks, states = (F.array(*[F.lit(s[k]) for s in steps]) for k in (0, 1))

    def step(at: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for k, cell in enumerate(cells):
            corner = corner + F.pmod(F.floor(cell / F.pow(F.lit(2), bit)), F.lit(2)).cast("int") * (1 << k)
        i = at["state"] * (1 << dims) + corner + 1
        return F.struct(F.element_at(states, i).alias("state"), (at["index"] * (1 << dims) + F.element_at(ranks, i)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*[F.lit(b) for b in range(bits - 1, -1, -1)]), start, step)["index"]


def _comparable(df: DataFrame, name: str) -> Column:
    """A dimension as a number or as a whole string; a null is the lowest value."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.coalesce(df[name].cast("double"), F.lit(float("-inf")))
    return F.coalesce(df[name].cast("string"), F.lit(""))


def _string_bounds(values: DataFrame, stage: Stage) -> list[str]:
    """Values of the string column ``value`` that cut its rows into ``1 << CELL_BITS``
    parts of about equal size.  Values are counted, sorted over partitions and
    summed up in order, so long common beginnings don't matter."""
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    counted = stage.write(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    total, before = 0, {}
    for part, n in sorted(map(tuple, counted.groupBy("part").agg(F.sum("n")).collect())):  # one row a partition
        before[part], total = total, total + n
    if not total:
        return []
    offset = F.element_at(F.map_from_arrays(F.array(*map(F.lit, before)), F.array(*[F.lit(n).cast("long") for n in before.values()])), F.col("part"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("value")) + offset
    cell = lambda rows: F.floor(rows * (1 << CELL_BITS) / total)
    cuts = counted.withColumn("upto", upto).where(cell(F.col("upto")) > cell(F.col("upto") - F.col("n")))
    return sorted((r["value"] for r in cuts.select("value").collect()), key=lambda v: v.encode())  # one row a cell at most


def _cell(value: Column, bounds: Column) -> Column:
    return F.size(F.filter(bounds, lambda b: b < value))


#: Parts that the copies of one text are spread over when their place is looked up.
SALTS = 16


def shard_rows(documents: DataFrame, shards: int, dimensions: list[str], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with ``shard`` (int, 0 to ``shards`` - 1) and ``slot``
    (long, gapless from 0 in each shard).  Shards differ by one row at most.

    Rows of equal text lie side by side, at the smallest curve position of
    their group.  Nulls count as the lowest value of a dimension.  Existing
    columns named shard or slot are replaced, all others stay whatever their
    names; an empty table stays empty.
    """
    documents = documents.drop("shard", "slot")
    stage = Stage(documents.sparkSession, "shards")
    values = [_comparable(documents, d) for d in dimensions]
    numeric = [d for d in dimensions if isinstance(documents.schema[d].dataType, NumericType)]
    cuts = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    found = documents.agg(F.count(F.lit(1)), *[F.percentile_approx(values[dimensions.index(d)], cuts, 10_000) for d in numeric]).first()
    bounds = dict(zip(numeric, found[1:]))
    cells = []
    for d, value in zip(dimensions, values):
        kind = "double" if d in bounds else "string"
        cut = sorted(set(bounds[d] or [])) if d in bounds else _string_bounds(documents.select(value.alias("value")), stage)
        cells.append(_cell(value, F.array(*[F.lit(b) for b in cut]).cast(f"array<{kind}>")))

    group = F.coalesce(F.xxhash64(documents[text]), F.lit(0))
    salt = F.pmod(F.xxhash64(documents[doc_id]), F.lit(SALTS)).cast("int")
    rows = documents.select(F.struct("*").alias("row"), documents[doc_id].alias("id"), group.alias("group"), salt.alias("salt"), hilbert_index(cells, CELL_BITS).alias("curve"))
    # Only copies of a text that lie apart need to look up their common place.
    apart = rows.groupBy("group").agg(F.min("curve").alias("first"), F.max("curve").alias("last")).where("first < last")
    places = stage.write(apart.select("group", "first")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = rows.join(places, ["group", "salt"], "left").withColumn("curve", F.coalesce("first", "curve")).drop("first", "salt")

    order = [F.col(c) for c in ("curve", "group", "id")]
    partitions = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stored = stage.write(
        placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("row", F.monotonically_increasing_id().alias("at"))
    )
    # ``at`` holds the partition above its lower 33 bits and the row below them.
    part = F.shiftright("at", _POSITION_BITS)
    counts = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    offsets = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = found[0]
    place = F.col("before") + F.col("at").bitwiseAND((1 << _POSITION_BITS) - 1)
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        stored.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("place", place)
        .withColumn("shard", F.expr(f"(place * {shards}) div {max(total, 1)}").cast("int")).withColumn("slot", F.col("place") - first)
        .select("row.*", "shard", "slot")
    )


def shard_report(documents: DataFrame, shards: int = 16, dimensions: list[str] | None = None) -> DataFrame:
    """Each document's size, checksum, shard and slot.  The law is ``rows``:
    shard sizes differ by one row at most, so no shard number holds for a
    larger shard count and ``grown_shard`` is null."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", *(dimensions or ["lang", "source", "n_chars"]), "text",
    ).withColumns({"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(F.encode(text, "UTF-8")), "text": F.hex(F.xxhash64("text"))})
    return shard_rows(rows, shards, dimensions or ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
