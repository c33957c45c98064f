"""Quality classifier: perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of words and word pairs.
Its tables hold every word and pair of the trusted text, dealt to shards by
n-gram, and grow with it.  Each document sends its distinct words and pairs there
and gets back what they save against spelling the words.  Two helpers of fixed size
spare most of that traffic and never change a result: the tasks hold the commonest
n-grams themselves, and a filter tells which others the tables can't know.  Spelling is the model's
lowest order: character 4-grams over 64 symbols, a table of fixed size.  A document
is rejected when its perplexity lies far above the quartiles of trusted text in
its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage, small_side
from gradelake.llm.words import mixed, pieces, span_hashes, text_bytes

SYMBOLS, ORDER = 64, 4
#: Values are kept in steps of 1/16 nat in one byte.
STEPS = 16
#: Characters of average text that every document is scored with: a few odd
#: characters don't condemn a short text.
PRIOR_CHARACTERS = 100
#: Interquartile ranges above the third quartile that are still accepted.  The range
#: is taken as twice its upper half: copies of training text stretch the lower one.
FENCE = 8.0
#: One in so many trusted documents is held out of training: the limits come from
#: text that the model hasn't seen.  A language needs ``LEAST_HELD_OUT`` of them.
HOLD_OUT, LEAST_HELD_OUT = 5, 20

#: N-grams that one shard's table holds, about.
SHARD_GRAMS = 2_000_000
#: N-grams whose values every task holds, and the bits of the filter for the others.
COMMON_GRAMS, FILTER_BITS = 1 << 18, 1 << 25
#: Stands before the first and behind the last word of a text.
BOUNDARY = np.uint64(0x5851F42D4C957F2D)
BOUNDARY_SPELLED = -float(np.log(SYMBOLS))


def _symbol_table() -> np.ndarray:
    """Symbol of each ASCII character: a letter each for a-z, then groups."""
    table = np.full(256, 47, np.uint8)
    table[97:123] = np.arange(26)
    table[65:91] = 26 + np.arange(26) % 8
    table[48:58] = 34
    for symbol, characters in enumerate([b" \t", b"\n\r", b".", b",", b"!", b"?", b"\"'`", b"-_", b":;", b"()[]{}", b"#*$%&", b"|<>"], 35):
        table[list(characters)] = symbol
    return table


_TABLE = _symbol_table()
#: Kinds of characters by their first byte: 0 blanks, 1 letters and digits, 2 ASCII
#: signs, 3 characters that are words by themselves (such as Chinese ones).
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(33), 127]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 224)]] = 1
_KINDS[224:] = 3


def _word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: runs of characters of one kind."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _KINDS[data[heads]]
    new = np.ones(len(heads), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 3)
    new[np.searchsorted(heads, offsets[:-1][offsets[:-1] < offsets[1:]])] = True
    begins = np.flatnonzero(new)
    ends, solid = np.append(heads[begins[1:]], len(data))[: len(begins)], kinds[begins] > 0
    return heads[begins][solid], ends[solid]


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each character, and each text's first one.
    Every word begins as if behind line breaks, so it is always spelled alike."""
    data, offsets = text_bytes(column)
    heads = (data & 0xC0) != 0x80
    symbols = _TABLE[data].astype(np.int32)
    wide = data >= 0xC0
    following = np.append(data[1:], 0) if len(data) else data
    symbols[wide] = 48 + ((data[wide] ^ (following[wide] * 5)) & 15)
    places = np.concatenate([[0], np.cumsum(heads)])
    first = places[offsets]
    symbols = symbols[heads]
    codes, pad = symbols.copy(), _TABLE[10]
    starts = np.union1d(first[:-1][first[1:] > first[:-1]], places[_word_places(data, offsets)[0]])
    for back in range(1, ORDER):
        earlier = np.full(len(symbols), pad, np.int32)
        earlier[back:] = symbols[:-back]
        for k in range(back):
            at = starts + k
            earlier[at[at < len(symbols)]] = pad
        codes |= earlier << (6 * back)
    return codes, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int32)
    for piece in pieces(batches, 0):
        found, times = np.unique(_grams(piece.column(0))[0], return_counts=True)
        counts[found] += times.astype(np.int32)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen].astype(np.int64))], ["gram", "n"])


class Model(NamedTuple):
    """Steps of surprise for every character n-gram, and the mean surprise in nats."""

    surprise: np.ndarray
    mean: float


class WordModel(NamedTuple):
    """``gains`` (gram, gain, n): nats that each known word or pair saves against
    spelling; ``unknown``: nats that announce a spelled word; ``helpers``: the
    commonest n-grams, sorted, their gains, and a bit for each remainder that some
    n-gram leaves (plain arrays, which tasks can read without this library)."""

    gains: DataFrame
    unknown: float
    helpers: Broadcast


def common_gains(helpers: Broadcast, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams are among the commonest, and their gains (else 0)."""
    common, gains, _ = helpers.value
    if not len(common):
        return np.zeros(len(grams), bool), np.zeros(len(grams))
    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    found = common[place] == grams
    return found, np.where(found, gains[place], 0.0)


def may_know(helpers: Broadcast, grams: np.ndarray) -> np.ndarray:
    """False for n-grams that aren't in the tables; true for the rest and a few others."""
    bits = grams % np.uint64(FILTER_BITS)
    return (helpers.value[2][(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def pair_grams(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _named_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, words = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(pair_grams(before, words).view(np.int64)), batch.column(2), batch.column(3)], ["gram", "gain", "n"])


def word_model(gains: DataFrame, unknown: float) -> WordModel:
    """The model with its two helpers, made from the stored ``gains``."""
    common = gains.where("n > 1").orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).toArrow()
    grams, values = common["gram"].to_numpy().view(np.uint64), common["gain"].to_numpy()
    order = np.argsort(grams)
    place = F.col("gram").bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    bits = gains.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # FILTER_BITS / 64 rows at most
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    helpers = (grams[order], values[order], known.view(np.uint8))
    return WordModel(gains, unknown, gains.sparkSession.sparkContext.broadcast(helpers))


def _discounts(n: list[int]) -> list[float]:
    """What counts of 0, 1, 2 and more lose, from how many n-grams have counts 1 to 4."""
    n = [max(1, k) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(k, max(0.1 * k, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney probabilities of the last symbol, interpolated with
    those of the ``lower`` order."""
    discounts = np.array(_discounts([int(np.count_nonzero(counts == k)) for k in range(1, 5)]), np.float32)
    taken = discounts[np.minimum(counts, 3)]
    total = counts.sum(-1, keepdims=True, dtype=np.float64).astype(np.float32)
    left = np.where(total > 0, taken.sum(-1, keepdims=True) / np.maximum(total, 1), 1).astype(np.float32)
    taken = np.subtract(counts, taken, out=taken)
    taken /= np.maximum(total, 1)
    taken += left * lower
    return taken


def kneser_ney(grams: np.ndarray, n: np.ndarray) -> Model:
    """The model for 4-gram counts.  Lower orders count the distinct symbols in
    front of an n-gram, not its occurrences."""
    orders = [np.zeros((SYMBOLS,) * ORDER, np.int32)]
    orders[0].reshape(-1)[grams] = np.minimum(n, 2**31 - 1)
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(0, dtype=np.int32))
    p = np.full(1, 1 / SYMBOLS, np.float32)
    for counts in reversed(orders):
        p = _smoothed(counts, p)
    np.log(np.maximum(p, 1e-7, out=p), out=p)
    p *= -STEPS
    surprise = np.minimum(np.rint(p, out=p), 255).astype(np.uint8).reshape(-1)
    return Model(surprise, float((surprise[grams] * n.astype(float)).sum() / max(1, n.sum()) / STEPS))


def train(trusted: DataFrame, text: str = "text") -> Model:
    """Fit the model on every text of ``trusted``.  Without any text, all
    characters are equally likely."""
    counted = trusted.select(F.col(text).alias("text")).mapInArrow(_count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most 64**4 rows
    return kneser_ney(table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts that have any characters, each text closed by a boundary:
    their hashes, those of the pairs that they end, the words before, and the texts."""
    data, offsets = text_bytes(column)
    start, end = _word_places(data, offsets)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    closes = np.searchsorted(start, offsets[filled + 1])
    words = np.insert(span_hashes(data, start, end), closes, BOUNDARY)
    texts = np.insert(np.searchsorted(offsets, start, side="right") - 1, closes, filled)
    before = np.concatenate([[BOUNDARY], words[:-1]]).astype(np.uint64)[: len(words)]
    return words, pair_grams(before, words), before, texts


def _spelled(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Log-probabilities of spelling each word of ``_sequence``."""
    data, offsets = text_bytes(column)
    start, end = _word_places(data, offsets)
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sums = np.concatenate([[0], np.cumsum(table[_grams(column)[0]], dtype=np.int64)])
    closes = np.searchsorted(start, offsets[1:][offsets[1:] > offsets[:-1]])
    return np.insert((sums[places[start]] - sums[places[end]]) / STEPS, closes, BOUNDARY_SPELLED)


def _with_word_values(pairs: DataFrame, words: DataFrame, stage: Stage) -> DataFrame:
    """``pairs`` (before, word, n) with ``p`` of the word, and ``total`` and ``back`` of
    the one before.  The tasks hold the words with the most pairs; only pairs of other
    words, which are few, are moved to meet them."""
    chance, follows = words.select("word", "p"), words.select(F.col("word").alias("before"), "total", "back")
    common = stage.write(words.orderBy(F.desc("n"), "word").limit(COMMON_GRAMS))
    held = pairs.join(F.broadcast(common.select("word", "p")), "word", "left")
    held = held.join(F.broadcast(common.select(F.col("word").alias("before"), "total", "back")), "before", "left")
    whole = F.col("p").isNotNull() & F.col("total").isNotNull()
    rest = stage.write(held.where(~whole))
    rest = rest.where("p is not null").unionByName(rest.where("p is null").drop("p").join(chance, "word"))
    rest = rest.where("total is not null").unionByName(rest.where("total is null").drop("total", "back").join(follows, "before"))
    return held.where(whole).unionByName(rest)


def train_words(trusted: DataFrame, model: Model, stage: Stage, text: str = "text") -> WordModel:
    """Kneser-Ney gains of all words and word pairs of ``trusted``."""
    shared = trusted.sparkSession.sparkContext.broadcast(model.surprise)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 0):
            words, pairs, before, _ = _sequence(piece.column(0))
            _, at, n = np.unique(pairs, return_index=True, return_counts=True)
            by_word = np.argsort(words[at], kind="stable")  # equal words side by side compress well
            at, n = at[by_word], n[by_word]
            once = np.ones(len(at), bool)  # all but one row of a word leave its spelling out
            once[np.unique(words[at], return_index=True)[1]] = False
            spelled = pa.array(_spelled(piece.column(0), shared.value)[at], mask=once)
            columns = [pa.array(before[at].view(np.int64)), pa.array(words[at].view(np.int64)), spelled, pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["before", "word", "spelled", "n"])

    counted = trusted.select(F.col(text).alias("text")).mapInArrow(count, "before long, word long, spelled double, n long")
    pairs = stage.write(counted.groupBy("before", "word").agg(F.max("spelled").alias("spelled"), F.sum("n").alias("n")))
    kinds = stage.write(pairs.groupBy("word").agg(F.max("spelled").alias("spelled"), F.count(F.lit(1)).alias("n")))

    def discount(table: DataFrame) -> Column:
        found = table.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
        return F.element_at(F.array(*map(F.lit, _discounts(list(found)))), F.least(F.col("n"), F.lit(3)).cast("int") + 1)

    less, fewer = discount(pairs), discount(kinds)
    total, left = kinds.agg(F.sum("n"), F.sum(fewer)).first()
    if not total:
        return word_model(pairs.select(F.col("word").alias("gram"), F.lit(0.0).cast("float").alias("gain"), "n"), 0.0)
    unknown = left / total
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(less) / F.sum("n")).alias("back"))
    alone = (F.col("n") - fewer) / total + unknown * F.exp("spelled")
    words = stage.write(kinds.withColumn("p", alone).join(contexts, F.col("word") == F.col("before")).select("word", "spelled", "n", "p", "total", "back"))
    joined = _with_word_values(pairs.drop("spelled"), words, stage)
    lower = F.col("back") * F.col("p")
    gains = joined.select("before", "word", F.log((F.col("n") - less) / F.col("total") / lower + 1).cast("float").alias("gain"), "n")
    single = words.select(F.col("word").alias("gram"), (F.log(F.col("p") * F.col("back") / unknown) - F.col("spelled")).cast("float").alias("gain"), "n")
    stored = stage.write(gains.mapInArrow(_named_pairs, single.schema).union(single))
    stage.discard(pairs)
    return word_model(stored, -float(np.log(unknown)))


def _dealt(grams: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards of sorted n-grams, and where each one's lie."""
    cuts = np.searchsorted(grams, np.array([(k << 64) // shards for k in range(1, shards)], np.uint64))
    cuts = [0, *cuts.tolist(), len(grams)]
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)


#: Rows of a shard: parts of its table (n-grams and gains), and requests (each n-gram
#: once, in how many texts of a piece, in which ones and how often there).  A piece sends
#: its texts' keys once.
_DEALT = "shard int, request boolean, grams binary, numbers binary, at binary, times binary, piece long, keys binary"


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "request", "grams", "numbers", "at", "times", "piece", "keys"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the gains of each text's n-grams, one row per request.  A shard's table comes
    before its requests."""
    shard, parts, grams, gains = None, [], np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard, parts, grams, gains = row["shard"], [], np.zeros(0, np.uint64), np.zeros(0)
            found = np.frombuffer(row["grams"], np.uint64)
            if not row["request"]:
                parts.append((found, np.frombuffer(row["numbers"], np.float32)))
                continue
            if parts:
                grams, gains = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(grams)
                parts, grams, gains = [], grams[order], gains[order]
            shared, times = np.frombuffer(row["numbers"], np.int32), np.frombuffer(row["times"], np.int32)
            at = np.frombuffer(row["at"], f"u{len(row['at']) // len(times)}")
            place = np.minimum(np.searchsorted(grams, found), max(len(grams) - 1, 0))
            value = np.where(grams[place] == found, gains[place], 0.0) if len(grams) else np.zeros(len(found))
            sums = np.bincount(at, np.repeat(value, shared) * times)
            texts = np.flatnonzero(sums).astype(np.int32)
            columns = [[row["piece"]], [row["keys"]], [texts.tobytes()], [sums[texts].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), *[pa.binary()] * 3])], ["piece", "keys", "texts", "sums"])


def _added(answers: pa.Table) -> pa.Table:
    """The gains of a piece's texts from what all shards answered."""
    keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), np.int64)
    gains = np.zeros(len(keys))
    for texts, sums in zip(answers["texts"].to_pylist(), answers["sums"].to_pylist()):
        gains[np.frombuffer(texts, np.int32)] += np.frombuffer(sums, np.float64)
    return pa.table({"text_key": keys, "gain": gains})


def text_gains(documents: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """(text_key, gain) for each distinct text: the nats that its known words and pairs
    save, without the common ones.  Texts without any may be missing.  ``text_key`` is
    the text's 64-bit hash."""
    helpers = model.helpers
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-model.gains.count() // SHARD_GRAMS))

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, gains = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            rest = ~common_gains(helpers, grams)[0]
            grams, gains = grams[rest], gains[rest]
            order = np.argsort(grams)
            grams, gains = grams[order], gains[order]
            if len(grams):
                yield _packed([(k, False, grams[s].tobytes(), gains[s].tobytes(), b"", b"", None, b"") for k, s in _dealt(grams, shards)])

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            words, pairs, _, texts = _sequence(piece.column(1))
            grams, texts = np.concatenate([words, pairs]), np.concatenate([texts, texts])
            asked = may_know(helpers, grams) & ~common_gains(helpers, grams)[0]
            grams, texts = grams[asked], texts[asked]
            if not len(grams):
                continue
            order = np.lexsort((texts, grams))
            grams, texts = grams[order], texts[order]
            new = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])))
            times, grams, texts = np.diff(np.append(new, len(grams))).astype(np.int32), grams[new], texts[new]
            rows, number, keys = [], piece.column(2)[0].as_py(), piece.column(0).to_numpy().tobytes()
            once = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            shared, texts = np.diff(np.append(once, len(grams))).astype(np.int32), texts.astype(np.min_scalar_type(piece.num_rows))
            for k, s in _dealt(grams[once], shards):
                within = slice(once[s.start], once[s.stop] if s.stop < len(once) else None)
                rows.append((k, True, grams[once[s]].tobytes(), shared[s].tobytes(), texts[within].tobytes(), times[within].tobytes(), number, b"" if rows else keys))
            yield _packed(rows)

    numbered = documents.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("number"))
    dealt = model.gains.select("gram", "gain").mapInArrow(table, _DEALT).union(numbered.mapInArrow(requests, _DEALT)).repartition(shards, "shard").sortWithinPartitions("shard", "request")
    answers = dealt.mapInArrow(_look_up, "piece long, keys binary, texts binary, sums binary")
    gains = answers.groupBy("piece").applyInArrow(_added, "text_key long, gain double")
    return gains.groupBy("text_key").agg(F.max("gain").alias("gain"))  # copies of a text have the same


def measured(documents: DataFrame, model: Model, words: WordModel, gains: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``_nats``, the surprise of the whole text, and ``_characters``."""
    shared = documents.sparkSession.sparkContext.broadcast(model.surprise)
    names, unknown, helpers = documents.columns, words.unknown, words.helpers
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, at):
            grams, first = _grams(piece.column(at))
            sums = np.diff(np.concatenate([[0], np.cumsum(shared.value[grams], dtype=np.int64)])[first]) / STEPS
            single, pairs, _, texts = _sequence(piece.column(at))
            n = np.bincount(texts, minlength=piece.num_rows)
            sums += n * unknown - (n > 0) * BOUNDARY_SPELLED
            for grams in (single, pairs):
                sums -= np.bincount(texts, common_gains(helpers, grams)[1], piece.num_rows)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(sums), pa.array(np.diff(first).astype(np.int64))], [*names, "_nats", "_characters"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]
    spelled = documents.mapInArrow(run, ", ".join([*columns, "_nats double", "_characters long"])).withColumn("_key", F.xxhash64(text))
    saved = gains.select(F.col("text_key").alias("_key"), F.col("gain").alias("_gain"))
    return spelled.join(small_side(saved), "_key", "left").select(
        *[F.col(f"`{c}`") for c in names], (F.col("_nats") - F.coalesce("_gain", F.lit(0.0))).alias("_nats"), "_characters"
    )


def judged(documents: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``documents`` with ``surprise``, ``perplexity``, ``threshold`` and ``kept``.

    ``trusted_ids`` has the ids of trusted documents in column ``doc_id``.  A
    language with little trusted text (a null language counts as one) takes the
    limits of all trusted text; with none at all, everything is kept.  An empty
    or null text is kept.  Repeated rows each keep their own result.
    """
    stage = Stage(documents.sparkSession, "language-model")
    ids = stage.write(trusted_ids.select(F.col(doc_id).alias("trusted_id")).where("trusted_id is not null").distinct())
    trusted = documents.select(doc_id, F.coalesce(lang, F.lit("")).alias("language"), F.col(text).alias("text"))
    trusted = trusted.join(small_side(ids), F.col(doc_id) == F.col("trusted_id"))
    unseen = F.pmod(F.xxhash64("trusted_id"), F.lit(HOLD_OUT)) == 0
    model = train(trusted.where(~unseen))
    words = train_words(trusted.where(~unseen), model, stage)
    gains = stage.write(text_gains(documents, words, text))
    known = stage.write(measured(trusted.where(unseen).select("language", "text"), model, words, gains).select("language", "_nats", "_characters"))
    mean = known.agg(F.sum("_nats") / F.nullif(F.sum("_characters"), F.lit(0))).first()[0] or model.mean
    surprise = (F.col("_nats") + PRIOR_CHARACTERS * mean) / (F.col("_characters") + PRIOR_CHARACTERS)
    known = known.withColumn("surprise", surprise)
    quartiles = F.percentile_approx("surprise", [0.5, 0.75], 10_000).alias("q")
    fence = lambda q: q[1] + FENCE * 2 * (q[1] - q[0])
    everywhere = known.agg(quartiles).first()["q"]
    default = F.lit(float(fence(everywhere)) if everywhere else float("inf"))
    limits = stage.write(known.groupBy("language").agg(quartiles, F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_HELD_OUT).select(F.col("language").alias("_language"), fence(F.col("q")).alias("_limit")))
    perplexity = F.when(F.col("_characters") > 0, F.exp(F.col("_nats") / F.col("_characters")))
    scored = measured(documents.drop("surprise", "perplexity", "threshold", "kept"), model, words, gains, text)
    scored = scored.withColumn("surprise", surprise).withColumn("perplexity", perplexity).drop("_nats", "_characters")
    return (
        scored.join(small_side(limits), F.coalesce(scored[lang], F.lit("")) == limits["_language"], "left")
        .withColumn("threshold", F.coalesce("_limit", default)).drop("_language", "_limit")
        .withColumn("kept", F.col("surprise") <= F.col("threshold"))
    )


def classify(documents: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(doc_id, lang, perplexity, surprise, threshold, kept) per document."""
    return judged(documents.select(doc_id, text, lang), trusted_ids, doc_id, text, lang).select(
        doc_id, lang, "perplexity", "surprise", "threshold", "kept"
    )


def accepted(documents: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``documents`` that the classifier keeps, whatever further
    columns they have."""
    names = {c: f"_column{i}" for i, c in enumerate(documents.columns)}
    ids = trusted_ids.select(F.col(doc_id).alias(names[doc_id]))
    scored = judged(documents.toDF(*names.values()), ids, names[doc_id], names[text], names[lang])
    return scored.where("kept").select(*names.values()).toDF(*names)
