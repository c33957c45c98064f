"""Fill-in-the-middle examples: a text's middle is moved behind its suffix.

Two cuts, drawn from a hash of the document's id, part a text into prefix,
middle and suffix.  The text lies in one bytearray: sentinels are inserted at the
cuts, then neighbouring blocks change places by three reversals.  The same
rotations backwards restore the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from gradelake.llm.words import pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are rearranged, and of these the part that begins
#: with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20


class Example(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def exchange(data: bytearray, begin: int, middle: int, end: int) -> None:
    """Swap the blocks ``begin:middle`` and ``middle:end`` in place."""
    for a, b in ((begin, middle), (middle, end), (begin, end)):
        data[a:b] = data[a:b][::-1]


def draws(doc_id: object, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, doc_id: object, seed: int = 1) -> Example:
    """A UTF-8 text as an infilling example; its cuts fall between characters."""
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    n = len(starts)
    one, two, whether, which = draws(doc_id, seed)
    if not n or whether % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Example(n, "plain", None, None, text)
    first, second = sorted((one % (n + 1), two % (n + 1)))
    at = lambda k: int(starts[k]) if k < n else len(text)
    data = bytearray(text)
    data[at(second) : at(second)] = SUFFIX
    data[at(first) : at(first)] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = at(first) + 3, at(second) + 6
    if which % 100 < SUFFIX_FIRST:
        exchange(data, 0, suffix, len(data))
        form = "spm"
    else:
        exchange(data, middle, suffix, len(data))
        form = "psm"
    return Example(n, form, first, second - first, bytes(data))


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``output`` from."""
    if form == "plain":
        return output
    data = bytearray(output)
    if form == "spm":
        exchange(data, 0, data.index(PREFIX), len(data))
    else:
        suffix, middle = data.index(SUFFIX), data.index(MIDDLE)
        exchange(data, suffix, middle, len(data))
    suffix, middle = data.index(SUFFIX), data.index(MIDDLE)
    del data[suffix : suffix + 3], data[middle : middle + 3], data[:3]
    return bytes(data)


def _binary(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def infilling_examples(documents: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document.

    ``form`` is psm or spm by the order of the parts, or plain for texts that stay
    as they are: empty ones, those that hold a sentinel, and a fixed share.  A null
    text is empty; a null id draws as an empty one.  Repeated rows give equal
    examples.  An empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            made = [rearrange(t, i, seed) for i, t in zip(piece.column(0).to_pylist(), _binary(piece.column(1)))]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)]
            yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["id", *Example._fields])

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    made = source.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", doc_id)


def restored_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with the column ``restored``: each text rebuilt from its
    output and form."""
    schema = StructType([*examples.schema.fields, StructField("restored", BinaryType())])
    names = examples.columns
    at, form = names.index("output"), names.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, at):
            texts = [restored(o, f) for o, f in zip(_binary(piece.column(at)), piece.column(form).to_pylist())]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.binary())], [*names, "restored"])

    return examples.mapInArrow(run, schema).withColumn("restored", F.col("restored").cast("string"))


def infilling_report(documents: DataFrame) -> DataFrame:
    """Cuts of all examples, and checksums of their outputs and restored texts."""
    made = restored_texts(infilling_examples(documents))
    sums = [F.sha2(F.col(c), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)
