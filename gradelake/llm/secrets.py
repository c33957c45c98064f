"""Secrets in whole texts: known patterns, and novel strings beside sensitive words.

Known kinds come from patterns.  Other long strings near a sensitive word are
measured by zstandard: how many bytes does the string add when the compressor
already knows the text around it and common identifiers?  Words, names and
repeated values add little; a random key adds about as much as its alphabet
can hold.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.words import pieces, text_bytes

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 12, "access": 18, "hex": 16}
KINDS = ["assign", "access", "hex", "novel"]

#: Words that announce a secret, and the longest way from one to its value.
SENSITIVE = re.compile(r"password|passwd|pwd|secret|token|api.?key|private.?key|credential|bearer|authorization|signature", re.ASCII | re.IGNORECASE)
REACH = 48
#: An equals sign belongs to a value as padding at its end only: what stands
#: before one is a name.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
CONTEXT = 1024
#: A string is novel from this share of the bytes that random characters would add.
NOVELTY = 0.85
#: Bytes that the compressor spends on a code table before characters take less
#: than a byte each.
CODE_TABLE = 16
_ALPHABETS = [(re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[+/_-]"), 2)]
_HEX_VALUE = re.compile("[0-9a-f]+|[0-9A-F]+")
IDENTIFIERS = """abstract access account address admin application argument array async attribute authorization await backend
base64 bearer boolean buffer bytes cache callback certificate channel class client cluster column command config
configuration connection const constructor container content context controller cookie count create credential
current database default delete deploy description development directory document domain element email enable endpoint
environment error event example exception export expression factory false field file filename filter format function
generate global group handler hash header host http https identifier image import index initialize input instance
integer interface internal iterator json kubernetes language length library license listener local location logger
manager message metadata method model module mutable namespace network node null number object operation option
output package parameter parent parse password path pattern placeholder platform plugin pointer port prefix private
process production project promise properties protected provider proxy public query queue reader record reference
register release remote request resource response result return route runtime schema schedule secret security
sequence serialize server service session settings signature source standard static status storage stream string
struct suffix switch system table target template thread timeout timestamp token transaction transform true type
undefined update upload username utility validate value variable version virtual volume widget window worker
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxxxxxxxxxx 0000000000000000"""

_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[list(b"0123456789abcdef")] = True
_HINTS = [b"password", b"passwd", b"pwd", b"secret", b"token", b"api", b"private", b"credential", b"bearer", b"authorization", b"signature", b"akia"]


def random_bytes(value: str) -> float:
    """Bytes that random characters of ``value``'s length and alphabet add."""
    alphabet = 16 if _HEX_VALUE.fullmatch(value) else sum(n for part, n in _ALPHABETS if part.search(value))
    return min(len(value), len(value) * math.log2(max(alphabet, 2)) / 8 + CODE_TABLE)


def novelty(value: str, around: str) -> float:
    """Bytes that ``value`` adds to a compressor that knows ``around`` and the
    common identifiers, as a share of what random characters would add."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False)
    return (len(packer.compress(value.encode())) - len(packer.compress(b""))) / random_bytes(value)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns, leftmost without overlap per kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST["assign"]]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[0]) >= LEAST[kind]]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def novel_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Incompressible strings shortly behind a sensitive word, outside ``taken``."""
    found, ends = [], [m.end() for m in SENSITIVE.finditer(text)]
    at = 0
    for m in CANDIDATE.finditer(text) if ends else ():
        start, end = m.span()
        while at + 1 < len(ends) and ends[at + 1] <= start:
            at += 1
        near = ends[at] <= start <= ends[at] + REACH and text[end : end + 1] != "="
        mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
        if near and mixed and not any(a < end and start < b for a, b, _ in taken):
            if novelty(m[0], text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]) >= NOVELTY:
                found.append((start, end, "novel"))
    return found


def _suspects(column: pa.Array) -> np.ndarray:
    """Rows that can hold a span: those with a hint word or a long hex run."""
    data, offsets = text_bytes(column)
    flags = np.zeros(len(column), bool)
    breaks = np.union1d(np.flatnonzero(~_HEX_BYTES[data]), offsets[1:-1] - 1)
    edges = np.concatenate([[-1], breaks, [len(data)]])
    long = np.flatnonzero(np.diff(edges) >= LEAST["hex"])
    flags[np.minimum(np.searchsorted(offsets, edges[long] + 1, side="right") - 1, len(flags) - 1)] = True
    low = data.tobytes().lower()
    for hint in _HINTS:
        at = low.find(hint)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            flags[row] = True
            at = low.find(hint, int(offsets[row + 1]))
    return np.flatnonzero(flags)


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, end,
    kind) in code points, by start.

    A null or empty text has no spans.  Repeated rows each keep their own
    result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            found: list[list] = [[] for _ in range(piece.num_rows)]
            for row in _suspects(piece.column(1)) if piece.num_rows else ():
                value = piece.column(1)[int(row)].as_py() or ""
                known = known_spans(value)
                spans = sorted(known + novel_spans(value, known), key=lambda s: (s[0], KINDS.index(s[2])))
                found[row] = [{"start": a, "end": b, "kind": k} for a, b, k in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(found, kind)], ["id", "spans"])

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, spans array<struct<start:long,end:long,kind:string>>").withColumnRenamed("id", doc_id)


def secret_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each known kind, a checksum of the known spans, and all spans."""
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter(spans, lambda s: s["kind"] != "novel"))
    return find_secrets(documents, doc_id, text).select(
        doc_id, of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"), listed(spans).alias("spans"),
    )
