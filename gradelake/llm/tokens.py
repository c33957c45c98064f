"""Token counts of whole texts, with very long texts encoded in chunks.

A tokenizer first splits a text into pre-tokens, from left to right, and then
encodes each by itself.  So a task encodes each distinct pre-token once.

A long text is cut into overlapping chunks.  Where two chunks both begin a
pre-token at the same place, with text to spare behind it, everything after that
place is split alike, and the chunks are spliced there: counts equal those of
the whole text.  If an overlap has no such place, it is widened until it has, or
until the chunk reaches the end of the text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradelake.llm.words import pieces

CHUNK, OVERLAP = 1 << 16, 256
#: Characters behind a splice that both chunks must still see: more than a
#: tokenizer looks ahead, and than a special token is long.
MARGIN = 64
#: Pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 500_000
#: How byte-level BPE tokenizers split a text.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode`` gives them, without added begin
    and end tokens, truncation or padding.

    Byte-level tokenizers without a normalizer take the short way over distinct
    pre-tokens; any other one, and any text that holds a special token's string,
    is encoded by the library as it stands.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.known = tokenizer, {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        layout = json.loads(tokenizer.to_str())
        split = layout.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.pattern = regex.compile(BYTE_LEVEL) if plain and not layout.get("normalizer") else None

    def _splits(self, text: str) -> bool:
        return self.pattern is not None and not any(s in text for s in self.special)

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in parts if p not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))

    def _encoded(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each pre-token begins, and the tokens before it (and in all)."""
        if self._splits(text):
            parts = self.pattern.findall(text)
            self._learn({*parts})
            sizes = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            return np.cumsum(lengths) - lengths, np.concatenate([[0], np.cumsum(sizes)])
        code = self.tokenizer.encode(text, add_special_tokens=False)
        words = code.word_ids
        first = [i for i, (a, b) in enumerate(code.offsets) if b > a and (i == 0 or words[i] != words[i - 1] or words[i] is None)]
        return np.array([code.offsets[i][0] for i in first], np.int64), np.array([*first, len(words)], np.int64)

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        start, end, total, done = 0, min(len(text), chunk + overlap), 0, 0
        begins, before = self._encoded(text[:end])
        while end < len(text):
            reach = overlap
            while True:
                next_start = max(start, end - reach)
                next_end = min(len(text), end + chunk)
                next_begins, next_before = self._encoded(text[next_start:next_end])
                shared = np.intersect1d(begins + start, next_begins + next_start)
                least = next_start + (MARGIN if next_start > start else 0)
                shared = shared[(shared > least) & (shared < end - MARGIN)]
                if len(shared):
                    break
                reach *= 2  # no common boundary: let both chunks see more
                end = min(len(text), end + reach)
                begins, before = self._encoded(text[start:end])
                if end == len(text):
                    return total + int(before[-1]) - done
            at = shared[0]
            total += int(before[np.searchsorted(begins, at - start)]) - done
            done = int(next_before[np.searchsorted(next_begins, at - next_start)])
            start, end, begins, before = next_start, next_end, next_begins, next_before
        return total + int(before[-1]) - done

    def counts(self, texts: list[str]) -> list[int]:
        split = {i: self.pattern.findall(t) for i, t in enumerate(texts) if len(t) <= CHUNK and self._splits(t)}
        self._learn(set().union(*split.values()))
        # Summed up before any other text is encoded, which may make the counter forget.
        short = {i: sum(map(self.known.__getitem__, parts)) for i, parts in split.items()}
        return [short[i] if i in short else self.count(t) for i, t in enumerate(texts)]


def token_counts(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per document, by the tokenizer in a
    ``tokenizers`` JSON file.

    A null or empty text has no bytes and no tokens.  Repeated rows each keep
    their own result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"tokenizer": Tokenizer.from_file(tokenizer_file)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        held = shared.value  # lives as long as the Python worker, so later tasks know what earlier ones learned
        counter = held.get("counter") or held.setdefault("counter", TokenCounter(held["tokenizer"]))
        for piece in pieces(batches, 1):
            counts = counter.counts([t or "" for t in piece.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    some = F.coalesce(F.col(text), F.lit(""))
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.octet_length(some).cast("long").alias("n_bytes"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", doc_id)
