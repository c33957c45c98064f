"""Quality rules for documents, run as a short-circuit cascade.

A rule rejects documents by one measure of the text.  Each rule's cost and its
share of rejections are estimated on a sample; the cascade then runs the rules
by rejections per cost, highest first, and a rejected document skips the rest.
The order changes how long the cascade takes, never which documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.words import Words, pieces, span_hashes, split_words, windows

SAMPLE_DOCUMENTS = 2000


class Texts:
    """Measures of some texts, each computed once and only when asked for."""

    def __init__(self, column: pa.Array):
        self.column, self._known = column, {}

    def __len__(self) -> int:
        return len(self.column)

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = MEASURES[measure](self)
        return self._known[measure]

    @property
    def words(self) -> Words:
        if "words" not in self._known:
            self._known["words"] = split_words(self.column, lower=False)
        return self._known["words"]

    def only(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows``, with the measures known so far."""
        if len(rows) == len(self):
            return self
        some = Texts(self.column.take(pa.array(rows)))
        some._known = {k: v[rows] for k, v in self._known.items() if k != "words"}
        return some

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each text."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[self.words.offsets])


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACES = _among(b" \t\n\v\f\r")
_SYMBOLS = _among(b"#*$%&|<>")
_UPPER, _LETTERS = _among(bytes(range(65, 91))), _among(bytes([*range(65, 91), *range(97, 123)]))
_REPEAT_WINDOW = 8


def _word_chars(t: Texts) -> np.ndarray:
    data = t.words.data
    return t.total(~_SPACES[data] & ((data & 0xC0) != 0x80))  # a code point's first byte


def _lines(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines that hold a word, and each text's first one."""
    w = t.words
    breaks = np.flatnonzero(w.data == 10)
    edges = np.union1d(breaks + 1, w.offsets[:-1])
    edges = edges[edges < len(w.data)]
    ends = np.append(edges[1:], len(w.data))
    ends = ends - (w.data[np.maximum(ends, 1) - 1] == 10) if len(edges) else ends[:0]
    filled = np.searchsorted(w.start, ends) > np.searchsorted(w.start, edges)
    edges, ends = edges[filled], ends[filled]
    return span_hashes(w.data, edges, ends), np.searchsorted(edges, w.offsets)


def _duplicate_lines(t: Texts) -> np.ndarray:
    hashes, first = _lines(t)
    return np.array([b - a - len(np.unique(hashes[a:b])) if b - a > 1 else 0 for a, b in zip(first[:-1], first[1:])], np.int64)


def _repeated_words(t: Texts) -> np.ndarray:
    """Words inside 8-word windows that the text holds twice or more."""
    w, out = t.words, np.zeros(len(t), np.int64)
    runs = windows(w.hashes, _REPEAT_WINDOW)
    for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
        n = b - a - _REPEAT_WINDOW + 1
        if n < 2:
            continue
        own = runs[a : a + n]
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        if same.any():
            at = np.union1d(order[1:][same], order[:-1][same])
            steps = np.zeros(b - a + 1, np.int64)
            steps[at] += 1
            steps[at + _REPEAT_WINDOW] -= 1
            out[i] = np.count_nonzero(np.cumsum(steps)[:-1])
    return out


def _distinct_words(t: Texts) -> np.ndarray:
    w = t.words
    return np.array([len(np.unique(w.hashes[a:b])) for a, b in zip(w.first[:-1], w.first[1:])], np.int64)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: np.diff(t.words.first),
    "word_chars": _word_chars,
    "n_symbols": lambda t: t.total(_SYMBOLS[t.words.data]),
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
    "n_distinct_words": _distinct_words,
    "n_upper": lambda t: t.total(_UPPER[t.words.data]),
    "n_letters": lambda t: t.total(_LETTERS[t.words.data]),
}


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = [
    Rule("too_short", lambda t: t["n_words"] < 20),
    Rule("repeated_passages", lambda t: 100 * t["n_repeat_words"] > 30 * t["n_words"]),
]
RULES = [
    *BASE_RULES,
    Rule("symbols", lambda t: 4 * t["n_symbols"] > t["n_words"]),
    Rule("few_distinct_words", lambda t: t["n_distinct_words"] ** 2 < t["n_words"]),
    Rule("word_length", lambda t: (t["word_chars"] > 20 * t["n_words"]) | (t["word_chars"] < 2 * t["n_words"])),
    Rule("capitals", lambda t: 2 * t["n_upper"] > t["n_letters"] + 10),
]


def _trial(rules: list[Rule]):
    """Rows (rule, seconds, rejected, seen) of one task's part of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected, seen = np.zeros(len(rules)), np.zeros(len(rules), np.int64), 0
        for piece in pieces(batches, 0):
            seen += piece.num_rows
            for i, rule in enumerate(rules):
                texts = Texts(piece.column(0))
                texts.words  # shared by all rules
                began = time.process_time()
                rejected[i] += np.count_nonzero(rule.rejects(texts))
                spent[i] += time.process_time() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int64()), pa.array(spent), pa.array(rejected), pa.array([seen] * len(rules), pa.int64())],
            ["rule", "seconds", "rejected", "seen"],
        )

    return run


def cascade_order(documents: DataFrame, rules: list[Rule], text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules`` by rejections per second on at most ``sample`` documents."""
    trials = (
        documents.select(F.col(text).alias("text")).limit(sample)
        .mapInArrow(_trial(rules), "rule long, seconds double, rejected long, seen long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    )
    value = {r["rule"]: r["rejected"] / (r["seconds"] + 1e-6) for r in trials}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-value.get(i, 0), i))]


def apply_rules(
    documents: DataFrame, rules: list[Rule] | None = None, measures: list[str] | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, the ``measures`` asked for (long) and
    ``kept``, false if any rule rejects it.

    A null text counts as empty.  An empty table gives an empty result.
    Repeated rows each keep their own result; other columns are ignored.
    """
    measures = list(measures or [])
    ordered = cascade_order(documents, list(rules or RULES), text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            texts = Texts(piece.column(1))
            asked = [pa.array(texts[m].astype(np.int64)) for m in measures]
            rows = np.arange(len(texts))
            left = texts
            for rule in ordered:
                if not len(rows):
                    break
                good = np.flatnonzero(~rule.rejects(left))
                rows, left = rows[good], left.only(good)
            kept = np.zeros(len(texts), bool)
            kept[rows] = True
            yield pa.RecordBatch.from_arrays([piece.column(0), *asked, pa.array(kept)], ["id", *measures, "kept"])

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    columns = ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *(f"{m} long" for m in measures), "kept boolean"])
    return source.mapInArrow(run, columns).withColumnRenamed("id", doc_id)


def quality_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The cascade's verdict beside the measures that it rests on."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return apply_rules(documents, RULES, measures, doc_id, text).select(doc_id, *measures, failed.alias("base_failed"), "kept")
