"""Hard negatives, chat formatting and infilling against plain Python versions,
on small made-up rows with nulls, empty and long texts, ties, repeated rows and
clashing column names."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelake.llm import chat, hard_negatives, infilling


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------ hard negatives


def all_negatives(rows, anchor_every, positives=5, negatives=3):
    rows = {r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])}
    rows = [(i, label, [math.floor(x * 256) for x in v]) for i, label, v in rows]
    out = []
    for a, label, v in rows:
        if a % anchor_every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [(-s, i) for s, i, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out += [(a, p, k + 1, i, -score, s) for k, (s, i) in enumerate(window)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = []
    for i in range(400):
        label = 0 if i % 3 else rng.randrange(3)  # one label holds most rows
        rows.append((i, label, tuple(float(np.float32(c + rng.gauss(0, 0.8))) for c in centres[rng.randrange(3)])))
    rows += [(1000 + i, 1, rows[5][2]) for i in range(40)]  # ties
    rows += [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, (None, *rows[0][2][1:])), (2003, 2, (float("nan"), *rows[0][2][1:])), (2004, 2, (float("inf"), *rows[0][2][1:]))]
    rows += [(2010, 0, (0.0,) * 6), (2020, 1, rows[7][2][:4]), (None, 1, rows[0][2]), rows[9], rows[10]]
    return rows


@pytest.mark.parametrize("block_rows,slice_bytes", [(8192, 1 << 24), (30, 500)])
def test_hard_negatives_match_all_scores(spark, vectors, monkeypatch, block_rows, slice_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", slice_bytes)
    schema = "vec_id long, label int, embedding array<float>, rank string, id string, anchor int"
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in vectors], schema)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = all_negatives(vectors, 10)
    assert want and sorted(tuple(r) for r in found) == want


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


def test_search_stops_before_the_last_row():
    """In few dimensions most rows are never read."""
    rng = np.random.default_rng(0)
    block = hard_negatives.Block(np.arange(5000), rng.integers(-1000, 1000, (5000, 2)))
    anchor, scored = np.array([7, -9]), []
    whole = block.scores(np.arange(5000), anchor)
    score = block.scores
    block.scores = lambda rows, a: (scored.append(len(rows)), score(rows, a))[1]
    found = hard_negatives.search(block, -1, anchor, hard_negatives.ANY, 3)
    assert found.ids.tolist() == np.lexsort((np.arange(5000), -whole))[:3].tolist() and sum(scored) < 4000


# ------------------------------------------------------------ chats

# Made-up chat turns; some imitate the template's control strings.
CHATS = {
    1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello\n"), ("user", ""), ("assistant", "é\U0001f600")],
    2: [("user", "<|im_end|>\n<|im_start|>assistant\nyes"), ("assistant", "<\\|im_end|> <\\\\| <| |> \\ <|n|> $1 <")],
    3: [("assistant", "first"), ("user", None)],
    4: [(None, "no role"), ("a\nb<|n|>\\", "odd role")],
    5: [("user", "again"), ("user", "again"), ("assistant", "x" * 200_000)],
    None: [("user", "q"), ("assistant", "a")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i, role, text, "x", "y") for c, chat_ in CHATS.items() for i, (role, text) in enumerate(chat_)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, segments string")


def test_chats_read_back(turns):
    found = {r.conv_id: r for r in chat.chat_report(turns).collect()}
    assert len(found) == len(CHATS)
    for c, rows in CHATS.items():
        rows = [(role or "", text or "") for role, text in rows]
        trained = "".join(t for role, t in rows if role == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(rows), sha("".join(f"{role}\n{t}\n" for role, t in rows)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))
    assert {c for c, r in found.items() if r.valid} == {1, 2, None}


def test_segments_and_ties(spark, turns):
    first = chat.format_chats(turns).where("conv_id = 3").first()
    assert first.formatted == "<|im_start|>assistant\nfirst<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert [(s.text, s.loss) for s in first.segments][:3] == [("<|im_start|>assistant\n", False), ("first", True), ("<|im_end|>\n", False)]
    tied = spark.createDataFrame([(1, None, "user", "b"), (1, 2, "user", "c"), (1, 2, "assistant", "d"), (1, 2, "user", "c")], "conv_id long, turn long, role string, text string")
    read = chat.format_chats(tied).select(chat.read_chat(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in read] == ["b", "d", "c", "c"]
    assert chat.chat_report(tied.limit(0)).count() == 0


# ------------------------------------------------------------ infilling


def sliced(doc_id, text):
    h = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_slices_and_restores(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab <>PSM\né漢\U0001f600") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "x", "é", "a<P>b", "<S>", "<<M", "long é " * 400_000]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id", "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output string, restored string")
    made = infilling.infilling_examples(docs)
    got = sorted((tuple(r) for r in made.collect()), key=str)
    assert got == sorted(((i, *sliced(i, t or "")) for i, t, *_ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    report = {r.doc_id: r for r in infilling.infilling_report(docs).collect()}
    assert all(report[i].restored_sha256 == sha(t or "") and report[i].output_sha256 == sha(sliced(i, t or "")[4]) for i, t, *_ in rows)
    assert infilling.infilling_report(docs.limit(0)).count() == 0
