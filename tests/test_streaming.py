"""Streaming ingest over a landing folder that the test fills with made-up
transcript files, compared with the batch jobs over the same files."""

import json
import os
import tempfile

import pytest

from gradelake.operators.extract import extract
from gradelake.session import run_folder
from gradelake.sources.warehouse import empty_warehouse
from gradelake.streaming import ingest as I


def _doc(sid, name, rows):
    return json.dumps([[f"NRP / Nama : {sid} / {name}", [rows]]]).encode("utf-8")


# Made-up uploads: (file name, modification time, bytes).
FIRST = [
    ("s1.pdf", 1_700_000_000, _doc("5026230001", "Ana", [["IF1001", "Intro", "3", "2023/Gs", "A"], ["MA1001", "Calc", "2", "2023/Gs", "E"]])),
    ("s2.pdf", 1_700_000_100, _doc("5026230002", "Budi", [["IF1001", "Intro", "3", "2023/Gs", "B"]])),
    ("s1 (1).pdf", 1_700_000_200, _doc("5026230001", "Ana Putri", [["MA1001", "Calculus", "3", "2023/Gs", "A"]])),
    ("old.pdf", 1_600_000_000, _doc("5026230003", "Cita", [["IF1001", "Intro", "3", "2022/Gn", "C"]])),
    ("bad.pdf", 1_700_000_300, b"\x00\x01 not json"),
    ("upper.PDF", 1_700_000_400, _doc("5026230009", "Skip", [["IF1001", "Intro", "3", "2023/Gs", "A"]])),
    ("part.pdf.part", 1_700_000_500, b"[]"),
    ("none.pdf", 1_700_000_550, b"[]"),
    (".hidden.pdf", 1_700_000_600, _doc("5026230009", "Skip", [["IF1001", "Intro", "3", "2023/Gs", "A"]])),
    ("arsip/s9.pdf", 1_700_000_700, _doc("5026230009", "Skip", [["IF1001", "Intro", "3", "2023/Gs", "A"]])),
]
LATER = [
    ("s4.pdf", 1_700_001_000, _doc("5026230004", "Dewi", [["IF1002", "Algo", "4", "2024/Gs", "AB"]])),
    ("late.pdf", 1_650_000_000, _doc("5026230002", "Budi S", [["IF1002", "Algo", "4", "2023/Gn", "D"]])),
]


def _write(root, files):
    for name, mtime, content in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="gradelake-landing-")
    _write(root, FIRST)
    return root


def test_stream_status_counts(spark, landing):
    base = run_folder(spark, "stream-status-test")
    grades = empty_warehouse(spark).grade_dim
    out = I.stream_status_counts(spark, "file:" + landing, grades, f"{base}/out", f"{base}/ck", max_files_per_trigger=3)
    got = {(str(r.upload_date), r.status): r.files for r in out.collect()}
    assert got == {
        ("2023-11-14", "loaded"): 3,
        ("2020-09-13", "loaded"): 1,
        ("2023-11-14", "decode_error"): 1,
        ("2023-11-14", "no_header"): 1,
    }
