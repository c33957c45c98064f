"""Uploads in real folders, loaded in turn into one warehouse."""

import json
import os

from gradelake.plans import jobs as J


# Made-up transcripts.
def transcript(student, name, *rows):
    return json.dumps([[f"NRP / Nama : {student} / {name}\n", [[list(r) for r in rows]]]]).encode()


def test_two_folders_in_turn(spark, tmp_path, scratch):
    april, may = tmp_path / "april", tmp_path / "may"
    april.mkdir()
    may.mkdir()
    algebra, logic = ("IF1001", "Algebra", "3"), ("IF1002", "Logic", "1")
    (april / "a.pdf").write_bytes(transcript("5025201001", "Ani", (*algebra, "2023/Gs", "A")))
    (april / "b.pdf").write_bytes(transcript("5025201002", "Budi", (*algebra, "2023/Gs", "D")))
    # Deliberately broken uploads: none may stop the load.
    (april / "surrogate.pdf").write_bytes(b'[["\\ud800", []]]')
    (april / "random.pdf").write_bytes(bytes(range(256)))
    (april / "cut.pdf").write_bytes(transcript("5025201003", "Citra", (*algebra, "2023/Gs", "A"))[:40])
    (april / "empty.pdf").write_bytes(b"[]")
    (may / "a.pdf").write_bytes(transcript("5025201001", "Ani", (*logic, "2023/Gn", "C")))

    first = J.ingest_folder(spark, str(april), f"{scratch}/april").collect()
    assert [(r.student_id, float(r.gpa)) for r in sorted(first, key=lambda r: r["rank"])] == [("5025201001", 4.0), ("5025201002", 1.0)]
    J.ingest_folder(spark, str(may), f"{scratch}/may", stored=f"{scratch}/april")
    after = {r.student_id: float(r.gpa) for r in J.student_gpa(spark, f"{scratch}/may").collect()}
    assert after == {"5025201001": 3.5, "5025201002": 1.0}
    failing = {r.course_name for r in J.course_failure_rate(spark, f"{scratch}/may").collect()}
    assert failing == {"Algebra", "Logic"}


def _files(folder, **content):
    for i, (name, data) in enumerate(content.items()):
        (folder / f"{name}.pdf").write_bytes(data)
        os.utime(folder / f"{name}.pdf", (1_700_000_000 + i, 1_700_000_000 + i))


def test_folders_in_turn_give_a_row_each(spark, tmp_path, scratch):
    algebra, logic = ("IF1001", "Algebra", "3"), ("IF1002", "Logic", "1")
    first, second, none = (tmp_path / n for n in ("first", "second", "none"))
    for folder in (first, second, none):
        folder.mkdir()
    _files(first, a=transcript("5025201001", "Ani", (*algebra, "2023/Gs", "A")), bad=b"made-up broken upload")
    _files(second, a=transcript("5025201001", "Ani", ("IF1001", "Algebra", "4", "2023/Gs", "E"), (*logic, "2023/Gn", "C")), b=transcript("5025201002", "Budi", (*logic, "2023/Gn", "E")))
    rows = J.ingest_real_folders_in_turn(spark, f"{first},{second},{none},{second}", f"{scratch}/turns").orderBy("run").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, 1, 1, 1, 1, 1, 0, 1), (2, 2, 1, 1, 1, 2, 1, 1), (0, 0, 0, 0, 0, 0, 0, 1), (2, 2, 0, 0, 0, 0, 0, 1)]
    assert spark.read.parquet(f"{scratch}/turns/reports/gpa_ranking").count() == 1
