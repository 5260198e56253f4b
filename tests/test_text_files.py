"""Raw files read as numbered lines give the same results as the line tables."""

from __future__ import annotations

import datetime as dt

from tessera.plans import ingest
from tessera.operators import cleaning
from tessera.sources import measure_csv, text_files


def _write(path, text: str) -> None:
    path.write_bytes(text.encode("utf-8"))


def test_csv_files(spark, tmp_path):
    # Made-up measurement files: one with a byte-order mark, one with CR line ends.
    folder = tmp_path / "measures"
    folder.mkdir()
    _write(folder / "a.csv", "﻿breed,height,weight\nPug,12,8\n\nLab,n/a,30\n")
    _write(folder / "b.csv", "breed,height,weight,age\r\nHound,30,70,4\r\nHound,30\r\n")
    lines = text_files.read_lines(spark, str(folder), name_from=str(folder))
    got = {(r["file"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got == {("a.csv", 0): "﻿breed,height,weight", ("a.csv", 1): "Pug,12,8", ("a.csv", 2): "",
                   ("a.csv", 3): "Lab,n/a,30", ("b.csv", 0): "breed,height,weight,age\r",
                   ("b.csv", 1): "Hound,30,70,4\r", ("b.csv", 2): "Hound,30\r"}
    parsed = {(r["file"], r["line_no"]): (r["status"], r["age"]) for r in measure_csv.parse(lines).collect()}
    assert parsed == {("a.csv", 1): ("ok", None), ("a.csv", 2): ("blank", None), ("a.csv", 3): ("bad_number", None),
                      ("b.csv", 1): ("ok", 4), ("b.csv", 2): ("field_count", None)}


def test_verse_files(spark, tmp_path):
    # Made-up verse files.
    folder = tmp_path / "corpus"
    folder.mkdir()
    _write(folder / "one.txt", "甲：春花，秋月。\n无题\n")
    _write(folder / "two.txt", "乙:春风。\r\n")
    lines = text_files.read_lines(spark, str(folder), name_from=str(folder))
    rows = text_files.as_verse_lines(lines, dt.datetime(2026, 1, 1), first_id=100)
    got = sorted((r["line_id"], r["shard"], r["line_no"]) for r in rows.collect())
    assert got == [(100, "one.txt", 0), (101, "one.txt", 1), (102, "two.txt", 0)]
    root = str(tmp_path / "state")
    ingest.merge_verse_batch(spark, root, rows)
    clean = sorted(tuple(r) for r in ingest.clean_lines(spark, root).collect())
    assert clean == [("one.txt", 0, "春花，秋月。"), ("two.txt", 0, "春风。")]
    direct = cleaning.clean(rows.select("shard", "line_no", "line"))
    assert sorted(r["line_no"] for r in direct.collect()) == [0, 0]


def test_a_file_read_in_many_splits_is_numbered_without_gaps(spark, tmp_path):
    """Lines of uneven length, empty ones too, some longer than a split."""
    wanted = {}
    for name, n in (("long one+1.txt", 3000), ("short.txt", 3), ("empty.txt", 0)):
        lines = [f"{i}春" * (i % 7) + "x" * (5000 if i % 997 == 5 else 0) for i in range(n)]
        _write(tmp_path / name, "\n".join(lines))
        wanted |= {(name, i): line for i, line in enumerate(lines)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = text_files.read_lines(spark, str(tmp_path), name_from=str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        got = rows.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r["file"], r["line_no"]): r["line"] for r in got} == wanted and len(got) == len(wanted)
