"""CSV parsing, idempotent merging and incremental verse ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.jobs import JOBS
from tessera.plans import ingest
from tessera.session import job_dir
from tessera.sources import measure_csv, shard_tables
from tessera.tables import MEASURE_CSV, MEASUREMENTS, VERSE_LINES
from tests.conftest import data_dir

# Made-up CSV files: one with a byte-order mark and an age column, one with
# CR line endings; the data lines exercise every parsing rule.
CSV = [
    ("a.csv", 0, "﻿breed,height,weight,age"),
    ("a.csv", 1, "Collie,20.5,45,3"),
    ("a.csv", 2, ""),
    ("a.csv", 3, "Pug,12"),
    ("a.csv", 4, "Pug,12,8,1,extra"),
    ("a.csv", 5, "Pug,n/a,8,1"),
    ("a.csv", 6, "Pug, 12,8,1"),
    ("a.csv", 7, '"Setter, longhaired",20,50,2'),
    ("a.csv", 8, " Lab ,22,.5,x"),
    ("a.csv", 8, " Lab ,22,.5,x"),
    ("b.csv", 0, "breed,height,weight\r"),
    ("b.csv", 1, "Hound,30,NaN\r"),
    ("b.csv", 2, "Hound,30,70\r"),
    ("b.csv", 3, "\r"),
]

EXPECTED = {
    ("a.csv", 1): ("ok", "Collie", 20.5, 45.0, 3),
    ("a.csv", 2): ("blank", None, None, None, None),
    ("a.csv", 3): ("field_count", None, None, None, None),
    ("a.csv", 4): ("field_count", None, None, None, None),
    ("a.csv", 5): ("bad_number", None, None, None, None),
    ("a.csv", 6): ("bad_number", None, None, None, None),
    ("a.csv", 7): ("field_count", None, None, None, None),
    ("a.csv", 8): ("ok", " Lab ", 22.0, 0.5, None),
    ("b.csv", 1): ("bad_number", None, None, None, None),
    ("b.csv", 2): ("ok", "Hound", 30.0, 70.0, None),
    ("b.csv", 3): ("blank", None, None, None, None),
}


def test_csv_parsing_rules(spark):
    parsed = measure_csv.parse(spark.createDataFrame(CSV, MEASURE_CSV)).collect()
    got = {(r["file"], r["line_no"]): (r["status"], r["breed"], r["height"], r["weight"], r["age"]) for r in parsed}
    assert got == EXPECTED


def test_measurement_merge_is_idempotent(spark, table_folder):
    when = dt.datetime(2026, 1, 1)
    table_folder("measure_csv", CSV, MEASURE_CSV)
    folder = table_folder("measurements", [(1, "Pug", 12.0, 8.0, when), (1, "Pug", 12.0, 8.0, when)], MEASUREMENTS)
    first = sorted(tuple(r) for r in JOBS["measurement_merge"](spark, folder).collect())
    again = sorted(tuple(r) for r in JOBS["measurement_merge"](spark, folder).collect())
    assert first == again
    assert [r[0] for r in first] == ["1", "a.csv#1", "a.csv#8", "b.csv#2"]


def test_reparsed_file_replaces_its_rows(spark, tmp_path):
    folder = str(tmp_path)

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    put("measurements", [(1, "Pug", 12.0, 8.0, dt.datetime(2026, 1, 1))], MEASUREMENTS)
    for lines, expected in ((["Pug,1,2", "Pug,3,4"], ["1", "a#1", "a#2"]), (["Pug,x,2", "Pug,5,6"], ["1", "a#2"]), ([], ["1"])):
        put("measure_csv", [("a", i, line) for i, line in enumerate(["breed,height,weight", *lines])], MEASURE_CSV)
        spark.catalog.clearCache()
        got = JOBS["measurement_merge"](spark, folder).collect()
        assert sorted(r["record_key"] for r in got) == expected


def test_merge_adds_changed_files_only_and_survives_a_stop(spark, tmp_path):
    root = str(tmp_path / "merged")

    def merge(**files):
        rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(["breed,height,weight", *lines])]
        ingest.merge_csv_files(spark, spark.createDataFrame(rows, MEASURE_CSV), root)

    def held():
        return sorted((r["file"], r["line_no"], r["status"]) for r in ingest.merged_csv_lines(spark, root).collect())

    assert held() == []
    merge(a=["Pug,1,2", "Pug,x,2"], b=["Pug,3,4"])
    first = [("a", 1, "ok"), ("a", 2, "bad_number"), ("b", 1, "ok")]
    assert held() == first
    merge(a=["Pug,1,2", "Pug,x,2"])
    assert held() == first and spark.read.parquet(f"{root}/lines").select("version").distinct().count() == 1
    # What a run leaves that stopped before it listed its files.
    spark.createDataFrame([("a", 9, "", "ok", "", 0.0, 0.0, 9)], ingest.CSV_LINES).write.mode("append").partitionBy("version").parquet(f"{root}/lines")
    assert held() == first
    merge(b=[], c=["Pug,5,6"])
    assert held() == [*first[:2], ("c", 1, "ok")]


def test_files_and_table_are_clustered_from_a_random_start(spark, table_folder):
    """Three far groups: the converged clusters are the groups, whatever the start, unless two starts share one."""
    groups = [(10, 10), (500, 20), (20, 900)]
    csv = [("a", 0, "breed,height,weight")] + [("a", i + 1, f"B{i % 3},{groups[i % 3][0] + i / 9},{groups[i % 3][1] + i / 7}") for i in range(30)]
    table_folder("measure_csv", csv, MEASURE_CSV)
    folder = table_folder("measurements", [(1, "B0", 11.0, 9.0, None), (2, None, None, 5.0, None), (3, "B1", float("nan"), 5.0, None)], MEASUREMENTS)
    rows = JOBS["cluster_measure_files"](spark, folder, k=3, start="kmeans++").collect()
    assert len(rows) == 31 and len({(r["breed"], r["cluster_id"]) for r in rows}) == 3
    assert len(JOBS["cluster_measure_files"](spark, folder).collect()) == 31
    with pytest.raises(ValueError):
        JOBS["cluster_measure_files"](spark, folder, files=["none"])


def test_rows_arriving_late_or_twice_are_taken_in_once(spark, tmp_path):
    """A row may arrive after a run with the same loading time as rows already taken in, or an older one."""
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    schema = "line_id long, shard string, line_no int, line string, loaded_at timestamp"
    rows = [(1, "a", 0, "t:old", at[1]), (2, "a", 1, "t:b", at[1]), (3, "a", 2, "t:c", at[1]), (4, "a", 3, "t:d", at[0]), (5, "a", 0, "t:new", at[2]), (6, "a", 1, None, at[2])]
    root = str(tmp_path / "late")
    for some in (rows[:2], rows[:3], rows[3:4], rows[2:], rows):
        ingest.merge_verse_batch(spark, root, spark.createDataFrame(some, schema))
    got = sorted(tuple(r) for r in ingest.clean_lines(spark, root).collect())
    assert got == [("a", 0, "new"), ("a", 1, "b"), ("a", 2, "c"), ("a", 3, "d")]
    assert sorted((r["line_id"], r["reason"]) for r in ingest.quarantined_lines(spark, root).collect()) == [(1, "superseded"), (6, "null_line")]
    assert ingest.versions(spark, root).count() == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_ingest_equals_one_pass(spark, tmp_path, scale):
    folder = data_dir(scale)
    lines = spark.read.parquet(f"{folder}/verse_lines.parquet")
    cuts = [r[0] for r in lines.select(F.percentile_approx("loaded_at", [0.3, 0.7]).alias("q")).select(F.explode("q")).collect()]
    root = str(tmp_path / "ingest")
    for cut in cuts:
        ingest.ingest_verse(spark, folder, root, until=cut)
    ingest.ingest_verse(spark, folder, root)
    ingest.ingest_verse(spark, folder, root)  # a repeated run changes nothing
    got = sorted(tuple(r) for r in ingest.clean_lines(spark, root).collect())
    want = sorted(tuple(r) for r in JOBS["clean_corpus"](spark, folder).collect())
    assert got == want
    reasons = dict(ingest.quarantined_lines(spark, root).groupBy("reason").count().collect())
    report = dict((r["reason"], r["n"]) for r in JOBS["corpus_quality_report"](spark, folder).collect())
    report.pop("kept", None)
    assert reasons == report


@pytest.mark.parametrize("job", ["corpus_ingest", "corpus_stream_ingest"])
def test_job_writes_both_tables_and_mends_a_stopped_run(spark, table_folder, monkeypatch, job):
    """The first run stops between the clean corpus and the quarantine; the next one completes both."""
    at = dt.datetime(2026, 1, 1)
    rows = [(1, "a", 0, "t:one", at), (2, "a", 1, "no colon", at), (3, "b", 0, "t:old", at), (4, "b", 0, "t:new", at + dt.timedelta(1)), (5, "c", 0, None, at)]
    folder = table_folder("verse_lines", rows, VERSE_LINES)
    root, write = job_dir(spark, job, folder), shard_tables.replace_partitions

    def stops(df, path, column):
        if path.endswith("quarantine"):
            raise RuntimeError("stopped")
        write(df, path, column)

    monkeypatch.setattr(shard_tables, "replace_partitions", stops)
    with pytest.raises(Exception, match="stopped"):
        JOBS[job](spark, folder)
    monkeypatch.setattr(shard_tables, "replace_partitions", write)
    assert sorted(tuple(r) for r in JOBS[job](spark, folder).collect()) == [("a", 0, "one"), ("b", 0, "new")]
    quarantine = spark.read.parquet(f"{root}/quarantine").where("made_from is null")
    assert sorted((r["line_id"], r["shard"], r["line_no"]) for r in quarantine.collect()) == [(2, "a", 1), (3, "b", 0), (5, "c", 0)]
    assert {r["line_id"]: r["reason"] for r in quarantine.collect()}[3] == "superseded"
    assert spark.read.parquet(f"{root}/clean").where("made_from is null").count() == 2
