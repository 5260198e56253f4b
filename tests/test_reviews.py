"""Reviews of verses, specimens and pages on small worked cases."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.functions.urls import host_of
from tessera.jobs import JOBS
from tessera.operators import line_spread
from tessera.plans import corpus
from tessera.plans.language_model import reviewed
from tessera.plans.vectors import named_by_cluster
from tessera.tables import PAGE_TEXTS, VERSE_LINES
from tests.conftest import data_dir


def test_verse_clauses_are_compared_in_every_code_point(spark):
    bodies = spark.createDataFrame([("春風，秋月。",), ("春風，",), ("",), ("A b",)], "body string")
    texts = ["春風，秋月。", "春風，春風，明月入。", "，。", "", None, "a b", " 秋月", "𠀀𠀁，秋月"]  # made-up verses
    verses = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "prompt_id long, sample_no int, text string")
    got = {r["prompt_id"]: (r["text"], r["clauses"], r["regular"], r["copied"]) for r in reviewed(verses, bodies).collect()}
    want = [(2, True, 2), (3, False, 2), (0, None, 0), (0, None, 0), (0, None, 0), (1, True, 0), (1, True, 0), (2, True, 1)]
    assert got == {i: (t, *w) for i, (t, w) in enumerate(zip(texts, want))}


def test_review_covers_every_verse_that_was_asked_for(spark):
    folder = data_dir("sf0.001")
    asked = {(r["prompt_id"], r["sample_no"]): r["text"] for r in JOBS["acrostic_requests"](spark, folder).collect()}
    bodies = [r["body"] for r in JOBS["clean_corpus"](spark, folder).collect()]
    known = {c for b in bodies for c in b.replace("。", "，").split("，")}
    rows = JOBS["acrostic_review"](spark, folder).collect()
    assert {(r["prompt_id"], r["sample_no"]): r["text"] for r in rows} == asked and len(rows) == len(asked)
    for r in rows:
        parts = [c for c in r["text"].replace("。", "，").split("，") if c]
        assert (r["clauses"], r["copied"]) == (len(parts), sum(c in known for c in parts))
        assert r["regular"] == (len({len(c) for c in parts}) == 1 if parts else None)


def test_clusters_are_named_by_their_labelled_members(spark):
    members = [(0, 2), (0, 1), (0, None), (1, None), (2, 0), (2, 0), (2, 1)]
    rows = spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(members)], "vec_id long, cluster_id int, species int")
    got = {r["vec_id"]: (r["predicted"], r["agreement"]) for r in named_by_cluster(rows).collect()}
    assert [got[i] for i in range(4)] == [(1, 0.5)] * 3 + [(None, None)]
    assert [got[i] for i in range(4, 7)] == [(0, pytest.approx(2 / 3))] * 3


def test_specimens_follow_from_cluster_and_species(spark):
    rows = JOBS["name_unlabeled_specimens"](spark, data_dir("odd")).collect()
    votes = defaultdict(Counter)
    for r in rows:
        if r["species"] is not None:
            votes[r["cluster_id"]][r["species"]] += 1
    assert len(rows) == JOBS["kmeans_l2_predict"](spark, data_dir("odd")).count()
    for r in rows:
        of = votes[r["cluster_id"]]
        best = min(of, key=lambda s: (-of[s], s), default=None)
        assert (r["predicted"], r["agreement"]) == (best, pytest.approx(of[best] / sum(of.values())) if of else None)


def test_hosts(spark):
    cases = {"http://A.example/x": "a.example", "HTTPS://u:p@b@C.example:80?x@y": "c.example", "https://d.example:": "d.example",
             "d.example/x": None, "http://": None, "http://u@:80/": None, "ftp://e.example": None, None: None,
             "https://www.f.example#http://g.example/": "www.f.example"}
    got = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host_of(F.col("url"))).collect()
    assert {r[0]: r[1] for r in got} == cases


@pytest.mark.parametrize("share", [line_spread.COMMON_SHARE, 0.2, 2.0])
def test_spreads_of_lines_with_and_without_a_broadcast(spark, table_folder, monkeypatch, share):
    """Lines looked up either way, or partly so, give the same counts."""
    monkeypatch.setattr(line_spread, "COMMON_SHARE", share)
    pages = [(1, "http://a.example/", "Menu\n own \r\n\nMenu　"), (2, "http://A.example/2", "Menu"), (3, "https://b.example", "menu\nMenu"),
             (4, None, "own\nother"), (5, "http://b.example", None), (6, "http://b.example", " \t\n")]
    got = JOBS["label_documents_by_site"](spark, table_folder("page_texts", pages, PAGE_TEXTS)).collect()
    assert sorted(tuple(r) for r in got) == [(1, "a.example", 3, 2, 2), (2, "a.example", 1, 1, 2), (3, "b.example", 2, 1, 2),
                                            (4, None, 2, 0, 1), (5, "b.example", 0, 0, 0), (6, "b.example", 0, 0, 0)]


def test_settings_have_a_row_each_without_any_body(spark, table_folder):
    folder = table_folder("verse_lines", [(1, "s", 0, "no colon", None)], VERSE_LINES)
    rows = corpus.training_settings_sweep(spark, folder, max_lens=[8, 5], min_counts=[2, 1]).collect()
    assert sorted(tuple(r) for r in rows) == [(n, m, 0, 4, 0, 0) for n in (5, 8) for m in (1, 2)]


def test_settings_take_lengths_counts_and_blocklist(spark, table_folder):
    folder = table_folder("verse_lines", [(i, "s", i, f"t:{b}", None) for i, b in enumerate(["aab", "(b", "", "ac#"])], VERSE_LINES)
    rows = corpus.training_settings_sweep(spark, folder, max_lens=[5, 6], min_counts=[1, 2], blocklist=["#"]).collect()
    assert sorted(tuple(r) for r in rows) == [(5, 1, 2, 6, 2, 0), (5, 2, 2, 4, 2, 2), (6, 1, 3, 7, 5, 0), (6, 2, 3, 6, 5, 1)]
    assert {r["sequences"] for r in corpus.training_settings_sweep(spark, folder, [6], [1], []).collect()} == {4}
