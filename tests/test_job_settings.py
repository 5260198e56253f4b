"""Settings of jobs, from the command line's text to their effect."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.__main__ import main
from tessera.jobs import JOBS, parse_settings, settings
from tessera.tables import MEASUREMENTS, VERSE_LINES

WHEN = dt.datetime(2026, 1, 1)


def test_text_becomes_arguments():
    assert parse_settings("cluster_measure_files", ["k=4", "start=kmeans++", 'files=["a=b.csv"]']) == {"k": 4, "start": "kmeans++", "files": ["a=b.csv"]}
    assert parse_settings("heavy_tokens_approx", ["share=1"]) == {"share": 1}
    assert parse_settings("clean_corpus", []) == {} and settings("corpus_lines") == {}


@pytest.mark.parametrize(("job", "text"), [
    ("kmeans_trace", "seed=1"), ("kmeans_trace", "k"), ("kmeans_trace", "k=many"), ("kmeans_trace", "k=2.5"), ("kmeans_trace", "k=true"),
    ("clean_corpus", "blocklist=3"), ("corpus_lines", "k=1"),
])
def test_wrong_settings_are_refused(job, text):
    with pytest.raises(ValueError, match=r"needs|takes"):
        parse_settings(job, [text])


def test_the_command_line_names_the_settings_that_a_job_takes(capsys):
    with pytest.raises(SystemExit):
        main(["kmeans_trace", "nowhere", "--set", "clusters=4"])
    assert "k, max_iter" in capsys.readouterr().err


def test_clusters_and_passes_are_chosen(spark, table_folder):
    folder = table_folder("measurements", [(i, "Pug", float(i % 4 * 100 + i), float(i), WHEN) for i in range(1, 41)], MEASUREMENTS)
    assert {r["cluster_id"] for r in JOBS["kmeans_l1_members"](spark, folder, k=4).collect()} == {0, 1, 2, 3}
    assert {r["iteration"] for r in JOBS["kmeans_trace"](spark, folder, k=2, max_iter=1).collect()} in ({0}, {1})


def test_training_data_follows_its_settings(spark, table_folder):
    bodies = ["aab", "aa", "b(c", "a" * 70]
    folder = table_folder("verse_lines", [(i, "s", i, f"t:{body}", WHEN) for i, body in enumerate(bodies)], VERSE_LINES)
    assert JOBS["clean_corpus"](spark, folder).count() == 2
    assert JOBS["clean_corpus"](spark, folder, max_chars=70, blocklist=["b"]).count() == 2
    stats = JOBS["dataset_stats"](spark, folder, min_count=2, max_chars=70, blocklist=[], batch_size=3).first()
    assert (stats["sequences"], stats["vocab_size"], stats["unknown"], stats["batches_per_epoch"]) == (4, 6, 2, 2)
    batches = JOBS["prepare_training_batches"](spark, folder, min_count=1, batch_size=1).collect()
    assert sorted((r["batch_id"], r["slot"]) for r in batches) == [(0, 0), (1, 0)]
    assert {r["epoch"] for r in JOBS["shuffled_epochs"](spark, folder, epochs=2).collect()} == {0, 1}
