"""Labelling new files with a saved clustering."""

from __future__ import annotations

import pytest

from tessera.jobs import JOBS
from tessera.operators.scaling import FeatureScale
from tessera.plans import clustering
from tessera.sources import cluster_store
from tessera.tables import MEASURE_CSV, MEASUREMENTS

# Made-up records in three far groups, and made-up files with good and bad lines.
RECORDS = [(i, "B", *[(10.0, 10.0), (50.0, 20.0), (20.0, 90.0)][i % 3], None) for i in range(9)] + [(9, None, 12.0, 10.0, None)]
LINES = [("a", 0, "breed,height,weight"), ("a", 1, "Pug,11,12"), ("a", 2, "Pug,x,12"), ("a", 3, "Lab,19,95"),
         ("b", 0, "weight,height,breed"), ("b", 1, "22,49,Pug"), ("b", 2, "22,49,Pug"), ("b", 3, "")]


@pytest.fixture
def folder(table_folder):
    table_folder("measure_csv", LINES, MEASURE_CSV)
    return table_folder("measurements", RECORDS, MEASUREMENTS)


def test_labels_follow_the_saved_scales_and_centres(spark, folder):
    """Median height 20 and weight 20 of the ten records; mean deviations about them 12.8 and 25."""
    got = {(r["file"], r["line_no"]): r for r in JOBS["label_new_measurements"](spark, folder).collect()}
    assert set(got) == {("a", 1), ("a", 3), ("b", 1), ("b", 2)}
    assert [got["a", 1][c] for c in ("breed", "scaled_height", "scaled_weight")] == ["Pug", pytest.approx(-9 / 12.8), pytest.approx(-8 / 25)]
    assert len({got[k]["cluster_id"] for k in (("a", 1), ("a", 3), ("b", 1))}) == 3
    assert got["b", 1][2:] == got["b", 2][2:]
    model = cluster_store.load(spark, clustering.clustering_dir(spark, folder))
    row = got["a", 3]
    by_hand = [abs(row["scaled_height"] - x) + abs(row["scaled_weight"] - y) for x, y in model.centres]
    assert (row["cluster_id"], row["distance"]) == (by_hand.index(min(by_hand)), pytest.approx(min(by_hand)))


def test_files_alone_and_together_get_equal_labels(spark, folder):
    together = sorted(tuple(r) for r in JOBS["label_new_measurements"](spark, folder).collect())
    alone = [tuple(r) for name in ("b", "a") for r in JOBS["label_new_measurements"](spark, folder, files=[name]).collect()]
    assert sorted(alone) == together


def test_newest_model_counts_and_constant_features_scale_to_zero(spark, tmp_path):
    root = str(tmp_path / "models")
    assert cluster_store.load(spark, root) is None
    scales = [FeatureScale("height", 5, 20.0, 0.0), FeatureScale("weight", 5, 1.0, 2.0)]
    cluster_store.save(spark, root, scales, [[9.0, 9.0]])
    version = cluster_store.save(spark, root, scales, [[0.0, 1.0], [0.0, 3.0]])
    model = cluster_store.load(spark, root)
    assert (model.version, model.scales) == (version, scales)
    labelled = model.label(spark.createDataFrame([(99.0, 5.0)], "height double, weight double")).first()
    assert (labelled.scaled_height, labelled.scaled_weight, labelled.cluster_id, labelled.distance) == (0.0, 2.0, 0, 1.0)  # halfway: the lowest id
