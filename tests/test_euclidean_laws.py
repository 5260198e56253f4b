"""Euclidean k-means of the labelled vectors: a converged, non-empty solution."""

from __future__ import annotations

import numpy as np

from tessera.jobs import JOBS
from tessera.sources.vectors import valid_vectors
from tessera.tables import read_table
from tests.conftest import data_dir


def test_assignment_is_a_fixed_point(spark):
    folder = data_dir("sf0.001")
    assigned = {r["vec_id"]: r["cluster_id"] for r in JOBS["kmeans_l2_species"](spark, folder).collect()}
    feats = {r["vec_id"]: r["features"] for r in valid_vectors(read_table(spark, folder, "labeled_vectors")).collect()}
    assert set(assigned) == set(feats)
    ids = sorted(assigned)
    x = np.array([feats[i] for i in ids])
    c = np.array([assigned[i] for i in ids])
    assert set(c.tolist()) == {0, 1, 2}
    centres = np.array([x[c == j].mean(axis=0) for j in range(3)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d[np.arange(len(c)), c]
    assert not (d.min(axis=1) < own - 1e-6 * own).any()
    crosstab = JOBS["cluster_species_crosstab"](spark, folder).collect()
    assert sum(r["n"] for r in crosstab) == len(ids)
    for j in range(3):
        assert abs(sum(r["share"] for r in crosstab if r["cluster_id"] == j) - 1.0) < 1e-9


def test_well_separated_blobs_are_recovered(spark, table_folder):
    # Made-up vectors: three tight blobs far apart, plus rows that must be rejected.
    rng = np.random.default_rng(3)
    centres = [(0.0, 0.0, 0.0, 0.0), (10.0, 10.0, 0.0, 0.0), (0.0, 10.0, 10.0, 10.0)]
    rows, truth = [], {}
    for i in range(90):
        blob = i % 3
        rows.append((i, [float(v) for v in np.array(centres[blob]) + rng.normal(0, 0.1, 4)], blob))
        truth[i] = blob
    rows += [(90, None, 1), (91, [1.0, 2.0, 3.0], 0), (92, [1.0, None, 2.0, 3.0], 2), (93, [float("nan")] * 4, None)]
    folder = table_folder("labeled_vectors", rows, "vec_id long, features array<double>, species int")
    got = {r["vec_id"]: r["cluster_id"] for r in JOBS["kmeans_l2_species"](spark, folder).collect()}
    assert set(got) == set(truth)
    pairs = {(truth[i], got[i]) for i in truth}
    assert len(pairs) == 3 and len({b for _, b in pairs}) == 3
