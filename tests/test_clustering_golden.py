"""Manhattan k-means on a small table whose result was worked out by hand.

Eleven dog breeds with height (inches) and weight (pounds), plus odd rows
that must not change the result: an exact repeat of a record, a record with
a null height and one with a NaN weight.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.jobs import JOBS
from tessera.tables import MEASUREMENTS

# (measure_id, breed, height, weight) of the eleven usable records.
DOGS = [
    (0, "Border Collie", 20.0, 45.0),
    (1, "Boston Terrier", 16.0, 20.0),
    (2, "Brittany Spaniel", 18.0, 35.0),
    (3, "Bullmastiff", 27.0, 120.0),
    (4, "Chihuahua", 8.0, 8.0),
    (5, "German Shepherd", 25.0, 78.0),
    (6, "Golden Retriever", 23.0, 70.0),
    (7, "Great Dane", 32.0, 160.0),
    (8, "Portuguese Water Dog", 21.0, 50.0),
    (9, "Standard Poodle", 19.0, 65.0),
    (10, "Yorkshire Terrier", 6.0, 7.0),
]
WHEN = dt.datetime(2026, 1, 1)

SCALED = {
    0: (0.0, -0.145503), 1: (-0.721311, -0.873016), 2: (-0.360656, -0.436508), 3: (1.262295, 2.037037),
    4: (-2.163934, -1.222222), 5: (0.901639, 0.814815), 6: (0.540984, 0.582011), 7: (2.163934, 3.201058),
    8: (0.180328, 0.0), 9: (-0.180328, 0.436508), 10: (-2.524590, -1.251323),
}
FINAL = {0: [3, 5, 7], 1: [4, 10], 2: [0, 1, 2, 6, 8, 9]}
CENTRES = {0: (1.442623, 2.017637), 1: (-2.344262, -1.236772), 2: (-0.090164, -0.072751)}
TOTALS = {0: 3.848267, 1: 0.389756, 2: 4.457152}


@pytest.fixture
def dogs(table_folder):
    rows = [(i, b, h, w, WHEN) for i, b, h, w in DOGS]
    rows.append(rows[3])  # the same record delivered twice
    rows.append((11, "Mystery", None, 30.0, WHEN))
    rows.append((12, "Mystery", 20.0, float("nan"), WHEN))
    return table_folder("measurements", rows, MEASUREMENTS)


def test_median_and_mean_absolute_deviation(spark, dogs):
    got = {r["feature"]: r for r in JOBS["mean_abs_deviation"](spark, dogs).collect()}
    assert got["height"]["median"] == 20.0 and got["weight"]["median"] == 50.0
    assert got["height"]["mad"] == pytest.approx(61 / 11)
    assert got["weight"]["mad"] == pytest.approx(378 / 11)


def test_scaled_values(spark, dogs):
    got = {r["measure_id"]: (r["scaled_height"], r["scaled_weight"]) for r in JOBS["robust_standardize"](spark, dogs).collect()}
    assert set(got) == set(SCALED)
    for i, (h, w) in SCALED.items():
        assert got[i] == pytest.approx((h, w), abs=1e-6)


def test_kmeans_converges_to_the_worked_result(spark, dogs):
    report = {r["cluster_id"]: r for r in JOBS["kmeans_l1_measurements"](spark, dogs).collect()}
    assert set(report) == {0, 1, 2}
    for j in range(3):
        assert report[j]["size"] == len(FINAL[j])
        assert report[j]["center"] == pytest.approx(CENTRES[j], abs=1e-6)
        assert report[j]["total_distance"] == pytest.approx(TOTALS[j], abs=1e-6)
        assert report[j]["iterations"] == 4 and report[j]["converged"]


def test_members_and_trace(spark, dogs):
    members = JOBS["kmeans_l1_members"](spark, dogs).collect()
    by_cluster: dict[int, list[int]] = {}
    for r in members:
        by_cluster.setdefault(r["cluster_id"], []).append(r["measure_id"])
    assert {k: sorted(v) for k, v in by_cluster.items()} == FINAL
    trace = JOBS["kmeans_trace"](spark, dogs).collect()
    first = sorted((r["cluster_id"], r["size"]) for r in trace if r["iteration"] == 1)
    assert first == [(0, 7), (1, 3), (2, 1)]
    assert max(r["iteration"] for r in trace) == 4
    assert all(r["converged"] == (r["iteration"] == 4) for r in trace)


def test_medians_of_an_even_count(spark, table_folder):
    rows = [(i, "x", float(h), 1.0, WHEN) for i, h in enumerate([1, 2, 3, 10])]
    folder = table_folder("measurements", rows, MEASUREMENTS)
    got = {r["feature"]: r["median"] for r in JOBS["column_median"](spark, folder).collect()}
    assert got == {"height": 2.5, "weight": 1.0}


def test_constant_column_scales_to_zero(spark, table_folder):
    rows = [(i, "x", float(i), 7.0, WHEN) for i in range(5)]
    folder = table_folder("measurements", rows, MEASUREMENTS)
    got = JOBS["robust_standardize"](spark, folder).collect()
    assert all(r["scaled_weight"] == 0.0 for r in got)


def test_kmeanspp_needs_three_distinct_points(spark, table_folder):
    rows = [(i, "x", 1.0, 1.0, WHEN) for i in range(5)]
    folder = table_folder("measurements", rows, MEASUREMENTS)
    with pytest.raises(ValueError):
        JOBS["kmeanspp_init"](spark, folder).collect()
