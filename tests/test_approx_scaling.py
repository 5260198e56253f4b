"""Approximate-centre scaling: the centre is a near-middle value, the deviation exact."""

from __future__ import annotations

import pytest

from tessera.jobs import JOBS
from tests.conftest import data_dir
from tests.helpers import duck

VALID = ("(SELECT DISTINCT measure_id, height, weight FROM measurements WHERE height IS NOT NULL "
         "AND weight IS NOT NULL AND NOT isnan(height) AND NOT isnan(weight))")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_centre_rank_and_exact_deviation(spark, scale):
    folder = data_dir(scale)
    rows = JOBS["robust_standardize_approx"](spark, folder).collect()
    con = duck(folder)
    n = con.execute(f"SELECT count(*) FROM {VALID}").fetchall()[0][0]
    assert len(rows) == n
    for col in ("height", "weight"):
        centres = {r[f"center_{col}"] for r in rows}
        assert len(centres) == 1
        m = centres.pop()
        below = con.execute(f"SELECT count(*) FROM {VALID} WHERE {col} < ?", [m]).fetchall()[0][0]
        upto = con.execute(f"SELECT count(*) FROM {VALID} WHERE {col} <= ?", [m]).fetchall()[0][0] - 1
        assert below - 0.001 * n <= n // 2 and upto + 0.001 * n >= (n - 1) // 2
        mad = con.execute(f"SELECT avg(abs({col} - ?)) FROM {VALID}", [m]).fetchall()[0][0]
        values = dict(con.execute(f"SELECT measure_id, {col} FROM {VALID}").fetchall())
        for r in rows[:200]:
            want = 0.0 if mad == 0 else (values[r["measure_id"]] - m) / mad
            assert r[f"scaled_{col}"] == pytest.approx(want, rel=1e-9, abs=1e-12)
