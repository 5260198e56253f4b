"""Plan shape: built-in expressions only, and no avoidable shuffles."""

from __future__ import annotations

from tessera.jobs import JOBS
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_encoding_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for name in ["clean_corpus", "encode_corpus", "token_frequencies", "kmeans_l1_members", "lm_fit"]:
        plan = _plan(JOBS[name](spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_cleaning_adds_no_shuffle_beyond_choosing_versions(spark):
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(JOBS["clean_corpus"](spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
