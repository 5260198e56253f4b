"""Where jobs keep their state, and settings that a launcher gives."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tessera.session import build_session, job_dir
from tessera.sources import shard_tables


def test_state_folder_does_not_depend_on_the_current_folder(spark, tmp_path, monkeypatch):
    first = job_dir(spark, "job", "hdfs://store/tables/")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "job", "hdfs://store/tables") == first


def test_session_keeps_the_shuffle_partitions_it_was_given(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(None).conf.get("spark.sql.shuffle.partitions") == before


def test_only_a_missing_table_counts_as_not_written(spark, tmp_path):
    assert shard_tables.read(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(AnalysisException):
        shard_tables.read(spark, str(tmp_path), "a int, a int")
