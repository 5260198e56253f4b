"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from tessera.session import WORK_DIR_CONF, build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return root.rstrip("/")


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", 8, "tessera-tests", {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        WORK_DIR_CONF: str(tmp_path_factory.mktemp("work")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table_folder(tmp_path, spark):
    """A fresh folder and a writer of named input tables into it."""
    folder = tmp_path / "tables"
    folder.mkdir()

    def write(name: str, rows: list, schema) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    write.folder = str(folder)
    return write
