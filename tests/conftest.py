"""Shared Spark session and data folders for the test suite.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and the ``odd`` copy with nulls and repeated rows).
Jobs write their intermediate tables below ``spark.checkpoint.dir``; the tests
point it at a fresh folder of their own.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="matchscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("matchscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="matchscope-test-")
