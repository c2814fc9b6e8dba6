"""Shared fixtures: one local session for the whole run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlens-test-")
    s = (
        SparkSession.builder.master("local[4]").appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    d = f"{data_root}/odd"
    if not os.path.isdir(d):
        d = f"{os.path.dirname(data_root)}/odd"
    if not os.path.isdir(d):
        pytest.skip("no odd-row copy of the tables next to the test data")
    return d
