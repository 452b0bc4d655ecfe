"""Shared pytest fixtures for the Spark session and the input and output directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from storepulse.session import build_session
from tests.messy_store import generate_messy_tables
from tests.support import LARGE_INPUT_CONF, settings, write_source_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("storepulse tests", "local[8]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_store(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
