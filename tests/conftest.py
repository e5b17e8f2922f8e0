"""Shared fixtures: a local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import build_session, ensure_checkpoint_dir

TABLES = ["incidents", "area_profiles", "trade_bars", "ratings", "mail_files", "ngram_lines",
          "song_lines", "area_boundaries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="quarry-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.sql.session.timeZone": "UTC"},
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="quarry-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")
