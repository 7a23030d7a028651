"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from launchcurve.learning import scoring
from launchcurve.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Reduce per-query overhead, since the tests plan thousands of small, similar queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of generated tables dominated by edge-case values."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture
def no_model_is_small(monkeypatch) -> None:
    """Force the non-broadcast scoring path, with slices of only a few rows."""
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(scoring, "SLICE_ROWS", 7)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
