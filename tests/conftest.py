"""Fixtures shared by all tests."""

import logging
import os
from pathlib import Path

import pytest

from signalyard.session import build_session
from tests.points import write_edge_case_points


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "signalyard-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The remaining settings reduce per-job overhead, which dominates test runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of the medium-sized test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the directory of test tables large enough for models to generalise."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_points(spark, tmp_path_factory) -> str:
    """Write a small table of labelled points, including edge cases, and return its directory."""
    return write_edge_case_points(tmp_path_factory.mktemp("points"))


@pytest.fixture(params=["tables", "odd_points"])
def point_tables(request) -> str:
    """Parametrize a test over the regular and edge-case point directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics of every report logged so far for a subject."""
    caplog.set_level(logging.INFO, logger="signalyard.reports")

    def get_metrics(subject: str) -> list[dict]:
        return [
            r.figures for r in caplog.records if getattr(r, "subject", None) == subject
        ]

    return get_metrics
