"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from crowdsift.runtime import build_session, local_settings
from tests.awkward import generate_edge_case_tables
from tests.support import add_files

BULKY_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        **local_settings(4),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(BULKY_EVENTS),
        # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with ties, boundary values, nulls and duplicates."""
    return add_files(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run ``check`` concurrently for a test's selected cases and return the current case's result.

    Query planning dominates run time on small tables, so this makes the suite several times faster.
    """

    def run_check(check):
        if request.node.nodeid not in outcomes:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        outcomes[case.nodeid] = pool.submit(
                            check, **case.callspec.params
                        )
        return outcomes[request.node.nodeid].result()

    return run_check
