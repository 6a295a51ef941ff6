"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from skyledger import catalog, settings
from skyledger.session import get_session
from tests import awkward, build

# These JVM options speed up the thousands of tiny Spark jobs in the suite.
JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = get_session(
        "skyledger tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # On local disk, listing month partitions on the driver is faster than starting a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force large-table query plans by disabling auto-broadcast and lowering rows per task."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        settings.ROWS_PER_TASK: "200",
    }
    with settings.overridden(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Return a function that runs a named query on the given rows; omitted tables are empty."""

    def run(name, options=None, **tables):
        folder = build.write_data_folder(tmp_path_factory.mktemp("tables"), **tables)
        return catalog.queries()[name](spark, folder, **(options or {}))

    return run
