"""Shared Spark and dataset fixtures. All tests run in a single Spark application."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import data_folder

# Tests run many short jobs, so the JVM's optimizing compiler would cost more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession that retries failed tasks and rejects implicit cross joins.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "5g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def big_spark(spark):
    """A SparkSession with automatic broadcast joins disabled, to simulate cluster-scale tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A directory of edge-case data with nulls, ties, duplicates and malformed records."""
    return data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    """A temporary path for a new warehouse."""
    return str(tmp_path / "warehouse")
