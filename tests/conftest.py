"""Shared fixtures for Spark sessions and input data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from graphdigest import Graph
from graphdigest.runtime.joins import SLICE_ROWS_SETTING
from graphdigest.runtime.session import build_session
from tests import worlds
from tests.support import CachedQueryRunner, frame, write_tables

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces large-scale code paths on small inputs: no broadcast joins and a low hot-key threshold.

    A join without a condition raises an error at any step of a job.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set(SLICE_ROWS_SETTING, "5")
    return session


@pytest.fixture
def shuffling(spark):
    """A new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_world():
    return worlds.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(odd_world, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_world)


@pytest.fixture(scope="session")
def on_sample(spark, data_dir):
    """A runner for the built-in queries on the smallest sample dataset."""
    with CachedQueryRunner(spark, data_dir / "sf0.001") as runner:
        yield runner


@pytest.fixture(scope="session")
def on_odd(strained, odd_folder):
    """A runner for the built-in queries on the edge-case tables, using the large-scale code paths."""
    with CachedQueryRunner(strained, odd_folder) as runner:
        yield runner


@pytest.fixture(scope="session")
def cinema(spark):
    """A graph of twelve nodes, small enough to check by hand."""
    catalog = frame(
        spark, worlds.CINEMA_CATALOG, "pos int, label string, default_property string"
    )
    return Graph(
        frame(spark, worlds.CINEMA_NODES, "graph_nodes"),
        frame(spark, worlds.CINEMA_EDGES, "graph_edges"),
        catalog,
    )
