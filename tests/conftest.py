"""Shared fixtures: a local Spark session, sample datasets and a factory for small input tables."""

import os
from functools import partial

import pytest

from dugout.session import build_session
from tests.support import get_executed_plan, write_dirty_copy, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Results must not depend on the JVM's default charset, which is often ASCII on a cluster.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory):
    """Write a copy of the medium dataset with extra nulls and duplicates, reordered and split across several files."""
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Provide a function that appends rows to the input tables as new files and returns the data directory."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_plans.append(get_executed_plan(df))
        or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: captured_plans.append(get_executed_plan(df))
            or original_write(df)
        ),
    )
    return captured_plans
