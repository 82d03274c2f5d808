"""Shared fixtures: a local SparkSession, site tables with edge-case rows, and a DuckDB copy."""

import os
from pathlib import Path

import pytest

from broadsheet.frames import create_small_df
from broadsheet.session import build_session
from broadsheet.sources.output import Output
from tests.helpers import open_database
from tests.sites import write_edge_case_site


def pytest_addoption(parser):
    parser.addoption(
        "--site", default="sf0.01", help="folder under TEST_DATA_DIR to build on"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", spark_conf)


@pytest.fixture(scope="session")
def site(request, tmp_path_factory):
    base_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--site")
    return write_edge_case_site(base_dir, tmp_path_factory.mktemp("site"))


@pytest.fixture(scope="session")
def db(site):
    return open_database(site)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)
