"""Shared fixtures: the Spark session and the input datasets for query tests."""

import os
from pathlib import Path

import pytest

from harvane import build_session
from harvane.catalog import QUERIES
from harvane.sources.warehouse import Warehouse
from tests import awkward_data
from tests.builders import write_dataset
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given rows and return the selected columns as sorted tuples."""

    def run_query(name, columns, **tables):
        result = QUERIES[name](spark, write_dataset(tmp_path, **tables))
        return collect_sorted_rows(result.select(columns.split()))

    return run_query


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic, medium-sized dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    """Generate input rows with many ties, boundary values and malformed records."""
    return awkward_data.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_dataset(tmp_path_factory.mktemp("awkward"), files=3, **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)
