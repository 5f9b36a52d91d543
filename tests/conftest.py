"""Shared fixtures for the Spark session and test data extracts."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import start_spark, write_extract


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def sample():
    """Return the path to a realistic extract of a few thousand certificates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write a small edge-case extract dominated by nulls, duplicates, ties and boundary values."""
    return write_extract(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def extract_of(tmp_path_factory):
    """Return a factory that writes an extract and returns its path. Omitted tables are empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)
