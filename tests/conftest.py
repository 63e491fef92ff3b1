"""Shared fixtures: one local Spark session, the test-data folder and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="pitflow-tests-")
    session = build_session("local[4]", app="pitflow-tests", shuffle_partitions=4,
                            extra={"spark.pitflow.warehouse": warehouse})
    session.conf.set("spark.pitflow.warehouse", warehouse)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pitflow-case-")
