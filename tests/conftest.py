"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pleamar.folders import Folder
from pleamar.session import local_session
from tests import made_up

# Test inputs are too small to justify the overhead of the JVM's optimising compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = local_session(memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root, name))


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def home(spark, tmp_path):
    return Folder(spark, str(tmp_path / "home"))
