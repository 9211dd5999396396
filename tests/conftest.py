from __future__ import annotations

import os
from pathlib import Path

import pytest

from logweir.session import build_session
from tests.support import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    spark_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logweir-tests", "local[*]", spark_config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the directory of sample traffic data for the selected scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small edge-case datasets: ties, boundaries, cycles and malformed input."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_all_datasets(output_dir)
    return output_dir


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
