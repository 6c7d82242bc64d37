import os
from pathlib import Path

import pytest

from feirascope import build_session
from tests import markets


@pytest.fixture(scope="session")
def session_settings(tmp_path_factory):
    return {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # DST transitions in this zone skipped midnight in 2016 and 2017, which exposes time zone dependencies.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }


@pytest.fixture(scope="module")
def spark(session_settings):
    """Return the active SparkSession, shared across test modules unless one replaces it."""
    return build_session("local[*]", session_settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return markets.write(
        tmp_path_factory.mktemp("awkward"), markets.make_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return markets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize tests over the realistic, edge-case and empty marketplace datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
