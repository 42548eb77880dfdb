"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from quotemill.session import build_session
from quotemill.sources.warehouse import Warehouse
from tests import odd_market
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quotemill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class Datasets(dict):
    """Dataset paths by name. Requesting the sample skips the test if ``TEST_DATA_DIR`` is unset."""

    def __missing__(self, name: str) -> str:
        if name == "sample":
            pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
        raise KeyError(name)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the raw input directories for the sample, edge-case and empty datasets."""
    data_dirs = Datasets(
        odd=write_inputs(
            tmp_path_factory.mktemp("odd"), odd_market.make_input_tables()
        ),
        empty=write_inputs(tmp_path_factory.mktemp("empty"), {}),
    )
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    return data_dirs


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
