import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chatledger.runtime import Scratch
from chatledger.session import build_session
from chatledger.sinks.outputs import Outputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    submit_args = "--master local[*] --conf spark.driver.memory=6g pyspark-shell"
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", submit_args)
    session = build_session("chatledger tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> Outputs:
    return Outputs(spark, str(tmp_path / "warehouse"), str(tmp_path / "exports"))


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
