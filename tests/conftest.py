import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from terraloom.session import build_session
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.building import JobRunCache, write_tables
from tests.plan_guard import guard_plans


@pytest.fixture(scope="session", autouse=True)
def plan_guard() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        guard_plans(monkeypatch)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test with one that has a UTC offset and DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_data(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes input tables, given as lists of dicts, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> JobRunCache:
    data_dir = write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)
    return JobRunCache(spark, data_dir, tmp_path_factory.mktemp("awkward_runs"))


@pytest.fixture(scope="session")
def sample(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> JobRunCache:
    return JobRunCache(
        spark, str(data_root / "sf0.01"), tmp_path_factory.mktemp("sample_runs")
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
