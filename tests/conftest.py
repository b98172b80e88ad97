import os
from pathlib import Path

import pytest

from firmatlas import SourceTables, Warehouse, start_session
from firmatlas.sources.deliveries import read_landed_deliveries
from tests import dirty_tables, small_market
from tests.landing import LANDING_FOLDER


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return dirty_tables.write(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory) -> str:
    return small_market.write(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="session")
def market(spark, market_dir) -> SourceTables:
    return SourceTables(spark, market_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes a month's files to the landing folder and returns all landed deliveries."""

    def write_landing_files(month: str, files: dict[str, bytes]):
        folder = tmp_path / LANDING_FOLDER / month
        folder.mkdir(parents=True, exist_ok=True)
        for name, content in files.items():
            (folder / name).write_bytes(content)
        return read_landed_deliveries(spark, str(folder.parent))

    return write_landing_files


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
