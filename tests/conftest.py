import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickrank.plans import sandbox
from clickrank.sinks.serving import FileServingStore
from clickrank.sinks.warehouse import Warehouse
from clickrank.sources.topics import FileTopic
from clickrank.streaming.runner import StreamOptions
from tests import odd_shop
from tests.support import write_shop_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def shops(data_root, tmp_path_factory) -> dict[str, str]:
    """Map shop dataset names to directories: two realistic, one with edge cases and one empty."""
    return {
        "large": str(data_root / "sf0.1"),
        "sample": str(data_root / "sf0.01"),
        "odd": write_shop_tables(
            tmp_path_factory.mktemp("odd"), **odd_shop.generate_tables()
        ),
        "empty": write_shop_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return sandbox.create_warehouse(spark)


@pytest.fixture
def store(spark) -> FileServingStore:
    return sandbox.create_serving_store(spark)


@pytest.fixture
def click_topic(spark, tmp_path) -> FileTopic:
    (tmp_path / "clicks").mkdir()
    return FileTopic(spark, str(tmp_path / "clicks"))


@pytest.fixture
def count_log(spark, tmp_path) -> FileTopic:
    (tmp_path / "counts").mkdir()
    return FileTopic(spark, str(tmp_path / "counts"))


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    """Return options for ``availableNow`` runs that each resume from the same checkpoint."""
    return StreamOptions(str(tmp_path / "checkpoint"))
