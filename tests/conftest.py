import os
import random
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventmart.session import build_session
from eventmart.sources.scratch import create_scratch_database
from tests import messy
from tests.builders import event, event_id, param, seoul, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone far from the business time zone, to expose any dependence on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_feeds() -> dict[str, list[dict]]:
    return messy.generate_feeds(seed=7)


@pytest.fixture(scope="session")
def messy_dir(
    tmp_path_factory: pytest.TempPathFactory, messy_feeds: dict[str, list[dict]]
) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), **messy_feeds)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bulky_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write 3,000 events spanning three days, with 3 MB of random text. Every tenth event has no ID."""
    rng = random.Random(1)
    noon = seoul("2024-01-01 12:00")
    param_lists = [
        [event_id(i % 10 or None), param("page", rng.randbytes(500).hex())]
        for i in range(3000)
    ]
    events = [
        event(noon + timedelta(i % 3), params=params)
        for i, params in enumerate(param_lists)
    ]
    return write_feeds(tmp_path_factory.mktemp("bulky"), user_event_log=events)
