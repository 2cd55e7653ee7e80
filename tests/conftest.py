"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heatfeat import settings
from tests.awkward import generate_edge_case_tables
from tests.compare import connect
from tests.tables import SCHEMAS, write_tables

# Low thresholds let a few dozen rows exercise the code paths meant for billions.
STRESS_CONF = {
    settings.HOT_KEY_ROWS.key: 6,
    settings.SMALL_INPUT_BYTES.key: 0,
    settings.DENSE_INTERVAL_THRESHOLD.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The tests run thousands of tiny tasks, so buffer allocation and codegen would dominate the runtime.
SMALL_TASK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": 2_000,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config(map=SMALL_TASK_CONF)
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold and disable broadcast joins for the duration of a test."""
    with settings.overridden(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["relaxed", "strained"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default thresholds and once with ``STRESS_CONF``."""
    if request.param == "strained":
        request.getfixturevalue("strained")


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Return a data directory with about 400 heats."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return a data directory with about 4,000 heats, enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def withheld_shop(large_shop: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the training heats of ``large_shop``, holding out every fourth as a test heat."""
    data_dir = tmp_path_factory.mktemp("withheld")
    holdout_filter = "nplv % 4 = 1"
    projection = f"* REPLACE (if({holdout_filter}, 'test', 'train') AS dataset)"
    selections = {
        table: f"{projection} FROM {table} WHERE dataset = 'train'" for table in SCHEMAS
    } | {
        "target_train": f"* FROM target_train WHERE NOT {holdout_filter}",
        "sample_submission": f"nplv, 0e0 AS tst, 0e0 AS c FROM target_train WHERE {holdout_filter}",
        "csv_lines": "* FROM csv_lines",
        "submission_lines": "* FROM submission_lines",
    }
    with connect(large_shop) as connection:
        for table, selection in selections.items():
            connection.execute(
                f"COPY (SELECT {selection}) TO '{data_dir}/{table}.parquet'"
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with duplicates, ties, nulls and malformed lines, using three files per table."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
