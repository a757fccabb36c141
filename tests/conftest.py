from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallyworks.operators.joins import BROADCAST_BYTES_SETTING
from tallyworks.operators.ordered import SINGLE_TASK_MAX_ROWS_SETTING
from tallyworks.session import SHUFFLE_PARTITIONS_SETTING, build_session
from tallyworks.sources.tables import inline_table

# Use a time zone with daylight saving time to verify that results are time zone independent.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}
LARGE_DATA_SETTINGS = {SINGLE_TASK_MAX_ROWS_SETTING: "2", BROADCAST_BYTES_SETTING: "0"}

# Retry failed tasks, as a cluster would.
TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tallyworks tests", f"local[*,{TASK_ATTEMPTS}]", TEST_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows and a DDL schema."""
    return partial(inline_table, spark)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the code paths for data that is too large for a single task or a broadcast."""
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def shuffle_partitions(spark) -> Iterator[Callable[[int], None]]:
    """Set the number of shuffle partitions for the rest of the test."""
    yield partial(spark.conf.set, SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(
        SHUFFLE_PARTITIONS_SETTING, TEST_SETTINGS[SHUFFLE_PARTITIONS_SETTING]
    )


@pytest.fixture
def small_splits(spark) -> Iterator[None]:
    """Lower the maximum partition size so that a file of a few thousand lines is split."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def saved_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of checkpoints and writes, which the final plan does not show."""
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(method):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans
