import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carbon_ledger import build_session
from carbon_ledger.plans import limits
from tests.support import samples
from tests.support.tables import write_tables

# These limits force even small inputs through the code paths for very large, skewed tables.
DISTRIBUTED_PLAN_SETTINGS = {
    limits.BROADCAST_BYTES_CONF: "0",
    limits.TASK_ROWS_CONF: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Every test generates new code and runs it on few rows, so the optimizing JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def divided_plans(spark: SparkSession) -> Iterator[None]:
    for key, value in DISTRIBUTED_PLAN_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in DISTRIBUTED_PLAN_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def divided_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in DISTRIBUTED_PLAN_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["plain", "divided"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "divided":
        request.getfixturevalue("divided_plans")


@pytest.fixture(scope="session")
def generated_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the generated tables sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        bill=samples.EXAMPLE_BILL,
        usage=samples.EXAMPLE_USAGE,
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **samples.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Provide the generated tables with default limits, then the edge-case tables with distributed plan settings."""
    if request.param == "odd_tables":
        request.getfixturevalue("divided_plans")
    return request.getfixturevalue(request.param)
