"""Helpers for inspecting Spark query plans, partition sizes and shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from carbon_ledger.plans import scratch

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the output row count of each task, excluding empty partitions."""
    # Hashing all columns keeps Spark from pruning any part of the plan.
    grouped_by_task = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("hash")
    ).groupBy("task")
    return [row[1] for row in grouped_by_task.agg(count("*"), F.max("hash")).collect()]


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `df.explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recording_plans() -> Iterator[None]:
    """Patch intermediate table writes in all threads so that `stored_plans` can capture their query plans."""
    original_store = scratch._store

    def record_and_store(
        df: DataFrame, path: str, reader_session: SparkSession
    ) -> DataFrame:
        if (plans := _recorded_plans.get()) is not None:
            plans.append(get_formatted_plan(df))
        return original_store(df, path, reader_session)

    with patch.object(scratch, "_store", record_and_store):
        yield


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Yield a list collecting the plan of each intermediate table written in the block. Requires `recording_plans`."""
    token = _recorded_plans.set([])
    try:
        yield _recorded_plans.get()
    finally:
        _recorded_plans.reset(token)
