"""Materialize intermediate results as Parquet tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and gives every reader the same floating-point
sums. Each process writes to its own new subdirectory, which is deleted on exit. A job deletes its own intermediate
tables earlier, as soon as it has published its results.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.limits import is_local_mode
from carbon_ledger.sources.filesystem import make_process_folder, temporary_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Dictionary encoding and statistics double the write time, and these tables are unsorted and read only a few times.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_PROCESS_FOLDER = f"carbon-ledger-{uuid.uuid4().hex}"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    process_dir = make_process_folder(
        spark, f"{_get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    )
    if cleanup := _cleanup_stack.get():
        return cleanup.enter_context(temporary_path(spark, f"{process_dir}/{purpose}"))
    return f"{process_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write `frame` to a scratch table and read it back in `reader` (default: the DataFrame's session)."""
    spark = reader or frame.sparkSession
    return _store(frame, new_scratch_path(spark, "table"), spark)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and clean up its shuffle files and intermediate tables.

    Shuffle files are deleted after each step rather than at a later garbage collection, so peak disk usage is
    that of the largest step. Intermediate tables are deleted once the result is written.
    """
    path = new_scratch_path(spark, "table")
    with short_lived_scratch(), ExitStack() as restore_conf:
        # Only the call that enables the setting disables it, so concurrent calls never leave it enabled.
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            restore_conf.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, "false")
        return _store(build(), path, spark)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete tables materialized inside a `with` block or decorated function when it exits.

    DataFrames used after the block exits must not depend on those tables.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _store(frame: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    frame.write.options(**_FAST_PARQUET_OPTIONS).parquet(path)
    return reader.read.schema(frame.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    return spark.conf.get(_WAREHOUSE_DIR_CONF)
