"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run `actions` concurrently so that one job's straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
