"""Size tasks by row count, for high-cardinality aggregations with nearly as many groups as rows.

Spark sizes tasks by compressed bytes. With narrow rows, a single task holds millions of groups, and more as the table
grows. The task size of a scan can only be configured for the whole session; it does not affect results.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from carbon_ledger.plans import limits

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_INITIAL_SHUFFLE_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Rows aggregated per task, as a multiple of the largest unsplit key, and the approximate size of a narrow row in bytes.
_KEYS_PER_TASK = 3
_SHUFFLED_ROW_BYTES = 24


class _ParallelismRequests:
    """Tracks the task counts requested by a session's active `tasks_for` blocks, and its original settings."""

    def __init__(self, spark: SparkSession):
        self.tasks: list[int] = []
        self._spark = spark
        self._configured = {
            key: spark.conf.get(key, None)
            for key in (
                _MIN_SCAN_PARTITIONS_CONF,
                _INITIAL_SHUFFLE_PARTITIONS_CONF,
                _ADVISORY_PARTITION_BYTES_CONF,
            )
        }

    def apply(self) -> None:
        """Configure the session for the largest request, or restore the original settings if there are none."""
        for key, value in (
            self._settings() if self.tasks else self._configured
        ).items():
            if value is None:
                self._spark.conf.unset(key)
            else:
                self._spark.conf.set(key, value)

    def _settings(self) -> dict[str, int]:
        spark = self._spark
        scan_partitions = (
            self._configured[_MIN_SCAN_PARTITIONS_CONF]
            or spark.sparkContext.defaultParallelism
        )
        shuffle_partitions = self._configured[
            _INITIAL_SHUFFLE_PARTITIONS_CONF
        ] or spark.conf.get(limits.SHUFFLE_PARTITIONS_CONF)
        advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_BYTES_CONF)
        )
        return {
            _MIN_SCAN_PARTITIONS_CONF: max(int(scan_partitions), *self.tasks),
            _INITIAL_SHUFFLE_PARTITIONS_CONF: max(int(shuffle_partitions), *self.tasks),
            _ADVISORY_PARTITION_BYTES_CONF: min(
                advisory_bytes, _get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
            ),
        }


_CONF_LOCK = Lock()
_requests_by_session: dict[SparkSession, _ParallelismRequests] = {}


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the row count `rows`, never going below the configured values.

    Blocks may be nested or overlap across threads. The last one to exit restores the session's settings.
    """
    num_tasks = math.ceil(rows / _get_rows_per_task(spark))
    if num_tasks <= 1:
        yield
        return
    with _CONF_LOCK:
        requests = _requests_by_session.setdefault(spark, _ParallelismRequests(spark))
        requests.tasks.append(num_tasks)
        requests.apply()
    try:
        yield
    finally:
        with _CONF_LOCK:
            requests.tasks.remove(num_tasks)
            if not requests.tasks:
                del _requests_by_session[spark]
            requests.apply()


def _get_rows_per_task(spark: SparkSession) -> int:
    return _KEYS_PER_TASK * limits.get_max_task_rows(spark)
