"""Size limits that control partitioning or reject inputs too large for one task. They never truncate results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.carbonLedger.broadcastBytes"
TASK_ROWS_CONF = "spark.carbonLedger.taskRows"
SHEET_BYTES_CONF = "spark.carbonLedger.sheetBytes"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def require_broadcastable(
    spark: SparkSession, size_bytes: int, description: str
) -> None:
    """Raise `ValueError` if a model of `size_bytes` is too large to collect and broadcast."""
    if size_bytes > get_max_broadcast_bytes(spark):
        raise ValueError(
            f"{description} take {size_bytes} bytes, more than {BROADCAST_BYTES_CONF} allows."
        )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a key or group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_CONF, "200000"))


def get_max_sheet_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed sheet size. Workbooks with a larger sheet are rejected to protect task memory."""
    return int(spark.conf.get(SHEET_BYTES_CONF, str(2**29)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot coalesce, capped at one per core in local mode."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"
