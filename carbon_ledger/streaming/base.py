"""Shared infrastructure for streaming jobs: input streams, checkpointing and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carbon_ledger.plans import limits
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
)
from carbon_ledger.sources.batches import arrival_batches

_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in `folder` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the 'update' output mode.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task. An aggregation combines them map-side.
    """
    return (
        compute_running_totals(stream_df, stream_df.columns)
        .filter("is_new")
        .drop("is_new")
    )


def compute_running_totals(
    stream_df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream and add an `is_new` flag for groups first seen in the current micro-batch.

    Spark sets `current_timestamp` to the batch timestamp, which stays the same if the batch is replayed.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *group_cols
    )
    return grouped.agg(
        *agg_exprs, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


@dataclass(frozen=True)
class ReplaySource:
    """A static table to replay as a stream, ordered by the column named in `arrival`."""

    table: DataFrame
    arrival: str


class StreamJob(ABC):
    """A streaming query that stores its output tables and checkpoint in `folder`.

    A new job on the same folder resumes from the checkpoint. Spark may replay the last micro-batch on restart, so
    `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from `plan`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '5 minutes'. If unset, process available data and stop."""
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _override_state_partitions(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def play_back(self, *sources: ReplaySource, batches: int = 3) -> DataFrame:
        """Replay static tables through a new job in the given number of `batches`, and return its result.

        The job stops after each batch and resumes from its checkpoint, as a scheduled job would.
        """
        folders = [new_scratch_path(self.spark, "feed") for _ in sources]
        split_tasks = (
            partial(arrival_batches, source.table, source.arrival, batches)
            for source in sources
        )
        for batch_dfs in zip(*run_concurrently(self.spark, *split_tasks), strict=True):
            inputs = list(zip(batch_dfs, folders, strict=True))
            run_concurrently(
                self.spark,
                *(partial(df.write.parquet, folder, "append") for df, folder in inputs),
            )
            self.start(
                *(read_feed(self.spark, folder, df.schema) for df, folder in inputs)
            ).awaitTermination()
        return self.result()

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch in the job's own session, so that it can be reused or joined with other tables.

        This also fully consumes a replayed batch, which Spark requires in order to commit the query's state.
        """
        return materialize(batch_df, self.spark)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.apply(batch_df, batch_id)


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use `limits.get_parallelism` state partitions for a new query, as each one must be committed after every batch.

    Spark takes the count from the session's shuffle partitions when the query first starts, and never changes it.
    """
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(limits.SHUFFLE_PARTITIONS_CONF)
        spark.conf.set(limits.SHUFFLE_PARTITIONS_CONF, limits.get_parallelism(spark))
        try:
            yield
        finally:
            spark.conf.set(limits.SHUFFLE_PARTITIONS_CONF, original_partitions)
