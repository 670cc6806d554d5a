"""Parquet tables written in numbered batches, so that a job can be safely restarted at any point.

Each batch has its own directory and is visible only after Spark commits it. Writes are idempotent: retrying a committed
batch is a no-op, and retrying an incomplete one overwrites it. Earlier batches are never rewritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, percentile_approx
from pyspark.sql.types import StructType

from carbon_ledger.plans.joins import unique_anti_join
from carbon_ledger.plans.ranking import get_top_rows
from carbon_ledger.sources.buckets import UNBUCKETED, Buckets
from carbon_ledger.sources.filesystem import (
    make_removable_folder,
    list_partition_numbers,
)
from carbon_ledger.sources.tables import is_write_complete, create_literal_df

# Part of the storage format: in an upsert table, every batch whose ID is a multiple of this is a full snapshot, so
# readers never merge more than this many batches.
SNAPSHOT_EVERY = 32


def arrival_batches(table: DataFrame, arrival: str, count: int) -> list[DataFrame]:
    """Split `table` into `count` similarly sized ranges of `arrival`, a non-null timestamp or position column."""
    position = col(arrival).cast("bigint")
    upper_bounds = (
        table.agg(
            percentile_approx(position, [(i + 1) / count for i in range(count)], 100)
        ).first()[0]
        or []
    )
    batch_index = sum(
        ((position > bound).cast("int") for bound in upper_bounds[:-1]), start=lit(0)
    )
    return [table.filter(batch_index == i) for i in range(count)]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table partitioned by batch ID."""

    spark: SparkSession
    folder: str
    schema: str
    buckets: Buckets = UNBUCKETED

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_write_complete(self.spark, self.path(batch_id))

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write `rows` as batch `batch_id` unless it is already committed, and return the stored batch."""
        columns = (
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        )
        self.buckets.write_once(rows.select(*columns), self.path(batch_id))
        return self.read([batch_id]).drop("batch")

    def batches(self) -> list[int]:
        """List committed batch IDs in order. Batches are written sequentially, so only the last can be incomplete."""
        batch_ids = list_partition_numbers(self.spark, self.folder, "batch")
        return (
            batch_ids[:-1] if batch_ids and not self.has(batch_ids[-1]) else batch_ids
        )

    def read(
        self, batches: Sequence[int] | None = None, in_buckets: Column | str = "true"
    ) -> DataFrame:
        """Read committed rows with their `batch` column, optionally filtered by batch and bucket."""
        paths = [
            self.path(batch_id)
            for batch_id in (self.batches() if batches is None else batches)
        ]
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(f"{schema}, bucket int")
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return df.filter(in_buckets).drop("bucket")

    def latest(self) -> DataFrame:
        """Read the latest committed batch, for tables where every batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop("batch")

    def path(self, batch_id: int) -> str:
        """Return the partition directory of the batch."""
        return f"{self.folder}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one current row per key. Writes are idempotent and store only the changed rows.

    The writer deletes batches it created once two later snapshots are committed, so a long-running stream does not
    accumulate copies of the table. The first batch and batches from earlier runs are never deleted.

    Args:
        spark: The Spark session.
        folder: Table directory. Only one writer at a time is supported.
        schema: Table schema as a DDL string.
        key: Non-null primary key columns.
        version: Ordering columns; the row with the highest version is current for its key. If omitted, the last write
            wins and keys must be unique within each write.
        buckets: Hash bucketing by provider and SKU. If used, both columns must be part of `key`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        buckets: Buckets = UNBUCKETED,
    ):
        self.buckets = buckets
        self._log = AppendOnlyTable(spark, folder, schema, buckets)
        self._key = list(key)
        self._version = list(version)
        self._removers: dict[int, Callable[[], bool]] = {}

    def exists(self) -> bool:
        """Return whether the first batch has been committed."""
        return self._log.has(0)

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys from `rows` and update existing keys unless the stored version is higher."""
        committed_ids = self._log.batches()
        batch_id = committed_ids[-1] + 1 if committed_ids else 0
        if committed_ids and batch_id % SNAPSHOT_EVERY == 0:
            existing_df = self._log.read(_get_batches_since_snapshot(committed_ids))
            rows = self._newest(
                existing_df.unionByName(
                    rows.withColumn("batch", lit(batch_id)).select(*existing_df.columns)
                )
            )
        if committed_ids and batch_id not in self._removers:
            self._removers[batch_id] = make_removable_folder(
                self._log.spark, self._log.path(batch_id)
            )
        self._log.append(batch_id, rows)
        for expired_id in [
            owned_id
            for owned_id in self._removers
            if owned_id // SNAPSHOT_EVERY < batch_id // SNAPSHOT_EVERY - 1
        ]:
            self._removers.pop(expired_id)()

    def current(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally pruned to the buckets containing the keys in `near`.

        The result remains stable and readable for the next `SNAPSHOT_EVERY` writes. Like any intermediate table, it
        must not outlive a `short_lived_scratch` block in which it was created.
        """
        batch_ids = _get_batches_since_snapshot(self._log.batches())
        read_batches = (
            self._log.read
            if near is None
            else partial(self._log.read, in_buckets=self.buckets.holding(near))
        )
        if self._version:
            return self._newest(read_batches(batch_ids))
        snapshot_df = read_batches(batch_ids[:1]).drop("batch")
        changes_df = read_batches(batch_ids[1:])
        if len(batch_ids) <= 1:
            return snapshot_df
        # Changes always supersede the snapshot, so it only needs filtering, not ranking, regardless of change volume.
        return self._newest(changes_df).unionByName(
            unique_anti_join(snapshot_df, changes_df.select(*self._key))
        )

    def initial(self) -> DataFrame:
        """Read the first batch."""
        return self._log.read([0]).drop("batch")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = [desc(column) for column in (*self._version, "batch")]
        return get_top_rows(versions_df, newest_first, 1, self._key).drop(
            "rank", "batch"
        )


def _get_batches_since_snapshot(batch_ids: list[int]) -> list[int]:
    return [
        batch_id
        for batch_id in batch_ids
        if batch_id // SNAPSHOT_EVERY == batch_ids[-1] // SNAPSHOT_EVERY
    ]
