"""Hash-bucketed tables for repeated key lookups, such as those a stream runs in every micro-batch.

Each hash bucket of the key is stored in its own partition directory, so a batch with few keys reads a few buckets
instead of scanning the whole table.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod

from carbon_ledger.plans import limits
from carbon_ledger.schema import KEY
from carbon_ledger.sources.filesystem import list_partition_numbers
from carbon_ledger.sources.tables import write_once

# With the default limits, a bucket holds five million rows, roughly one typical Parquet file.
_TASKS_PER_BUCKET = 25
_MAX_BUCKETS = 2**16

# Up to this many buckets, each task keeps one open file per bucket and writes without a shuffle or sort.
# More would use too much memory and produce too many small files.
_MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of keys into `count` buckets. With a single bucket, the key columns are not required."""

    count: int = 1

    @classmethod
    def of_folder(cls, folder: str, source: DataFrame) -> "Buckets":
        """Reuse the bucket count stored in `folder`, or derive it from `source`, which should be cheap to count."""
        if existing_counts := list_partition_numbers(
            source.sparkSession, folder, "buckets"
        ):
            return cls(*existing_counts)
        rows_per_bucket = _TASKS_PER_BUCKET * limits.get_max_task_rows(
            source.sparkSession
        )
        return cls(
            min(max(math.ceil(source.count() / rows_per_bucket), 1), _MAX_BUCKETS)
        )

    def subfolder(self, folder: str) -> str:
        """Return the table path under `folder`, encoding the bucket count so that `of_folder` can recover it."""
        return f"{folder}/buckets={self.count}"

    def bucket(self) -> Column:
        """Return an expression that hashes a row's key to its bucket ID."""
        return pmod(F.hash(*KEY), lit(self.count)) if self.count > 1 else lit(0)

    def holding(self, keys_df: DataFrame) -> Column:
        """Return a predicate on the `bucket` column that selects the buckets containing the keys in `keys_df`."""
        if self.count == 1:
            return lit(True)
        bucket_ids = keys_df.agg(collect_set(self.bucket())).first()[0]
        return expr(f"bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})")

    def write_once(self, rows: DataFrame, path: str) -> None:
        """Write `rows` with a `bucket` column, unless a committed table already exists at `path`."""
        bucketed_df = rows.withColumn("bucket", self.bucket())
        if self.count > _MAX_OPEN_FILES:
            # Rebalance so that a bucket skewed by a hot key can be split across tasks.
            write_once(
                bucketed_df.hint("rebalance", "bucket"), path, partition_by=["bucket"]
            )
        elif self.count > 1:
            with _with_concurrent_writers(bucketed_df) as unsorted_df:
                write_once(unsorted_df, path, partition_by=["bucket"])
        else:
            write_once(bucketed_df, path)


UNBUCKETED = Buckets()


@dataclass(frozen=True)
class BucketedLines:
    """A static lookup table: `stored` holds the lines with a `bucket` column, and `buckets` is the bucketing scheme."""

    stored: DataFrame
    buckets: Buckets

    @classmethod
    def store(
        cls, lines_df: DataFrame, folder: str, source: DataFrame
    ) -> "BucketedLines":
        """Write `lines_df`, derived from the `source` table, to `folder` unless an earlier run already did."""
        buckets = Buckets.of_folder(folder, source)
        buckets.write_once(lines_df, buckets.subfolder(folder))
        reader = lines_df.sparkSession.read.schema(
            lines_df.withColumn("bucket", buckets.bucket()).schema
        )
        return cls(reader.parquet(buckets.subfolder(folder)), buckets)

    def all(self) -> DataFrame:
        """Return all lines."""
        return self.stored.drop("bucket")

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all lines in the buckets containing the keys in `keys_df`, including lines with other keys."""
        return self.stored.filter(self.buckets.holding(keys_df)).drop("bucket")


@contextmanager
def _with_concurrent_writers(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` in a cloned session with concurrent output file writers enabled.

    Spark only exposes this as a session-level setting, which must not change while other threads write in that session.
    """
    spark = rows.sparkSession
    view_name = f"bucketed_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(name, value)
    # Spark falls back to sorting as soon as a task has this many files open.
    writer_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES + 1
    )
    rows.createGlobalTempView(view_name)
    try:
        yield writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
