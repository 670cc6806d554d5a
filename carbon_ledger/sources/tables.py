"""Access to the raw tables, plus helpers for Parquet writes and the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources.filesystem import exists, qualify_path


@dataclass(frozen=True)
class RawTables:
    """Reader for raw tables stored in `folder` as `<name>.parquet`, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def bill(self) -> DataFrame:
        """Read the bill lines."""
        return self._read(BILL.table)

    def usage(self) -> DataFrame:
        """Read the usage lines."""
        return self._read(USAGE.table)

    def sources(self) -> tuple[DataFrame, DataFrame]:
        """Read the bill and usage tables concurrently."""
        bill_df, usage_df = run_concurrently(self.spark, self.bill, self.usage)
        return bill_df, usage_df

    def bill_revisions(self) -> DataFrame:
        """Read the bill corrections."""
        return self._read("bill_revisions")

    def usage_revisions(self) -> DataFrame:
        """Read the usage corrections."""
        return self._read("usage_revisions")

    def workbook_files(self) -> DataFrame:
        """Read the delivered workbooks, one per row, with the account and month that each covers."""
        return self._read("workbook_files")

    def csv_exports(self) -> DataFrame:
        """Read the single-sheet CSV exports, one per row. Their values are rounded."""
        return self._read("csv_exports")

    def lever_rules(self) -> DataFrame:
        """Read the savings lever rules."""
        return self._read("lever_rules")

    def register(self, table: str, database: str) -> str:
        """Register `table` as an external table in `database` and return its qualified name."""
        qualified_name = f"{database}.{table}"
        self.spark.catalog.createTable(
            qualified_name, qualify_path(self.spark, self._path(table)), "parquet"
        )
        return qualified_name

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create `database` if it does not exist, at `location` or the catalog's default location."""
    location_clause = "" if location is None else " LOCATION {location}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}",
        location=location and qualify_path(spark, location),
    )


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as the Parquet table `name` in `folder`, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}"
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def write_once(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `frame` as Parquet unless a committed table exists at `path`. Partial output is overwritten."""
    if not is_write_complete(frame.sparkSession, path):
        # These tables are permanent, and Zstandard compresses their row numbers and similar strings better than Snappy.
        writer = frame.write.option("compression", "zstd")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_by) or None
        )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a `write_once` to `path` has committed, based on its `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan, so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
