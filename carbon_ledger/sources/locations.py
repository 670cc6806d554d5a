"""Read inputs from user-specified paths or catalog tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.schema import SourceLayout
from carbon_ledger.sources.exports import read_csv_table

CATALOG_PREFIX = "table:"


def read_lines(
    spark: SparkSession, location: str, layout: SourceLayout, multi_line: bool = True
) -> DataFrame:
    """Read raw bill or usage lines from a catalog table (`table:<name>`), a `.csv` path, or otherwise Parquet.

    Disable `multi_line` for CSV files without embedded newlines, so that Spark can split large files across tasks.
    """
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if _has_extension(location, ".csv"):
        return read_csv_table(spark, location, layout, multi_line)
    return spark.read.parquet(location)


def read_files(
    spark: SparkSession,
    location: str,
    scan_fn: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Read delivered files, one per row, from `table:<name>` or a `.parquet` path, falling back to `scan_fn`."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if _has_extension(location, ".parquet"):
        return spark.read.parquet(location)
    return scan_fn(spark, location)


def _has_extension(path: str, extension: str) -> bool:
    return path.rstrip("/").lower().endswith(extension)
