"""Helpers shared by workbooks and CSV exports, whose sheets consist of a header and numbered rows of string cells.

Each sheet stays nested in its file's row until it is validated. This lets a file be accepted or rejected as a whole
without a shuffle, and lets each file be parsed with its own header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    col,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from carbon_ledger.functions.numbers import is_bad_number
from carbon_ledger.functions.text import strip
from carbon_ledger.schema import SourceLayout
from carbon_ledger.sources.filesystem import list_input_files

STATUS_OK = "ok"

_ROW_TYPE = StructType().add("number", LongType()).add("cells", ArrayType(StringType()))
SHEET_TYPE = (
    StructType()
    .add("header", ArrayType(StringType()))
    .add("rows", ArrayType(_ROW_TYPE))
)


def scan_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Scan `path` recursively for files with `extension`, returning `file_path`, `delivered_at` and `file_bytes`.

    Spark's scan skips empty files, but they must be reported like any other invalid delivery, so they are added back
    with a null `delivered_at`.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select("path", "modificationTime", "content")
    empty_files_df = (
        list_input_files(files_df)
        .join(files_df, "path", "left_anti")
        .select("path", lit(None), lit(b""))
    )
    return files_df.union(empty_files_df).toDF(
        "file_path", "delivered_at", "file_bytes"
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate by `file_path`. The single shuffle, after map-side deduplication, also spreads files across tasks."""
    return files_df.dropDuplicates(["file_path"])


def find_header_positions(sheet: Column, layout: SourceLayout) -> Column:
    """Return the index of the first matching header cell for each column of `layout`, or -1 if there is none."""
    expected_headers = lit(list(layout.headers.values()))
    actual_headers = transform(sheet["header"], strip)
    return transform(
        expected_headers,
        lambda name: (array_position(actual_headers, name) - 1).cast("int"),
    )


def find_missing_headers(
    positions: Column, layout: SourceLayout, prefix: str = ""
) -> Column:
    """Return the headers of `layout` that `find_header_positions` did not find, each prefixed with `prefix`."""
    expected_headers = lit([prefix + header for header in layout.headers.values()])
    return F.filter(expected_headers, lambda _, i: positions[i] < 0)


def bad_cells(sheet: Column, positions: Column, layout: SourceLayout) -> Column:
    """Count the cells in the measure column that are neither numeric nor missing."""
    measure_index = positions[layout.columns.index(layout.measure)]
    cells = transform(sheet["rows"], lambda row: get(row["cells"], measure_index))
    return size(F.filter(cells, is_bad_number)).cast("bigint")


def with_validation_status(
    files_df: DataFrame,
    missing_by_status: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Add `status`, `missing` and the columns in `counts` to each file.

    Args:
        files_df: One row per file, with a `readable` column.
        missing_by_status: Maps each error status, in order of precedence, to an array of the missing items causing it.
        counts: Count expressions, including `bad_cells`. They are null for unreadable files or those with missing items.
    """
    error_status = when(~col("readable"), "unreadable")
    missing = when(~col("readable"), "")
    for status, missing_items in missing_by_status.items():
        error_status = error_status.when(size(missing_items) > 0, status)
        missing = missing.when(
            size(missing_items) > 0, array_join(sort_array(missing_items), ";")
        )
    status_df = files_df.withColumns(
        {"status": error_status, "missing": missing.otherwise("")}
    )
    counts_df = status_df.withColumns(
        {name: when(col("status").isNull(), count) for name, count in counts.items()}
    )
    return counts_df.withColumn(
        "status",
        expr(f"coalesce(status, if(bad_cells > 0, 'bad_number', '{STATUS_OK}'))"),
    )


def line_count(sheet: Column) -> Column:
    """Count the data rows, excluding the header."""
    return size(sheet["rows"]).cast("bigint")


def explode_sheet_rows(
    files_df: DataFrame, layout: SourceLayout, number: str, extra_columns: bool = False
) -> DataFrame:
    """Explode sheets into rows, replacing `sheet` and `positions` with the row `number` and each column's text.

    If `extra_columns` is set, the `extra_headers` and `extra_values` arrays hold all other columns that have a header.
    """
    passthrough_cols = files_df.drop("sheet", "positions").columns
    cell_cols = [
        get("cells", col("positions")[i]).alias(column)
        for i, column in enumerate(layout.columns)
    ]
    headers = transform(
        "sheet.header",
        lambda text, i: struct(strip(text).alias("text"), i.alias("place")),
    )
    extra_headers = F.filter(
        headers,
        lambda header: (header["text"] != "")
        & ~array_contains("positions", header["place"]),
    )
    if extra_columns:
        extra_values = transform("extra.place", lambda index: get("cells", index))
        cell_cols += [
            col("extra.text").alias("extra_headers"),
            extra_values.alias("extra_values"),
        ]
    exploded_df = files_df.withColumn("extra", extra_headers).selectExpr(
        *passthrough_cols, "positions", "extra", "inline(sheet.rows)"
    )
    return exploded_df.select(
        *passthrough_cols, col("number").alias(number), *cell_cols
    )
