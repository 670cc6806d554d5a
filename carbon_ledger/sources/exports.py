"""Readers for single-sheet CSV exports. Their values are rounded, so they are used to cross-check the workbooks.

Spark's CSV reader applies one header to all files and cannot reject individual files, so bulk deliveries are parsed
with regular expressions, one file per row. Use `read_csv_table` for large files with a common header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from carbon_ledger.functions.numbers import parse_percent
from carbon_ledger.operators.cleaning import clean_lines, normalize_headers
from carbon_ledger.plans.ranking import get_top_rows
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, USAGE, SourceLayout
from carbon_ledger.sources import sheets

EXPORTS_SCHEMA = "file_path string, workbook_path string, sheet_name string, delivered_at timestamp, csv_text string"

# Only a leading quote opens a quoted field. Possessive quantifiers never backtrack: linear time, no stack growth.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\n]*+'
_VALID_CSV_PATTERN = rf"\A(?:{_FIELD_PATTERN}[,\n])*+\z"
_RECORD_PATTERN = rf"\G(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n"


def scan_exports(spark: SparkSession, path: str) -> DataFrame:
    """Scan `path` recursively for exports, expecting the names `<workbook>-skus.csv` and `<workbook>-projects.csv`."""
    path_pattern = r"(?i)^(.*)-(skus|projects)[^/]*\.csv$"
    is_bill = lower(regexp_extract("file_path", path_pattern, 2)) == "skus"
    sheet_name = when(is_bill, BILL.sheet).otherwise(USAGE.sheet)
    return _scan_csv_files(
        spark, path, regexp_replace("file_path", path_pattern, "$1.xlsx"), sheet_name
    )


def scan_sheet_export(
    spark: SparkSession, path: str, workbook_path: str, layout: SourceLayout
) -> DataFrame:
    """Scan `path`, regardless of its name, as an export of the `layout` sheet of the workbook at `workbook_path`."""
    return _scan_csv_files(spark, path, lit(workbook_path), lit(layout.sheet))


def read_csv_table(
    spark: SparkSession, path: str, layout: SourceLayout, multi_line: bool = True
) -> DataFrame:
    """Read exports with a common header as a raw bill or usage table, converting percentage strings to fractions.

    Spark can only split a large file across tasks with `multi_line` disabled, which requires fields without newlines.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    return _parse_share_column(normalize_headers(raw_df, layout))


@dataclass(frozen=True)
class Exports:
    """Parsed and validated CSV exports.

    Attributes:
        files: One row per distinct file, with its parsed records, validation status and passthrough columns.
    """

    files: DataFrame

    @classmethod
    def check(cls, files_df: DataFrame) -> "Exports":
        """Lazily parse and validate a DataFrame with `file_path`, `sheet_name` and `csv_text` columns."""
        sheet = col("sheet")
        positions = col("positions")
        is_bill = copies(BILL)
        positions_expr = when(
            is_bill, sheets.find_header_positions(sheet, BILL)
        ).otherwise(sheets.find_header_positions(sheet, USAGE))
        missing_headers = when(is_bill, sheets.find_missing_headers(positions, BILL))
        missing_by_status = {
            "missing_columns": missing_headers.otherwise(
                sheets.find_missing_headers(positions, USAGE)
            )
        }
        counts = {
            "bad_cells": when(
                is_bill, sheets.bad_cells(sheet, positions, BILL)
            ).otherwise(0),
            "data_lines": sheets.line_count(sheet),
        }
        parsed_df = _parse_csv_text(sheets.deduplicate_files(files_df)).withColumn(
            "positions", positions_expr
        )
        return cls(sheets.with_validation_status(parsed_df, missing_by_status, counts))

    @classmethod
    def load(cls, files_df: DataFrame) -> "Exports":
        """Run `check` and materialize the result, so that each file is parsed only once."""
        return cls(materialize(cls.check(files_df).files))

    def validation(self) -> DataFrame:
        """Return each file's `status`, `missing` headers, invalid amount count and record count.

        The status is the first that applies, in order: 'unreadable', 'missing_columns', 'bad_number', 'ok'.
        """
        return self.files.select(
            "file_path", "status", "missing", "bad_cells", "data_lines"
        )

    def latest(self) -> DataFrame:
        """Return the `file_path` and `status` of the latest bill and usage exports for each `workbook_path`."""
        known_sheets_df = self.files.filter(
            col("sheet_name").isin(BILL.sheet, USAGE.sheet)
        )
        latest_df = get_top_rows(
            known_sheets_df,
            [desc("delivered_at"), desc("file_path")],
            1,
            ["workbook_path", "sheet_name"],
        )
        return latest_df.select("workbook_path", "sheet_name", "file_path", "status")

    def accepted(self, layout: SourceLayout, *columns: str) -> DataFrame:
        """Return `file_path` and `columns` for the exports of the `layout` sheet with status 'ok'."""
        return self.files.filter(
            copies(layout) & (col("status") == sheets.STATUS_OK)
        ).select("file_path", *columns)

    def lines(self, layout: SourceLayout, *columns: str) -> DataFrame:
        """Return the cleaned lines of the `accepted` exports, with `file_path`, `columns` and `record_no`."""
        raw_df = sheets.explode_sheet_rows(
            self.accepted(layout, *columns, "sheet", "positions"),
            layout,
            number="record_no",
        )
        return clean_lines(_parse_share_column(raw_df), layout)


def copies(layout: SourceLayout) -> Column:
    """Return a predicate matching exports of `layout`. Any sheet name other than the bill's is treated as usage."""
    return (col("sheet_name") == BILL.sheet) == (layout is BILL)


def _scan_csv_files(
    spark: SparkSession, path: str, workbook_path: Column, sheet_name: Column
) -> DataFrame:
    return sheets.scan_files(spark, path, "csv").select(
        "file_path",
        workbook_path.alias("workbook_path"),
        sheet_name.alias("sheet_name"),
        "delivered_at",
        col("file_bytes").cast("string").alias("csv_text"),
    )


def _parse_share_column(raw_df: DataFrame) -> DataFrame:
    share_col = USAGE.measure
    return (
        raw_df.withColumn(share_col, parse_percent(col(share_col)))
        if share_col in raw_df.columns
        else raw_df
    )


def _parse_csv_text(files_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with `readable` and `sheet`. The CR of a CRLF stays in the last cell until it is trimmed."""
    normalized_text = concat(regexp_replace("csv_text", "^\ufeff", ""), lit("\n"))
    records = when(
        col("csv_text").rlike(_VALID_CSV_PATTERN),
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1),
    )
    parsed_df = files_df.withColumn("csv_text", normalized_text).withColumn(
        "records", transform(records, _parse_record)
    )
    rows_sql = "transform(slice(records, 2, size(records)), (cells, i) -> struct(i + 1L AS number, cells))"
    sheet = expr(f"struct(get(records, 0) AS header, {rows_sql} AS rows)")
    return parsed_df.withColumns(
        {"readable": get("records", 0).isNotNull(), "sheet": sheet}
    ).drop("csv_text", "records")


def _parse_record(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote_field,
    )


def _unquote_field(field: Column) -> Column:
    content = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
