"""Load and validate delivered workbooks. Each has its own bill and usage sheets and is the numeric source of truth."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, concat, when

from carbon_ledger.operators.cleaning import clean_lines
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import LAYOUTS, SourceLayout
from carbon_ledger.sources import sheets
from carbon_ledger.sources.xlsx import unpack_workbooks

WORKBOOKS_SCHEMA = "file_path string, billing_account string, billing_month date, delivered_at timestamp, file_bytes binary"


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the XLSX files at or under `path` as `file_path`, `delivered_at` and `file_bytes`."""
    return sheets.scan_files(spark, path, "xlsx")


@dataclass(frozen=True)
class Workbooks:
    """Parsed and validated workbooks.

    Attributes:
        files: One row per distinct file, with its sheets, validation status and any pass-through input columns.
    """

    files: DataFrame

    @classmethod
    def check(cls, files_df: DataFrame) -> "Workbooks":
        """Lazily parse and validate rows of `file_path` and `file_bytes`. An invalid file does not fail the others."""
        parsed_df = unpack_workbooks(
            sheets.deduplicate_files(files_df),
            {layout.name: layout.sheet for layout in LAYOUTS},
        )
        missing_sheets = []
        missing_headers = []
        bad_cells = []
        line_counts = {}
        for layout in LAYOUTS:
            sheet = col(layout.name)
            positions = col(f"{layout.name}_positions")
            parsed_df = parsed_df.withColumn(
                f"{layout.name}_positions", sheets.find_header_positions(sheet, layout)
            )
            missing_sheets.append(when(sheet.isNull(), layout.sheet))
            missing_headers.append(
                sheets.find_missing_headers(
                    positions, layout, prefix=f"{layout.sheet}:"
                )
            )
            bad_cells.append(sheets.bad_cells(sheet, positions, layout))
            line_counts[f"{layout.name}_lines"] = sheets.line_count(sheet)
        missing = {
            "missing_sheet": array_compact(array(*missing_sheets)),
            "missing_columns": concat(*missing_headers),
        }
        return cls(
            sheets.with_validation_status(
                parsed_df, missing, {"bad_cells": sum(bad_cells), **line_counts}
            )
        )

    @classmethod
    def load(cls, files_df: DataFrame) -> "Workbooks":
        """Run `check` and materialize the result, so that each file is parsed only once."""
        return cls(materialize(cls.check(files_df).files))

    def only(self, paths_df: DataFrame) -> "Workbooks":
        """Filter to workbooks whose `file_path` is in `paths_df`, materializing them to avoid rescanning the rest."""
        return Workbooks(
            materialize(self.files.join(paths_df, "file_path", "left_semi"))
        )

    def validation(self) -> DataFrame:
        """Return each file's `status`, `missing` sheets or columns, bad cell count and line counts.

        The status is the first that applies of 'unreadable', 'missing_sheet', 'missing_columns', 'bad_number' and 'ok'.
        """
        return self.files.select(
            "file_path", "status", "missing", "bad_cells", "bill_lines", "usage_lines"
        )

    def accepted(self, *columns: Column | str) -> DataFrame:
        """Select `file_path` and `columns` from the files whose status is 'ok'."""
        return self.files.filter(col("status") == sheets.STATUS_OK).select(
            "file_path", *columns
        )

    def lines(self, layout: SourceLayout, extra_columns: bool = False) -> DataFrame:
        """Return the cleaned lines of one sheet across all accepted files, with `file_path` and `sheet_row`."""
        sheets_df = self.accepted(
            col(layout.name).alias("sheet"),
            col(f"{layout.name}_positions").alias("positions"),
        )
        return clean_lines(
            sheets.explode_sheet_rows(sheets_df, layout, "sheet_row", extra_columns),
            layout,
        )
