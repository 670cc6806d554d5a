"""Ingest delivered source files into tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carbon_ledger.operators.deliveries import source_notes
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scratch import materialize_all, short_lived_scratch
from carbon_ledger.schema import SourceLayout
from carbon_ledger.sources.exports import EXPORTS_SCHEMA, Exports, copies
from carbon_ledger.sources.outputs import OutputFolder
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.tables import create_literal_df, write_table
from carbon_ledger.sources.workbooks import Workbooks

SOURCE_NOTES = "source_notes.json"


@short_lived_scratch()
def ingest_workbooks(
    files: DataFrame, layout: SourceLayout, output_dir: str
) -> DataFrame:
    """Ingest the bill or usage sheets of workbooks. See `write_ingested_lines` for the outputs and return value."""
    return write_ingested_lines(Workbooks.load(files), layout, output_dir)


@short_lived_scratch()
def ingest_exports(
    files: DataFrame, layout: SourceLayout, output_dir: str
) -> DataFrame:
    """Ingest bill or usage CSV exports. See `write_ingested_lines` for the outputs and return value."""
    return write_ingested_lines(
        Exports.load(files.filter(copies(layout))), layout, output_dir
    )


def write_ingested_lines(
    source: Workbooks | Exports, layout: SourceLayout, output_dir: str
) -> DataFrame:
    """Write and return the cleaned lines of valid files, and record each rejected file with its rejection reason.

    The bill tables are `bill_lines` and `bill_rejected_files`; the usage tables follow the same naming pattern.
    """
    rejected_files = source.validation().filter(col("status") != STATUS_OK)
    lines, _ = run_concurrently(
        rejected_files.sparkSession,
        partial(write_table, source.lines(layout), output_dir, f"{layout.name}_lines"),
        partial(
            write_table, rejected_files, output_dir, f"{layout.name}_rejected_files"
        ),
    )
    return lines


@short_lived_scratch()
def cross_check_sources(
    workbook_files: DataFrame, export_files: DataFrame | None, output_dir: str
) -> DataFrame:
    """Compare workbooks with their exports, then write and return one `source_notes` JSON record per workbook."""
    spark = workbook_files.sparkSession
    notes = source_notes(*load_delivery(workbook_files, export_files))
    folder = OutputFolder(spark, output_dir)
    folder.write({SOURCE_NOTES: notes})
    return folder.read(SOURCE_NOTES, notes.schema)


def load_delivery(
    workbook_files: DataFrame, export_files: DataFrame | None
) -> tuple[Workbooks, Exports]:
    """Load and validate workbooks and their optional exports."""
    if export_files is None:
        export_files = create_literal_df(
            workbook_files.sparkSession, [], EXPORTS_SCHEMA
        )
    workbooks, exports = materialize_all(
        Workbooks.check(workbook_files).files, Exports.check(export_files).files
    )
    return Workbooks(workbooks), Exports(exports)
