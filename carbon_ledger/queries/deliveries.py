"""Queries over delivered workbooks and their CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.jobs.charts import chart_workbooks
from carbon_ledger.jobs.ingest import (
    cross_check_sources,
    ingest_exports,
    ingest_workbooks,
    load_delivery,
)
from carbon_ledger.jobs.workbook_analysis import export_overhead, run_workbook_analysis
from carbon_ledger.operators import deliveries
from carbon_ledger.operators.health import run_health_checks
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.queries.inputs import load_delivered_workbooks
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources.exports import Exports
from carbon_ledger.sources.tables import RawTables
from carbon_ledger.sources.workbooks import Workbooks


def workbook_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis for each workbook and return its status and summary metrics."""
    return run_workbook_analysis(
        *_read_deliveries(spark, data_dir), new_scratch_path(spark, "analysis")
    )


def workbook_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the six charts of each workbook that passes its checks, and return the bar values."""
    return chart_workbooks(
        *_read_deliveries(spark, data_dir), new_scratch_path(spark, "charts")
    )


def workbook_overhead_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unmatched bill lines of each workbook that passes its checks, including extra sheet columns."""
    return export_overhead(
        *_read_deliveries(spark, data_dir), new_scratch_path(spark, "overhead")
    )


def source_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workbook's totals with those of its rounded CSV exports."""
    return cross_check_sources(
        *_read_deliveries(spark, data_dir), new_scratch_path(spark, "notes")
    )


def csv_rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per workbook from using the rounded shares in its CSV export."""
    return deliveries.compute_csv_rounding_impact(
        *load_delivery(*_read_deliveries(spark, data_dir))
    )


def workbook_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every accepted workbook against the four assumptions of the analysis."""
    return run_health_checks(
        deliveries.allocate_workbooks(load_delivered_workbooks(spark, data_dir))
    )


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each workbook."""
    return Workbooks.check(RawTables(spark, data_dir).workbook_files()).validation()


def workbook_bill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bills from all valid workbooks into one table."""
    return ingest_workbooks(
        RawTables(spark, data_dir).workbook_files(),
        BILL,
        new_scratch_path(spark, "ingest"),
    )


def workbook_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the usage data from all valid workbooks into one table."""
    return ingest_workbooks(
        RawTables(spark, data_dir).workbook_files(),
        USAGE,
        new_scratch_path(spark, "ingest"),
    )


def csv_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each CSV export."""
    return Exports.check(RawTables(spark, data_dir).csv_exports()).validation()


def csv_bill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid bill exports into one table."""
    return ingest_exports(
        RawTables(spark, data_dir).csv_exports(),
        BILL,
        new_scratch_path(spark, "ingest"),
    )


def csv_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid usage exports into one table, with shares as fractions."""
    return ingest_exports(
        RawTables(spark, data_dir).csv_exports(),
        USAGE,
        new_scratch_path(spark, "ingest"),
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = RawTables(spark, data_dir)
    return tables.workbook_files(), tables.csv_exports()
