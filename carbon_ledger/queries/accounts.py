"""Queries that track billing accounts month over month."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.jobs.annual_close import close_years
from carbon_ledger.operators import accounts
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.queries.inputs import load_delivered_workbooks
from carbon_ledger.sources.tables import RawTables
from carbon_ledger.sources.workbooks import Workbooks


def account_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's emissions, coverage and intensity by month."""
    return accounts.account_monthly_trend(load_delivered_workbooks(spark, data_dir))


def monthly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's month-over-month change into new, dropped, increased and decreased SKUs."""
    return accounts.monthly_change_drivers(load_delivered_workbooks(spark, data_dir))


def workbook_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects whose footprint changed in the latest correction of each monthly workbook."""
    return accounts.workbook_correction_impact(
        load_delivered_workbooks(spark, data_dir)
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months for which an account is missing a valid workbook."""
    return accounts.delivery_gaps(
        Workbooks.check(RawTables(spark, data_dir).workbook_files())
    )


def annual_footprint_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annual close for each account and return every project's footprint along with the shared overhead."""
    return close_years(
        RawTables(spark, data_dir).workbook_files(), new_scratch_path(spark, "close")
    )
