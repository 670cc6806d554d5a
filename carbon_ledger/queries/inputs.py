"""Loaders for the prepared inputs shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.operators import cleaning
from carbon_ledger.operators.allocation import Allocation, allocate, stage_and_allocate
from carbon_ledger.operators.levers import Lever, read_catalog
from carbon_ledger.sources.tables import RawTables
from carbon_ledger.sources.workbooks import Workbooks


def clean_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the bill for analysis, adding its bridge key and full-grain key."""
    return cleaning.clean_bill(RawTables(spark, data_dir).bill())


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the usage data for analysis, adding its bridge key."""
    return cleaning.clean_usage(RawTables(spark, data_dir).usage())


def stage_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bill for the warehouse, leaving missing strings as null."""
    return cleaning.stage_bill(RawTables(spark, data_dir).bill())


def stage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the usage data for the warehouse, leaving missing strings as null."""
    return cleaning.stage_usage(RawTables(spark, data_dir).usage())


def build_analysis_allocation(spark: SparkSession, data_dir: str) -> Allocation:
    """Allocate the bill in `data_dir` using the analysis rules."""
    return allocate(*RawTables(spark, data_dir).sources())


def build_warehouse_allocation(spark: SparkSession, data_dir: str) -> Allocation:
    """Allocate the bill in `data_dir` using the warehouse rules."""
    return stage_and_allocate(*RawTables(spark, data_dir).sources())


def load_delivered_workbooks(spark: SparkSession, data_dir: str) -> Workbooks:
    """Unpack and validate the delivered workbooks in `data_dir`."""
    return Workbooks.load(RawTables(spark, data_dir).workbook_files())


def load_lever_catalog(spark: SparkSession, data_dir: str) -> list[Lever]:
    """Load the savings levers from `data_dir`."""
    return read_catalog(RawTables(spark, data_dir).lever_rules())
