"""Warehouse queries: the full build, data quality checks, and individual fact tables and marts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.jobs.warehouse import (
    build_warehouse,
    run_pre_publish_checks,
    describe_warehouse,
)
from carbon_ledger.operators import marts
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.queries.inputs import (
    stage_bill,
    stage_usage,
    build_warehouse_allocation,
)
from carbon_ledger.schema import LAYOUTS
from carbon_ledger.sources.tables import RawTables, create_database


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables in a new database, build the warehouse there and describe its ten relations."""
    database = f"carbon_warehouse_{uuid.uuid4().hex}"
    create_database(spark, database, new_scratch_path(spark, "warehouse"))
    bill_table, usage_table = (
        RawTables(spark, data_dir).register(layout.table, database)
        for layout in LAYOUTS
    )
    build_warehouse(spark, bill_table, usage_table, database)
    return describe_warehouse(spark, database)


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's 19 data quality checks and return the result of each."""
    return run_pre_publish_checks(build_warehouse_allocation(spark, data_dir))


def allocation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation fact table, including the bill's categories."""
    return build_warehouse_allocation(spark, data_dir).facts()


def region_input_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and matched input share per region."""
    return marts.region_input_share(build_warehouse_allocation(spark, data_dir))


def portfolio_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, allocated and overhead emissions in kg as a single row."""
    return marts.portfolio_mart(
        build_warehouse_allocation(spark, data_dir).key_totals()
    )


def region_intensity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share, coverage and intensity (kg per unit of share) of each region."""
    return marts.region_intensity_mart(build_warehouse_allocation(spark, data_dir))


def growth_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intensity target that keeps emissions flat with 20% more projects."""
    return marts.growth_mart(stage_bill(spark, data_dir), stage_usage(spark, data_dir))
