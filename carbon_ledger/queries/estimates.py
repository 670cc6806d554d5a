"""Queries that return model predictions and clustering results."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.models import segments
from carbon_ledger.models.categories import predict_usage_categories
from carbon_ledger.models.families import discover_sku_families
from carbon_ledger.models.unbilled import estimate_unbilled_emissions
from carbon_ledger.queries.inputs import (
    build_analysis_allocation,
    clean_bill,
    clean_usage,
    load_lever_catalog,
)


def usage_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict usage categories for unbilled keys and a holdout set of billed keys."""
    return predict_usage_categories(
        clean_bill(spark, data_dir), clean_usage(spark, data_dir)
    )


def unbilled_emissions_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict emissions in kg for unbilled keys and a holdout set of matched keys."""
    return estimate_unbilled_emissions(
        build_analysis_allocation(spark, data_dir).key_totals()
    )


def project_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster projects by the distribution of their emissions across usage categories."""
    return segments.project_segments(build_analysis_allocation(spark, data_dir))


def sku_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the product families on the bill, with the kg not covered by any savings lever."""
    return discover_sku_families(
        clean_bill(spark, data_dir), load_lever_catalog(spark, data_dir)
    )
