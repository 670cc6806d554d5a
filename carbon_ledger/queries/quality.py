"""Data quality queries: source audits, profiling and the impact of exact matching."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.jobs.quarantine import quarantine_sources
from carbon_ledger.operators import (
    audit,
    health,
    matching,
    outliers,
    sampling,
    sketches,
)
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.queries.inputs import (
    build_analysis_allocation,
    clean_bill,
    clean_usage,
    build_warehouse_allocation,
)
from carbon_ledger.sources.tables import RawTables


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the grain, key ambiguity and overlap of the bill and usage tables."""
    allocation = build_analysis_allocation(spark, data_dir)
    return audit.source_audit(allocation.bill, allocation.usage)


def source_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the bill and usage tables against the four assumptions of the analysis."""
    return health.run_health_checks(build_analysis_allocation(spark, data_dir))


def bridge_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bridge key appears in the bill, the usage table or both."""
    return audit.bridge_key_overlap(
        build_analysis_allocation(spark, data_dir).key_totals()
    )


def ambiguous_bill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that map to multiple bill lines."""
    return audit.ambiguous_bill_keys(clean_bill(spark, data_dir))


def whitespace_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bill lines that are exact duplicates or differ only in whitespace."""
    return audit.whitespace_near_duplicates(clean_bill(spark, data_dir))


def multi_region_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that appear in more than one region."""
    return audit.multi_region_projects(clean_usage(spark, data_dir))


def source_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return each invalid row with each of its failure reasons."""
    return quarantine_sources(
        *RawTables(spark, data_dir).sources(), new_scratch_path(spark, "quarantine")
    )


def null_policy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are allocated differently under the analysis and warehouse null policies."""
    return matching.null_policy_parity(
        build_warehouse_allocation(spark, data_dir).key_totals()
    )


def match_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact-match coverage with that of three looser match rules."""
    return matching.match_rule_sensitivity(build_analysis_allocation(spark, data_dir))


def sku_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches between unbilled and unused SKUs for manual review."""
    return matching.find_sku_match_candidates(
        build_analysis_allocation(spark, data_dir).keys
    )


def sku_intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched keys whose emissions are outliers relative to their usage share."""
    return outliers.sku_intensity_outliers(
        build_analysis_allocation(spark, data_dir).key_totals()
    )


def bill_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of bill lines, weighted by emissions."""
    return sampling.bill_audit_sample(clean_bill(spark, data_dir))


def approx_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of projects and keys by provider and region."""
    return sketches.approx_usage_profile(clean_usage(spark, data_dir))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy-hitter keys in the usage table."""
    return sketches.approx_heavy_skus(clean_usage(spark, data_dir))
