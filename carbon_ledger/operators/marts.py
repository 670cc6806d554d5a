"""Warehouse relations built from a staged allocation.

Unlike the analysis, they follow SQL null semantics: null keys never match, and a sum over no values is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when

from carbon_ledger.functions.numbers import null_to_zero, safe_ratio, scale_count
from carbon_ledger.operators.allocation import WEIGHT_COLUMN, Allocation
from carbon_ledger.operators.portfolio import (
    GROWTH_FACTOR,
    compute_bill_totals,
    sum_billed_kg,
    build_headline_columns,
)
from carbon_ledger.operators.regions import region_ratios
from carbon_ledger.plans.scope import GLOBAL_SCOPE, alias_columns
from carbon_ledger.schema import KEY


def compute_sku_weights(key_totals: DataFrame) -> DataFrame:
    """Return the weight of each key in `key_totals` that has usage lines."""
    return key_totals.filter("usage_lines > 0").select(
        *KEY, col("weight").alias(WEIGHT_COLUMN)
    )


def bill_coverage(allocation: Allocation) -> DataFrame:
    """Return every bill line with its match flag and key weight, which is null if the key has no share."""
    return allocation.flag_bill(allocation.keys)


def overhead_facts(allocation: Allocation) -> DataFrame:
    """Return the unmatched bill lines, labelled as overhead."""
    return allocation.overhead().drop(WEIGHT_COLUMN, "exact_match_available")


def portfolio_mart(key_totals: DataFrame) -> DataFrame:
    """Aggregate `key_totals` into one row of billed, allocated and overhead kg. Reconciliation is not enforced."""
    return compute_bill_totals(key_totals).select(
        *alias_columns(build_headline_columns())
    )


def region_intensity_mart(allocation: Allocation) -> DataFrame:
    """Return shares, allocated kg, coverage and intensity per region. Nothing is attributed to the null region."""
    has_region = col("region_name").isNotNull()
    attribution_columns = {
        "matched_input_share": null_to_zero(
            when(has_region, col("matched_input_share"))
        ),
        "allocated_kg": when(has_region, col("allocated_kg")),
    }
    return region_ratios(
        allocation.usage_by("region_name").withColumns(attribution_columns)
    )


def region_input_share(allocation: Allocation) -> DataFrame:
    """Return each region's total input share and its input share on matched keys."""
    return region_intensity_mart(allocation).select(
        "region_name", "total_input_share", "matched_input_share"
    )


def growth_mart(
    bill: DataFrame, usage: DataFrame, growth_factor: float = GROWTH_FACTOR
) -> DataFrame:
    """Return one row with the current kg per project and next year's target if projects grow at flat emissions."""
    totals = GLOBAL_SCOPE.attach(
        GLOBAL_SCOPE.aggregate(usage, projects=count_distinct("project_id")),
        sum_billed_kg(bill),
    )
    next_year_projects = scale_count(col("projects"), growth_factor)
    return totals.select(
        col("projects").alias("current_projects"),
        next_year_projects.alias("next_year_projects"),
        col("billed_kg").alias("current_total_emissions_kgco2"),
        safe_ratio("billed_kg", "projects").alias("current_intensity_kg_per_project"),
        safe_ratio("billed_kg", next_year_projects).alias(
            "flat_target_intensity_kg_per_project"
        ),
    )
