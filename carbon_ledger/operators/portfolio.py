"""Portfolio-level summary metrics and growth targets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from carbon_ledger.functions.numbers import safe_ratio, scale_count, total
from carbon_ledger.operators.allocation import roll_up
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope, alias_columns

# Ratio of next year's project count to this year's.
GROWTH_FACTOR = 1.2

BASELINE = "current_baseline"
BUSINESS_AS_USUAL = "business_as_usual_plus_{percent:.0f}pct_projects"
FLAT_TARGET = "flat_absolute_emissions_target"


def compute_bill_totals(
    key_totals: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Sum `billed_kg`, `allocated_kg` and `overhead_kg` over `key_totals`. A sum over no values is null."""
    return scope.aggregate(
        key_totals,
        **{name: F.sum(name) for name in ("billed_kg", "allocated_kg", "overhead_kg")},
    )


def sum_billed_kg(bill: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute only `billed_kg`, without reading the usage or shuffling by key."""
    return scope.aggregate(bill, billed_kg=F.sum("emissions_kg"))


def count_projects(measured_lines: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Return exact counts of `projects` and `active_projects` (those with a positive share on any line).

    If `measured_lines` comes from an allocation, also return the count of projects with any allocation,
    `allocated_projects`, and their total input share, `allocated_projects_share`.
    """
    aggregations = {
        "projects": count("*"),
        "active_projects": expr("count_if(positive_lines > 0)"),
    }
    if "allocations" in measured_lines.columns:
        has_allocation = col("allocations") > 0
        aggregations["allocated_projects"] = count_if(has_allocation)
        aggregations["allocated_projects_share"] = total(
            "total_input_share", where=has_allocation
        )
    return scope.aggregate(
        roll_up(measured_lines, *scope.by("project_id")), **aggregations
    )


def build_headline_columns() -> dict[str, Column]:
    """Map published column names to the `compute_bill_totals` amounts and the allocated and overhead bill shares."""
    return {
        "total_billed_emissions_kgco2": col("billed_kg"),
        "exact_allocated_emissions_kgco2": col("allocated_kg"),
        "shared_overhead_emissions_kgco2": col("overhead_kg"),
        "exact_allocation_share": safe_ratio("allocated_kg", "billed_kg"),
        "shared_overhead_share": safe_ratio("overhead_kg", "billed_kg"),
    }


def portfolio_summary(totals: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Unpivot a record of `compute_bill_totals` and `count_projects` into seven rows of `metric` and `value`."""
    metrics = {
        **build_headline_columns(),
        "projects_total": col("projects").cast("double"),
        "projects_with_positive_share": col("active_projects").cast("double"),
    }
    return scope.rows(
        totals,
        *({"metric": lit(name), "value": value} for name, value in metrics.items()),
    )


def growth_targets(
    totals: DataFrame, scope: Scope = GLOBAL_SCOPE, growth_factor: float = GROWTH_FACTOR
) -> DataFrame:
    """Build the baseline, constant-intensity and flat-emissions scenarios from a record of `billed_kg` and `projects`.

    Intensity is the total bill, including overhead, divided by the count of all projects, including inactive ones.
    """
    billed_kg = col("billed_kg")
    current_projects = col("projects")
    next_year_projects = scale_count(col("projects"), growth_factor)
    intensity = safe_ratio(billed_kg, current_projects)

    def build_scenario(
        name: str, projects: Column, total_kg: Column, kg_per_project: Column
    ) -> dict[str, Column]:
        return {
            "scenario": lit(name),
            "projects": projects,
            "total_emissions_kgco2": total_kg,
            "intensity_kg_per_project": kg_per_project,
        }

    return scope.rows(
        totals,
        build_scenario(BASELINE, current_projects, billed_kg, intensity),
        build_scenario(
            BUSINESS_AS_USUAL.format(percent=100 * (growth_factor - 1)),
            next_year_projects,
            next_year_projects * intensity,
            intensity,
        ),
        build_scenario(
            FLAT_TARGET,
            next_year_projects,
            billed_kg,
            safe_ratio(billed_kg, next_year_projects),
        ),
    )


def compute_hotspot_concentration(
    hotspots: DataFrame,
    totals: DataFrame,
    rank_cutoffs: Mapping[str, Column],
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Compute the share of allocated kg attributed to the top N hotspots.

    Args:
        hotspots: The result of `project_hotspots`.
        totals: One materialized record per scope unit.
        rank_cutoffs: Maps each output column to its N, as an expression over `totals`.
        scope: The units to report on.
    """
    with_cutoffs = scope.attach(
        hotspots, totals.select(*scope.columns, *alias_columns(rank_cutoffs))
    )
    top_n_shares = {
        name: expr(f"max_by(cumulative_share, if(rank <= {name}, rank, NULL))")
        for name in rank_cutoffs
    }
    return scope.aggregate(with_cutoffs, **top_n_shares)


def calculation_summary(
    totals: DataFrame,
    hotspots: DataFrame,
    scope: Scope = GLOBAL_SCOPE,
    growth_factor: float = GROWTH_FACTOR,
) -> DataFrame:
    """Return one record with project concentration and the intensity reduction required to keep emissions flat.

    `totals` is a record of `billed_kg` and an allocation's `count_projects` output. The top 1% and 5% cutoffs are based
    on all projects, not only those with an allocation.
    """
    project_count = col("projects")
    rank_cutoffs = {
        "top_10_project_concentration": lit(10),
        "top_1pct_project_concentration": scale_count(project_count, 0.01, minimum=1),
        "top_5pct_project_concentration": scale_count(project_count, 0.05, minimum=1),
    }
    current_intensity = safe_ratio("billed_kg", project_count)
    target_intensity = safe_ratio(
        "billed_kg", scale_count(project_count, growth_factor)
    )
    return scope.attach(
        totals, compute_hotspot_concentration(hotspots, totals, rank_cutoffs, scope)
    ).select(
        *scope.columns,
        col("allocated_projects").alias("projects_with_exact_allocation"),
        col("allocated_projects_share").alias("weighted_input_share_on_exact_projects"),
        *rank_cutoffs,
        current_intensity.alias("current_intensity_per_project"),
        safe_ratio("billed_kg", "active_projects").alias(
            "current_active_project_intensity"
        ),
        target_intensity.alias("flat_target_intensity_per_project"),
        (1 - safe_ratio(target_intensity, current_intensity)).alias(
            "required_intensity_reduction_share"
        ),
    )
