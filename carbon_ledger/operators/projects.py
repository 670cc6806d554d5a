"""Project-level emissions metrics.

Functions that take `projects` expect a `roll_up` by project and region: `Allocation.projects`, or the cheaper
`Allocation.allocated_by` when only projects with an allocation are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carbon_ledger.functions.numbers import null_to_zero, safe_ratio, total
from carbon_ledger.operators.allocation import Allocation, roll_up
from carbon_ledger.plans import limits
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows, get_top_rows
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import CATEGORY_COLUMNS, KEY, PROJECT_REGION

ALLOCATED_KG_COLUMN = "exact_allocated_emissions_kgco2"


def project_emissions(projects: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Return the allocated kg for each project and region with an allocation, in descending order.

    Here `matched_input_share` is summed over allocations, so a share is counted once per bill line with its key. The
    regional metric of the same name counts each share once and cannot be derived from this one.
    """
    emissions = _receivers(
        projects, scope, "share_of_allocations AS matched_input_share"
    )
    return emissions.orderBy(*scope.columns, desc(ALLOCATED_KG_COLUMN), *PROJECT_REGION)


def project_hotspots(projects: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Return each project and region with its `rank` by allocated kg and the `cumulative_share` up to that rank."""
    ranked = rank_rows(
        _receivers(projects, scope),
        _allocated_desc_order(),
        scope.columns,
        sums=[ALLOCATED_KG_COLUMN],
    )
    cumulative_share = safe_ratio(
        col(f"{ALLOCATED_KG_COLUMN}_before") + col(ALLOCATED_KG_COLUMN),
        f"{ALLOCATED_KG_COLUMN}_total",
    )
    return ranked.select(
        *scope.by(*PROJECT_REGION, ALLOCATED_KG_COLUMN, "rank"),
        cumulative_share.alias("cumulative_share"),
    )


def top_projects(
    projects: DataFrame, count: int = 10, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Return the top `count` hotspots with their `rank`, without ranking the remaining rows."""
    return get_top_rows(
        _receivers(projects, scope), _allocated_desc_order(), count, scope.columns
    )


def project_match_flag(projects: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Return each project's total share, whether it has an allocation, and the region of its first usage line."""
    return projects.groupBy(*scope.by("project_id")).agg(
        total("total_input_share").alias("total_input_share"),
        expr("sum(allocations) > 0 AS has_exact_allocation"),
        min_by("region_name", "first_usage_row").alias("region_name"),
    )


def compute_project_category_breakdown(allocation: Allocation) -> DataFrame:
    """Break down each project's allocated kg by the product and usage category of the source bill lines."""
    category_totals = allocation.allocated_by("project_id", *CATEGORY_COLUMNS)
    share = safe_ratio(
        "allocated_kg", F.sum("allocated_kg").over(Window.partitionBy("project_id"))
    )
    return category_totals.select(
        "project_id", *CATEGORY_COLUMNS, "allocated_kg", share.alias("share_of_project")
    )


def compute_project_proxy_intensity(projects: DataFrame) -> DataFrame:
    """Compute each project's coverage, intensity (kg per unit of matched share) and intensity relative to its region."""
    intensity = safe_ratio(null_to_zero("allocated_kg"), "matched_input_share")
    regions = materialize(
        roll_up(projects, "region_name").select(
            "region_name", intensity.alias("region_intensity")
        )
    )
    measures = ["total_input_share", "matched_input_share", "allocated_kg"]
    return balanced_join(
        projects.fillna(0.0, measures), regions, ["region_name"], left_id=["project_id"]
    ).select(
        *PROJECT_REGION,
        *measures,
        safe_ratio("matched_input_share", "total_input_share").alias("coverage"),
        intensity.alias("intensity"),
        safe_ratio(intensity, "region_intensity").alias("index_vs_region"),
    )


def compute_project_chargeback(allocation: Allocation) -> DataFrame:
    """Convert each project's `allocated_kg` to integer `grams` that sum exactly to the rounded total, for invoicing.

    Rounding projects independently would lose the many that are under half a gram. The largest remainder method avoids
    this: every amount is rounded down, and the leftover grams go to the projects with the largest remainders.
    """
    projects = allocation.allocated_by("project_id").selectExpr(
        "project_id",
        "allocated_kg",
        "floor(allocated_kg * 1000) AS whole",
        "allocated_kg * 1000 - whole AS remainder",
    )
    ranked = rank_rows(projects, [-col("remainder"), "project_id"], sums=["remainder"])
    return ranked.selectExpr(
        "project_id",
        "allocated_kg",
        "whole + if(rank <= round(remainder_total), 1, 0) AS grams",
    )


def project_statements(allocation: Allocation, top_n: int = 5) -> DataFrame:
    """Build each project's statement lines: its `top_n` SKUs by allocated kg, then one rollup line for the rest.

    A single project can use a large fraction of all SKUs, so its keys are pre-aggregated per shard to avoid skew.
    """
    shard = pmod(
        xxhash64(*KEY), lit(limits.get_parallelism(allocation.usage.sparkSession))
    )
    lines = allocation.allocated_by("project_id", *KEY).withColumns(
        {"shard": shard, "sku_count": lit(1)}
    )
    return _roll_up_small_lines(
        _roll_up_small_lines(lines, ["project_id", "shard"], top_n),
        ["project_id"],
        top_n,
    )


def build_statement_records(statements: DataFrame) -> DataFrame:
    """Build one nested record per project, with its total and its sorted statement lines."""
    line_struct = struct("line_no", *KEY, "sku_count", "allocated_kg")
    return statements.groupBy("project_id").agg(
        F.sum("allocated_kg").alias("total_kg"),
        sort_array(collect_list(line_struct)).alias("lines"),
    )


def _receivers(projects: DataFrame, scope: Scope, *extra_exprs: str) -> DataFrame:
    columns = scope.by(
        *PROJECT_REGION,
        f"coalesce(allocated_kg, 0) AS {ALLOCATED_KG_COLUMN}",
        *extra_exprs,
    )
    return projects.filter("allocations > 0").selectExpr(*columns)


def _allocated_desc_order() -> list[Column | str]:
    return [-col(ALLOCATED_KG_COLUMN), *PROJECT_REGION]


def _roll_up_small_lines(
    lines: DataFrame, group_by: Sequence[str], top_n: int
) -> DataFrame:
    """Keep the `top_n` lines per group and aggregate the rest, including earlier rollups, into one null-key line."""
    is_rollup = col("sku").isNull()
    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(is_rollup, desc("allocated_kg"), *KEY)
    )
    numbered = lines.withColumn(
        "line_no", least(when(~is_rollup, rank), lit(top_n + 1))
    )
    key_columns = [
        when(col("line_no") <= top_n, col(column)).alias(column) for column in KEY
    ]
    return numbered.groupBy(*group_by, "line_no", *key_columns).agg(
        F.sum("sku_count").alias("sku_count"),
        F.sum("allocated_kg").alias("allocated_kg"),
    )
