"""Datasets for the presentation charts: sorted, labelled and converted to display units.

Inputs are already aggregated to one row per category or region, so a plain window is enough to number them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    format_string,
    lit,
    regexp_substr,
    row_number,
    when,
)

from carbon_ledger.functions.labels import REGION_SUFFIX, intensity_band, short_region
from carbon_ledger.operators.portfolio import BASELINE, FLAT_TARGET
from carbon_ledger.operators.projects import ALLOCATED_KG_COLUMN
from carbon_ledger.operators.regions import INDEX, IS_MATERIAL
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope
from carbon_ledger.schema import PROJECT_REGION

KG_PER_TONNE = 1000

# Stretch goal as a fraction of current emissions.
STRETCH_FACTOR = 0.9

# Maps each funnel stage's chart label to its count column.
_FUNNEL_STAGES = {
    "All projects in source": "projects",
    "Projects with >0% share": "active_projects",
    "Projects in exact mapped subset": "allocated_projects",
}


def compute_footprint_percent(
    mix: DataFrame, category_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the values of `category_column` by descending emissions, each with its `percent` of the bill.

    For a mix with several dimensions, pass `group_by=["dimension"]` to rank within each dimension.
    """
    position = _position(group_by, desc("billed_emissions_kgco2"), category_column)
    return mix.select(
        *group_by,
        position,
        col(category_column).alias("label"),
        expr("share_of_total * 100 AS percent"),
    )


def build_project_funnel(counts: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Build the funnel of total, active and allocated projects from the output of `count_projects`."""
    return _unpivot_to_bars(
        counts,
        "projects",
        [(lit(label), col(column)) for label, column in _FUNNEL_STAGES.items()],
        scope,
    )


def build_top_project_report(
    ranked_projects: DataFrame,
    count: int = 10,
    suffix: str = REGION_SUFFIX,
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Return the top `count` rows of `top_projects` or `project_hotspots`, with labels and emissions in tonnes."""
    label = format_string(
        "%s (%s)", "project_id", short_region(col("region_name"), suffix)
    )
    return ranked_projects.filter(col("rank") <= count).select(
        *scope.columns,
        col("rank").cast("bigint").alias("position"),
        *PROJECT_REGION,
        label.alias("label"),
        (col(ALLOCATED_KG_COLUMN) / KG_PER_TONNE).alias("tonnes"),
    )


def filter_finite_material_regions(regions: DataFrame) -> DataFrame:
    """Filter `region_proxy_intensity` to material regions with a finite index."""
    return regions.filter(col(IS_MATERIAL) & (F.abs(INDEX) < float("inf")))


def build_region_ranking_report(
    regions: DataFrame,
    suffix: str = REGION_SUFFIX,
    scope: Scope = GLOBAL_SCOPE,
    decimals: int | None = None,
) -> DataFrame:
    """Rank material regions by descending index, with short names and intensity bands.

    If `decimals` is set, position and band use the rounded index so that insignificant digits affect neither.
    """
    index = col(INDEX) if decimals is None else F.round(INDEX, decimals)
    return filter_finite_material_regions(regions).select(
        *scope.columns,
        _position(scope.columns, index.desc(), "region_name"),
        "region_name",
        short_region(col("region_name"), suffix).alias("label"),
        INDEX,
        intensity_band(index).alias("band"),
    )


def build_growth_report(
    targets: DataFrame,
    stretch_factor: float = STRETCH_FACTOR,
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Return the three `growth_targets` scenarios in tonnes, plus a stretch goal below current emissions."""
    scenario = col("scenario")
    is_business_as_usual = ~scenario.isin(BASELINE, FLAT_TARGET)

    def get_scenario_tonnes(condition: Column) -> Column:
        return F.max(when(condition, col("total_emissions_kgco2"))) / KG_PER_TONNE

    summary = scope.aggregate(
        targets,
        current=get_scenario_tonnes(scenario == BASELINE),
        usual=get_scenario_tonnes(is_business_as_usual),
        flat=get_scenario_tonnes(scenario == FLAT_TARGET),
        growth_percent=F.max(
            when(
                is_business_as_usual,
                regexp_substr(scenario, lit("-?[0-9]+")).cast("int"),
            )
        ),
    )
    bars = [
        (lit("Current"), col("current")),
        (format_string("%+d%% projects BAU", "growth_percent"), col("usual")),
        (lit("Flat-emissions target"), col("flat")),
        (
            lit(f"Stretch ({stretch_factor - 1:+.0%} abs.)"),
            col("current") * stretch_factor,
        ),
    ]
    return _unpivot_to_bars(summary, "tonnes", bars, scope)


def _position(group_by: Sequence[str], *order: Column | str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order))
        .cast("bigint")
        .alias("position")
    )


def _unpivot_to_bars(
    summary: DataFrame,
    value_column: str,
    bars: Sequence[tuple[Column, Column]],
    scope: Scope,
) -> DataFrame:
    """Unpivot `summary` into one numbered row per (label, value) pair in `bars`."""
    rows = (
        {"position": lit(position).cast("bigint"), "label": label, value_column: value}
        for position, (label, value) in enumerate(bars, start=1)
    )
    return scope.rows(summary, *rows)
