"""Build the datasets for the six presentation charts from saved analysis outputs or directly from workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from carbon_ledger.functions.labels import REGION_SUFFIX
from carbon_ledger.jobs.analysis import (
    DEFAULT_ASSUMPTIONS,
    Analysis,
    Assumptions,
    Outputs,
)
from carbon_ledger.jobs.workbook_analysis import STATUS_TABLE, run_workbook_checks
from carbon_ledger.operators import reports
from carbon_ledger.operators.regions import INDEX
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope, union_by_name
from carbon_ledger.plans.scratch import short_lived_scratch
from carbon_ledger.sources.filesystem import exists
from carbon_ledger.sources.outputs import OutputFolder
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.tables import write_table

# A workbook often has a single material region, whose index should be exactly 1. Round off floating-point error.
_WORKBOOK_INDEX_DECIMALS = 9

_MIX_MEASURES_SCHEMA = "billed_emissions_kgco2 double, share_of_total double"

# Schemas of the analysis outputs used to build the charts, keyed by file name.
CHART_INPUTS = {
    "usage_mix.csv": f"usage_category string, {_MIX_MEASURES_SCHEMA}",
    "product_mix.csv": f"product_category string, {_MIX_MEASURES_SCHEMA}",
    "portfolio_summary.csv": "metric string, value double",
    "project_hotspots.csv": (
        "project_id string, region_name string, exact_allocated_emissions_kgco2 double, rank bigint, "
        "cumulative_share double"
    ),
    "growth_targets.csv": (
        "scenario string, projects bigint, total_emissions_kgco2 double, intensity_kg_per_project double"
    ),
    "region_proxy_intensity.csv": (
        "region_name string, total_input_share double, matched_input_share double, "
        "exact_allocated_emissions_kgco2 double, exact_input_coverage double, "
        "proxy_intensity_kg_per_input_share double, is_material_customer_region boolean, "
        "proxy_index_vs_material_avg double"
    ),
    "calculation_summary.json": "projects_with_exact_allocation bigint",
}


@short_lived_scratch()
def build_chart_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    workbook: str | None = None,
    suffix: str = REGION_SUFFIX,
) -> DataFrame:
    """Read `CHART_INPUTS` from `input_dir` and write one CSV table per chart to `output_dir`.

    For workbook analysis outputs, charts are built per `file_path`, or only for `workbook` if given. `suffix` is the
    hosting domain to strip from region labels.

    Returns:
        The written chart data, one row per bar: `report`, `position`, `label`, `value` and, for regions, `band`.

    Raises:
        MissingOutputsError: If any of the inputs is missing.
    """
    source, scope = OutputFolder(spark, input_dir), GLOBAL_SCOPE
    source.require(CHART_INPUTS)
    is_selected = lit(True) if workbook is None else col("file_path") == workbook
    if workbook is not None or exists(spark, f"{input_dir}/{STATUS_TABLE}"):
        valid_workbooks = spark.read.parquet(f"{input_dir}/{STATUS_TABLE}").filter(
            col("status") == STATUS_OK
        )
        scope = Scope(valid_workbooks.filter(is_selected).select("file_path"))
    scope_ddl = "".join(f"{column} string, " for column in scope.columns)
    inputs = {
        name: source.read(name, scope_ddl + schema).filter(is_selected)
        for name, schema in CHART_INPUTS.items()
    }
    return _publish_chart_data(inputs, OutputFolder(spark, output_dir), suffix, scope)


@short_lived_scratch()
def chart_workbooks(
    workbook_files: DataFrame,
    export_files: DataFrame | None,
    output_dir: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    suffix: str = REGION_SUFFIX,
) -> DataFrame:
    """Write `workbook_status` and the six chart datasets for all valid workbooks, overwriting existing outputs.

    Returns:
        The chart data, in the same format as `build_chart_data`.
    """
    checks = run_workbook_checks(workbook_files, export_files)
    write_table(checks.verdicts, output_dir, STATUS_TABLE)
    outputs = Analysis(checks.allocation, assumptions).outputs()
    return _publish_chart_data(
        outputs,
        OutputFolder(workbook_files.sparkSession, output_dir),
        suffix,
        checks.allocation.scope,
    )


def _publish_chart_data(
    outputs: Outputs, target: OutputFolder, suffix: str, scope: Scope
) -> DataFrame:
    charts = _build_chart_data(outputs, suffix, scope)
    target.write(
        {
            f"{name}.csv": df.orderBy(*scope.by("position"))
            for name, df in charts.items()
        }
    )
    written_charts = {
        name: target.read(f"{name}.csv", df.schema) for name, df in charts.items()
    }
    combined_df = union_by_name(
        *(df.withColumn("report", lit(name)) for name, df in written_charts.items())
    )
    return combined_df.select(*scope.by("report", "position", "label", "value", "band"))


def _build_chart_data(
    outputs: Outputs, suffix: str, scope: Scope
) -> dict[str, DataFrame]:
    def to_chart_df(report: DataFrame, measure: str, *extra_cols: str) -> DataFrame:
        return report.select(
            *scope.by("position", "label"),
            col(measure).cast("double").alias("value"),
            *extra_cols,
        )

    def build_footprint_chart(dimension: str) -> DataFrame:
        mix = outputs[f"{dimension}_mix.csv"]
        return to_chart_df(
            reports.compute_footprint_percent(
                mix, f"{dimension}_category", scope.columns
            ),
            "percent",
        )

    counts = _count_projects(
        outputs["portfolio_summary.csv"], outputs["calculation_summary.json"], scope
    )
    top_projects = reports.build_top_project_report(
        outputs["project_hotspots.csv"], suffix=suffix, scope=scope
    )
    decimals = _WORKBOOK_INDEX_DECIMALS if scope.columns else None
    regions = reports.build_region_ranking_report(
        outputs["region_proxy_intensity.csv"], suffix, scope, decimals
    )
    return {
        "usage_footprint": build_footprint_chart("usage"),
        "product_footprint": build_footprint_chart("product"),
        "funnel": to_chart_df(reports.build_project_funnel(counts, scope), "projects"),
        "top_projects": to_chart_df(top_projects, "tonnes"),
        "region_ranking": to_chart_df(regions, INDEX, "band"),
        "growth": to_chart_df(
            reports.build_growth_report(outputs["growth_targets.csv"], scope=scope),
            "tonnes",
        ),
    }


def _count_projects(
    summary: DataFrame, calculation: DataFrame, scope: Scope
) -> DataFrame:
    metrics = {
        "projects": "projects_total",
        "active_projects": "projects_with_positive_share",
    }
    counts = {
        name: expr(f"bigint(max(if(metric = '{metric}', value, NULL)))")
        for name, metric in metrics.items()
    }
    allocated = calculation.selectExpr(
        *scope.by("projects_with_exact_allocation AS allocated_projects")
    )
    return scope.record(scope.aggregate(summary, **counts), allocated)
