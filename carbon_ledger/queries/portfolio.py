"""Portfolio-level queries: the analysis run, its summary metrics and its charts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.errors import ReconciliationError
from carbon_ledger.jobs.analysis import MANIFEST_SCHEMA, Analysis, run_analysis
from carbon_ledger.jobs.charts import CHART_INPUTS, build_chart_data
from carbon_ledger.operators import categories, cube, portfolio, reports
from carbon_ledger.operators.allocation import add_usage_measures
from carbon_ledger.plans.scope import GLOBAL_SCOPE
from carbon_ledger.plans.scratch import materialize_with_cleanup, new_scratch_path
from carbon_ledger.queries.inputs import (
    build_analysis_allocation,
    clean_bill,
    clean_usage,
)
from carbon_ledger.sources.outputs import OutputFolder
from carbon_ledger.sources.tables import RawTables, create_literal_df

logger = logging.getLogger(__name__)


def portfolio_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and return a manifest of its 15 outputs, or an empty one if the bill does not reconcile."""
    try:
        return run_analysis(
            *RawTables(spark, data_dir).sources(),
            new_scratch_path(spark, "analysis"),
            data_dir
        )
    except ReconciliationError as error:
        logger.error("Nothing was published: %s", error)
        return create_literal_df(spark, [], MANIFEST_SCHEMA)


def saved_output_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart inputs, whether or not they reconcile, and rebuild the chart data from those files alone."""
    output_folder = OutputFolder(spark, new_scratch_path(spark, "outputs"))
    outputs = Analysis(build_analysis_allocation(spark, data_dir)).outputs()
    output_folder.write({name: outputs[name] for name in CHART_INPUTS})
    return build_chart_data(
        spark, output_folder.path, new_scratch_path(spark, "charts")
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's seven summary metrics."""
    allocation = build_analysis_allocation(spark, data_dir)
    counts_df = portfolio.count_projects(add_usage_measures(allocation.usage))
    return portfolio.portfolio_summary(
        GLOBAL_SCOPE.record(
            portfolio.compute_bill_totals(allocation.key_totals()), counts_df
        )
    )


def calculation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute project concentration and the intensity reduction required to keep emissions flat."""
    return materialize_with_cleanup(
        spark,
        lambda: Analysis(
            build_analysis_allocation(spark, data_dir)
        ).calculation_summary(),
    )


def growth_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emissions and intensity with 20% more projects, under business-as-usual and flat-emissions scenarios."""
    billed_df = portfolio.sum_billed_kg(clean_bill(spark, data_dir))
    counts_df = portfolio.count_projects(
        add_usage_measures(clean_usage(spark, data_dir))
    )
    return portfolio.growth_targets(GLOBAL_SCOPE.record(billed_df, counts_df))


def growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth targets and a stretch goal, in tonnes."""
    return reports.build_growth_report(growth_targets(spark, data_dir))


def project_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all projects, projects with usage and exactly mapped projects."""
    return reports.build_project_funnel(
        portfolio.count_projects(
            build_analysis_allocation(spark, data_dir).measured_lines()
        )
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the bill by usage category and by product category."""
    return categories.category_mix(clean_bill(spark, data_dir))


def footprint_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories in each dimension by emissions, with each one's percentage of the bill."""
    return reports.compute_footprint_percent(
        category_mix(spark, data_dir), "category", group_by=["dimension"]
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact-match coverage of each category."""
    return categories.category_coverage(
        build_analysis_allocation(spark, data_dir).flagged_bill
    )


def emissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate allocated kg and project counts for every combination of provider, region and both categories."""
    return cube.emissions_cube(build_analysis_allocation(spark, data_dir))
