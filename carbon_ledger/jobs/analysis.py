"""End-to-end analysis job that produces twelve CSV tables and three JSON records from the raw sources."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carbon_ledger.functions.numbers import total
from carbon_ledger.jobs.ingest import SOURCE_NOTES
from carbon_ledger.operators import categories, portfolio, projects, regions
from carbon_ledger.operators.allocation import Allocation, allocate
from carbon_ledger.operators.audit import build_audit_record, aggregate_bill_by_grain
from carbon_ledger.operators.levers import STANDARD_LEVERS, Lever, reduction_levers
from carbon_ledger.operators.reconciliation import require_reconciled
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scope import GLOBAL_SCOPE, union_by_name
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.plans.tasks import tasks_for
from carbon_ledger.schema import CATEGORY_COLUMNS
from carbon_ledger.sources.outputs import OutputFolder, file_format

MANIFEST_SCHEMA = (
    "output_name string, file_format string, row_count bigint, total_kg double"
)

# Control total columns in priority order. The first one present in an output is summed.
_CONTROL_COLUMNS = (
    "billed_emissions_kgco2",
    "exact_allocated_emissions_kgco2",
    "emissions_kg",
)

Outputs = dict[str, DataFrame]


@dataclass(frozen=True)
class Assumptions:
    """Analysis parameters that cannot be derived from the input data.

    Attributes:
        growth: Ratio of next year's project count to this year's.
        levers: Reduction levers to estimate savings for.
        material_share: Minimum matched share for a region to be included in the average.
        non_customer_regions: Regex matching the names of regions to exclude from the average.
    """

    growth: float = portfolio.GROWTH_FACTOR
    levers: Sequence[Lever] = STANDARD_LEVERS
    material_share: float = regions.MATERIAL_SHARE
    non_customer_regions: str = regions.NON_CUSTOMER_REGIONS


DEFAULT_ASSUMPTIONS = Assumptions()


class Analysis:
    """Builds the analysis outputs for an allocation, grouped by shared intermediate tables.

    Usage is scanned twice, for the allocation's key and project totals. All outputs derive from these and the bill.
    """

    def __init__(
        self, allocation: Allocation, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
    ):
        self._allocation = allocation
        self._assumed = assumptions
        self._scope = allocation.scope
        self._keys = allocation.keys
        self._projects = allocation.projects

    @cached_property
    def figures(self) -> DataFrame:
        """The combined results of `compute_bill_totals` and `count_projects`, with one row per scope unit."""
        totals = portfolio.compute_bill_totals(self._keys, self._scope)
        return self._stored(
            self._scope.record(
                totals, portfolio.count_projects(self._projects, self._scope)
            )
        )

    @cached_property
    def hotspots(self) -> DataFrame:
        """The materialized result of `project_hotspots`."""
        return materialize(projects.project_hotspots(self._projects, self._scope))

    def calculation_summary(self) -> DataFrame:
        """Return the project concentration and required intensity reduction, with one row per scope unit."""
        metrics, hotspots = run_concurrently(
            self._keys.sparkSession, lambda: self.figures, lambda: self.hotspots
        )
        return portfolio.calculation_summary(
            metrics, hotspots, self._scope, self._assumed.growth
        )

    def outputs(self) -> Outputs:
        """Return all outputs except the source notes, keyed by file name."""
        builders = (
            self._audit_outputs,
            self._project_outputs,
            self._bill_outputs,
            self._region_outputs,
        )
        output_groups = run_concurrently(self._keys.sparkSession, *builders)
        return {name: df for group in output_groups for name, df in group.items()}

    def _stored(self, totals: DataFrame) -> DataFrame:
        """Materialize a per-project or per-bill-line aggregate, sizing tasks to limit the number of groups in each."""
        with tasks_for(totals.sparkSession, self._allocation.line_count):
            return materialize(totals)

    def _audit_outputs(self) -> Outputs:
        scope = self._scope
        bill_by_grain = self._stored(
            aggregate_bill_by_grain(self._allocation.bill, scope)
        )
        return {
            "source_audit.json": build_audit_record(
                bill_by_grain, self._keys, self._projects, scope
            ),
            "reduction_levers.csv": reduction_levers(
                bill_by_grain, scope, self._assumed.levers
            ),
        }

    def _project_outputs(self) -> Outputs:
        scope = self._scope
        return {
            "calculation_summary.json": self.calculation_summary(),
            "portfolio_summary.csv": portfolio.portfolio_summary(self.figures, scope),
            "growth_targets.csv": portfolio.growth_targets(
                self.figures, scope, self._assumed.growth
            ),
            "project_emissions_exact.csv": projects.project_emissions(
                self._projects, scope
            ),
            "project_hotspots.csv": self.hotspots.orderBy(*scope.by("rank")),
            "project_match_flag.csv": projects.project_match_flag(
                self._projects, scope
            ),
        }

    def _bill_outputs(self) -> Outputs:
        scope = self._scope
        by_category = self._allocation.flagged_bill.groupBy(
            *scope.by(*CATEGORY_COLUMNS, "exact_match_available")
        )
        category_totals = materialize(
            by_category.agg(F.sum("emissions_kg").alias("emissions_kg"))
        )
        outputs = {"unallocated_bill_overhead.csv": self._allocation.overhead()}
        for kind, breakdown in (
            ("mix", categories.category_mix),
            ("coverage", categories.category_coverage),
        ):
            for dimension in categories.DIMENSIONS:
                name = f"{dimension.removesuffix('_category')}_{kind}.csv"
                outputs[name] = categories.select_dimension(
                    breakdown(category_totals, scope, [dimension]), dimension
                )
        return outputs

    def _region_outputs(self) -> Outputs:
        materiality = self._assumed.material_share, self._assumed.non_customer_regions
        return {
            "region_proxy_intensity.csv": regions.region_proxy_intensity(
                self._projects, self._scope, *materiality
            )
        }


@short_lived_scratch()
def run_analysis(
    raw_bill: DataFrame,
    raw_usage: DataFrame,
    output_dir: str,
    source_name: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Clean, audit and allocate one bill, then write its 15 outputs to `output_dir`, overwriting existing ones.

    Returns:
        The manifest of the written files (see `build_manifest`).

    Raises:
        SchemaError: If required columns are missing.
        ReconciliationError: If the allocation does not reconcile with the bill. No output is written.
    """
    allocation = allocate(raw_bill, raw_usage)
    require_reconciled(allocation)
    notes = GLOBAL_SCOPE.aggregate(
        allocation.keys,
        numeric_source_of_truth=lit(source_name),
        workbook_bill_total_kg=total("billed_kg"),
        workbook_project_share_total=total("weight"),
    )
    outputs = {**Analysis(allocation, assumptions).outputs(), SOURCE_NOTES: notes}
    folder = OutputFolder(raw_bill.sparkSession, output_dir)
    folder.write(outputs)
    return build_manifest(folder, outputs)


def build_manifest(folder: OutputFolder, outputs: Outputs) -> DataFrame:
    """Read back each written output and return its file format, row count and control total."""

    def build_entry(name: str, written_df: DataFrame) -> DataFrame:
        control_column = next(
            (column for column in _CONTROL_COLUMNS if column in written_df.columns),
            None,
        )
        return written_df.selectExpr(
            f"'{name.rpartition('.')[0]}' AS output_name",
            f"'{file_format(name)}' AS file_format",
            "count(*) AS row_count",
            (
                f"coalesce(sum({control_column}), 0) AS total_kg"
                if control_column
                else "double(NULL) AS total_kg"
            ),
        )

    return union_by_name(
        *(
            build_entry(name, folder.read(name, df.schema))
            for name, df in outputs.items()
        )
    )
