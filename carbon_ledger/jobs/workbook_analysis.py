"""Run the full analysis on any number of delivered workbooks.

Instead of looping over the files, every grouping and join key includes `file_path`, so the number of Spark jobs does
not depend on the number of workbooks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from carbon_ledger.jobs.analysis import DEFAULT_ASSUMPTIONS, Analysis, Assumptions
from carbon_ledger.jobs.ingest import SOURCE_NOTES, load_delivery
from carbon_ledger.operators.allocation import WEIGHT_COLUMN, Allocation
from carbon_ledger.operators.deliveries import allocate_workbooks, source_notes
from carbon_ledger.operators.reconciliation import reconcile
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.schema import BILL
from carbon_ledger.sources.outputs import OutputFolder
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.tables import write_table
from carbon_ledger.sources.workbooks import Workbooks

STATUS_TABLE = "workbook_status"
REVIEW_TABLE = "overhead_for_review"

_SUMMARY_COLUMNS = (
    "billed_kg",
    "allocated_kg",
    "overhead_kg",
    "projects",
    "allocated_projects",
)


@dataclass(frozen=True)
class WorkbookValidationResult:
    """The result of running all checks on a delivery.

    Attributes:
        workbooks: All workbooks, including those that failed.
        verdicts: The `status` of each workbook: its validation error, or 'bad_export', 'unreconciled' or 'ok'.
        notes: The `source_notes` of the workbooks that passed.
        allocation: The allocation of the workbooks that passed.
    """

    workbooks: Workbooks
    verdicts: DataFrame
    notes: DataFrame
    allocation: Allocation

    def overhead_for_review(self) -> DataFrame:
        """Return the unmatched bill lines by `sheet_row`, with their sheets' `extra_headers` and `extra_values`."""
        allocation = self.allocation
        lines = self.workbooks.lines(BILL, extra_columns=True).withColumn(
            BILL.row_id, col("sheet_row")
        )
        lines = lines.join(allocation.scope.members, "file_path", "left_semi")
        overhead = Allocation(
            lines, allocation.usage, allocation.scope, allocation.keys
        ).overhead()
        added_columns = (
            WEIGHT_COLUMN,
            "allocation_method",
            "extra_headers",
            "extra_values",
        )
        return overhead.select("file_path", "sheet_row", *BILL.columns, *added_columns)


def run_workbook_checks(
    workbook_files: DataFrame, export_files: DataFrame | None
) -> WorkbookValidationResult:
    """Validate, cross-check, allocate and reconcile each workbook independently."""
    workbooks, exports = load_delivery(workbook_files, export_files)
    allocation = allocate_workbooks(workbooks)
    notes, keys = run_concurrently(
        workbook_files.sparkSession,
        lambda: materialize(
            source_notes(workbooks, exports).withColumn(
                "file_path", col("numeric_source_of_truth")
            )
        ),
        lambda: allocation.keys,
    )
    statuses = materialize(
        _resolve_workbook_statuses(
            workbooks, notes, reconcile(keys, scope=allocation.scope)
        )
    )
    valid_files = statuses.filter(col("status") == STATUS_OK)
    return WorkbookValidationResult(
        workbooks,
        statuses,
        notes.join(valid_files, "file_path", "left_semi"),
        allocation.only(valid_files),
    )


@short_lived_scratch()
def run_workbook_analysis(
    workbook_files: DataFrame,
    export_files: DataFrame | None,
    output_dir: str,
    folder_per_workbook: bool = False,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    extra_columns: bool = False,
) -> DataFrame:
    """Analyse each workbook independently and write the 15 outputs for those that pass, overwriting earlier ones.

    Every output has a `file_path` column. With `folder_per_workbook`, the outputs are partitioned by it, which suits a
    few workbooks but produces many small files. Exports are only cross-checked and never allocated.
    With `extra_columns`, the review table described in `export_overhead` is also written.

    Returns:
        The `workbook_status` table, also written to `output_dir`. A workbook's `status` is its validation error, or
        'bad_export', 'unreconciled' or 'ok'; 'ok' rows include the workbook's summary metrics.
    """
    validation = run_workbook_checks(workbook_files, export_files)
    analysis = Analysis(validation.allocation, assumptions)
    partition_by = ["file_path"] if folder_per_workbook else []
    outputs = {**analysis.outputs(), SOURCE_NOTES: validation.notes}
    OutputFolder(workbook_files.sparkSession, output_dir).write(outputs, partition_by)
    if extra_columns:
        write_table(
            validation.overhead_for_review(), output_dir, REVIEW_TABLE, partition_by
        )

    metrics = analysis.figures.join(
        outputs["calculation_summary.json"], "file_path"
    ).selectExpr(
        "file_path",
        *_SUMMARY_COLUMNS,
        "top_10_project_concentration AS top_10_concentration"
    )
    return write_table(
        validation.verdicts.join(metrics, "file_path", "left"), output_dir, STATUS_TABLE
    )


@short_lived_scratch()
def export_overhead(
    workbook_files: DataFrame, export_files: DataFrame | None, output_dir: str
) -> DataFrame:
    """Write and return the `overhead_for_review` table, which helps owners identify their unmatched bill lines.

    Only workbooks that pass all checks are included. The `workbook_status` table records why the others failed.
    """
    validation = run_workbook_checks(workbook_files, export_files)
    write_table(validation.verdicts, output_dir, STATUS_TABLE)
    return write_table(validation.overhead_for_review(), output_dir, REVIEW_TABLE)


def _resolve_workbook_statuses(
    workbooks: Workbooks, notes: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Return each file's first failure reason, or 'ok'. A valid workbook lacks `notes` only if an export is invalid."""
    status = (
        when(col("status") != STATUS_OK, col("status"))
        .when(col("numeric_source_of_truth").isNull(), "bad_export")
        .when(~col("reconciled"), "unreconciled")
        .otherwise(STATUS_OK)
    )
    joined = (
        workbooks.validation()
        .join(notes, "file_path", "left")
        .join(reconciliation, "file_path", "left")
    )
    return joined.select("file_path", status.alias("status"))
