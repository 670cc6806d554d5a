"""Compare delivered workbooks with their CSV exports. Each workbook is always allocated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    when,
)

from carbon_ledger.functions.numbers import null_to_zero
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.operators.cleaning import with_text_keys
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import Scope, union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, KEY, LAYOUTS, USAGE
from carbon_ledger.sources.exports import Exports
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.workbooks import Workbooks


def allocate_workbooks(workbooks: Workbooks) -> Allocation:
    """Build an allocation covering all accepted workbooks, scoped by `file_path`."""
    bill, usage = (
        workbooks.lines(layout).withColumnRenamed("sheet_row", layout.row_id)
        for layout in LAYOUTS
    )
    return Allocation(with_text_keys(bill, BILL), usage, Scope(workbooks.accepted()))


def compute_export_totals(exports: Exports) -> DataFrame:
    """Sum the latest exports of each exported workbook (`file_path`) and flag whether any is invalid.

    The total is null for a sheet without an export.
    """
    measure_dfs = (
        exports.lines(layout).select("file_path", col(layout.measure).alias("value"))
        for layout in LAYOUTS
    )
    totals = (
        union_by_name(*measure_dfs)
        .groupBy("file_path")
        .agg(F.sum("value").alias("total"))
    )
    latest_exports = exports.latest().join(totals, "file_path", "left")
    sheet = col("sheet_name")
    return latest_exports.groupBy(col("workbook_path").alias("file_path")).agg(
        bool_or(col("status") != STATUS_OK).alias("has_bad_export"),
        F.max(when(sheet == BILL.sheet, null_to_zero("total"))).alias(
            "bill_csv_total_kg"
        ),
        F.max(when(sheet == USAGE.sheet, null_to_zero("total"))).alias(
            "project_csv_share_total"
        ),
    )


def source_notes(workbooks: Workbooks, exports: Exports) -> DataFrame:
    """Compare the totals of each accepted workbook with those of its latest exports.

    Differences are informational only. A workbook is excluded if the latest export of either sheet is invalid.
    """
    scope = Scope(workbooks.accepted())
    workbook_totals = scope.record(
        scope.aggregate(
            workbooks.lines(BILL), workbook_bill_total_kg=F.sum(BILL.measure)
        ),
        scope.aggregate(
            workbooks.lines(USAGE), workbook_project_share_total=F.sum(USAGE.measure)
        ),
    )
    comparison = workbook_totals.join(
        compute_export_totals(exports), "file_path", "left"
    ).filter("has_bad_export IS NOT TRUE")
    return comparison.selectExpr(
        "file_path AS numeric_source_of_truth",
        "workbook_bill_total_kg",
        "workbook_project_share_total",
        "bill_csv_total_kg",
        "round(bill_csv_total_kg - workbook_bill_total_kg, 6) AS bill_csv_delta_vs_workbook_kg",
        "project_csv_share_total",
        "round(project_csv_share_total - workbook_project_share_total, 6) AS project_csv_delta_vs_workbook_share",
    )


def compute_csv_rounding_impact(workbooks: Workbooks, exports: Exports) -> DataFrame:
    """Compute how much of the workbook's bill each accepted usage export would match with its rounded shares.

    Shares that round to 0 are excluded, so projects and entire keys can be lost.
    """
    workbook_path = col("file_path").alias("workbook_path")
    billed_by_key = materialize(
        workbooks.lines(BILL)
        .groupBy(workbook_path, *KEY)
        .agg(F.sum(BILL.measure).alias("kg"))
    )
    workbook_totals = _with_match_totals(
        workbooks.accepted(),
        workbooks.lines(USAGE).select("*", workbook_path),
        billed_by_key,
    )
    workbook_totals = materialize(
        workbook_totals.select(
            workbook_path,
            col("kg").alias("own_kg"),
            col("projects").alias("own_projects"),
        )
    )

    usage_exports = exports.accepted(USAGE, "workbook_path", "sheet_name").filter(
        col("sheet_name") == USAGE.sheet
    )
    export_totals = _with_match_totals(
        usage_exports, exports.lines(USAGE, "workbook_path"), billed_by_key
    )
    return balanced_join(
        export_totals, workbook_totals, ["workbook_path"], left_id=["file_path"]
    ).selectExpr(
        "file_path",
        "workbook_path",
        "own_kg AS workbook_matched_kg",
        "kg AS export_matched_kg",
        "bigint(size(own_projects)) AS workbook_allocated_projects",
        "bigint(size(projects)) AS export_allocated_projects",
        "bigint(size(array_except(own_projects, projects))) AS lost_projects",
    )


def _with_match_totals(
    files: DataFrame, usage: DataFrame, billed_by_key: DataFrame
) -> DataFrame:
    """Add the `kg` that each file's usage matches in its workbook's bill, and the `projects` it is allocated to.

    The collected arrays are bounded by the size of one file, which was already ingested as a single row.
    """
    usage_by_key = usage.groupBy("file_path", "workbook_path", *KEY).agg(
        F.sum("input_share").alias("weight"),
        expr("collect_set(if(input_share > 0, project_id, NULL)) AS projects"),
    )
    matched = balanced_join(
        usage_by_key.filter("weight > 0"),
        billed_by_key,
        ["workbook_path", *KEY],
        left_id=["file_path"],
    )
    totals = matched.groupBy("file_path").agg(
        F.sum("kg").alias("kg"),
        array_distinct(flatten(collect_list("projects"))).alias("projects"),
    )
    defaults = {"kg": null_to_zero("kg"), "projects": coalesce("projects", array())}
    return files.join(totals, "file_path", "left").withColumns(defaults)
