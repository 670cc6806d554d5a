"""Annual close job that rolls up each billing account's monthly workbooks by year."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carbon_ledger.operators.accounts import (
    ACCOUNT_MONTH,
    annual_footprints,
    get_latest_workbooks,
)
from carbon_ledger.operators.deliveries import allocate_workbooks
from carbon_ledger.operators.reconciliation import reconcile
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.tables import write_table
from carbon_ledger.sources.workbooks import Workbooks


@short_lived_scratch()
def close_years(workbook_files: DataFrame, output_dir: str) -> DataFrame:
    """Compute annual totals from months whose latest workbook reconciles, with no fallback to older workbooks.

    Overwrites three tables: `annual_footprints`, partitioned by year; `counted_months`, the source workbook for each
    included month; and `excluded_workbooks`, the rejected and unreconciled workbooks with the reason for exclusion.

    Returns:
        The written `annual_footprints` table.
    """
    workbooks = Workbooks.load(workbook_files)
    key_columns = [*ACCOUNT_MONTH, "file_path"]
    latest = materialize(get_latest_workbooks(workbooks))
    allocation = allocate_workbooks(workbooks.only(latest))
    months = materialize(
        latest.join(reconcile(allocation.keys, scope=allocation.scope), "file_path")
    )
    included = months.filter("reconciled").select(
        *key_columns, "delivered_at", "billed_kg"
    )
    excluded = union_by_name(
        workbooks.files.filter(col("status") != STATUS_OK).select(
            *key_columns, "status", "missing"
        ),
        months.filter("NOT reconciled").selectExpr(
            *key_columns, "'unreconciled' AS status", "'' AS missing"
        ),
    )
    footprints, *_ = run_concurrently(
        workbook_files.sparkSession,
        partial(
            write_table,
            annual_footprints(allocation, included),
            output_dir,
            "annual_footprints",
            ["billing_year"],
        ),
        partial(write_table, included, output_dir, "counted_months"),
        partial(write_table, excluded, output_dir, "excluded_workbooks"),
    )
    return footprints
