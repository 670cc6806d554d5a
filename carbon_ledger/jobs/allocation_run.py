"""Batch job that allocates the bill and writes the results with a full audit trail."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbon_ledger.operators.allocation import Allocation, allocate
from carbon_ledger.operators.audit import source_audit
from carbon_ledger.operators.projects import project_emissions
from carbon_ledger.operators.reconciliation import reconcile
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scope import GLOBAL_SCOPE
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.sources.tables import create_literal_df, write_table

logger = logging.getLogger(__name__)


@short_lived_scratch()
def run_allocation(
    raw_bill: DataFrame, raw_usage: DataFrame, output_dir: str
) -> DataFrame:
    """Audit the sources, allocate the bill and write the results to Parquet only if the allocation reconciles.

    The output tables are `source_audit`, `flagged_bill`, `ledger`, `project_emissions` and `overhead`.

    Returns:
        A single row of counts and totals. If `reconciled` is false, the run failed and no output was written.
    """
    spark = raw_bill.sparkSession
    allocation = allocate(raw_bill, raw_usage)
    audit = materialize(source_audit(allocation.bill, allocation.usage))
    summary = summarize_allocation(allocation)
    summary_row = summary.first()
    if summary_row.reconciled:
        flagged_bill = write_table(allocation.flagged_bill, output_dir, "flagged_bill")
        materialized_allocation = replace(
            allocation, stored_keys=allocation.keys, stored_flags=flagged_bill
        )
        tables = {
            "ledger": materialized_allocation.ledger(),
            "source_audit": audit,
            "project_emissions": project_emissions(allocation.projects),
            "overhead": materialized_allocation.overhead(),
        }
        run_concurrently(
            spark,
            *(
                partial(write_table, table, output_dir, name)
                for name, table in tables.items()
            )
        )
    else:
        logger.error(
            "The allocation does not add up to the bill, so nothing was stored: %s",
            summary_row.asDict(),
        )
    return create_literal_df(spark, [summary_row], summary.schema)


def summarize_allocation(allocation: Allocation) -> DataFrame:
    """Return output row counts and the reconciliation result without building the output tables."""
    return GLOBAL_SCOPE.record(
        GLOBAL_SCOPE.aggregate(
            allocation.keys,
            bill_lines=F.sum("bill_lines"),
            matched_lines=expr("sum(if(matched, bill_lines, 0))"),
            overhead_lines=expr("sum(if(matched, 0, bill_lines))"),
            ledger_rows=expr("sum(bill_lines * greatest(usage_lines, 1))"),
        ),
        GLOBAL_SCOPE.aggregate(
            allocation.projects, project_rows=expr("count_if(allocations > 0)")
        ),
        reconcile(allocation.keys, allocation.projects),
    )
