"""Queries that apply corrections to the bill, usage and allocation."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.jobs.corrections import merge_revisions, write_bill_history
from carbon_ledger.jobs.restatement import ProjectTotals
from carbon_ledger.operators import revisions
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources.tables import RawTables


def bill_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bill table, merge its corrections in arrival order and return the merged rows."""
    tables = RawTables(spark, data_dir)
    return merge_revisions(
        tables.bill(), tables.bill_revisions(), BILL, new_scratch_path(spark, "bill")
    )


def usage_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage table, merge its corrections in arrival order and return the merged rows."""
    tables = RawTables(spark, data_dir)
    return merge_revisions(
        tables.usage(),
        tables.usage_revisions(),
        USAGE,
        new_scratch_path(spark, "usage"),
    )


def allocation_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write project totals, restate them after all corrections and return the footprints that changed."""
    tables = RawTables(spark, data_dir)
    totals = ProjectTotals(*tables.sources(), new_scratch_path(spark, "restatement"))
    totals.apply(tables.bill_revisions(), tables.usage_revisions())
    return totals.changes()


def bill_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each bill line with its validity period."""
    tables = RawTables(spark, data_dir)
    return write_bill_history(
        tables.bill(), tables.bill_revisions(), new_scratch_path(spark, "history")
    )


def restated_bill_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's billed kg as of the end of each day with corrections."""
    return revisions.restated_bill_timeline(bill_revision_history(spark, data_dir))
