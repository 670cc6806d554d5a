"""Quarantine raw lines that fail data quality checks so that their owners can correct them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from carbon_ledger.operators.cleaning import clean_lines, with_row_id
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.schema import BILL, FULL_GRAIN, USAGE, SourceLayout
from carbon_ledger.sources.tables import write_table

# Maps each quarantine reason to a SQL predicate on a staged line.
BILL_QUARANTINE_RULES = {
    "null_grain": " OR ".join(f"{column} IS NULL" for column in FULL_GRAIN),
    "repeated_grain": "grain_lines > 1",
    "null_amount": "emissions_kg IS NULL",
    "negative_amount": "emissions_kg < 0",
}
USAGE_QUARANTINE_RULES = {
    "null_key": "provider IS NULL OR sku IS NULL",
    "null_project": "project_id IS NULL",
    "null_region": "region_name IS NULL",
    "null_share": "input_share IS NULL",
    "negative_share": "input_share < 0",
}


@short_lived_scratch()
def quarantine_sources(
    raw_bill: DataFrame, raw_usage: DataFrame, output_dir: str
) -> DataFrame:
    """Route every raw line, unchanged, to one of two Parquet tables per input.

    Invalid lines go to `bill_quarantine` and `usage_quarantine` with all their `reasons`; valid lines go to
    `bill_passed` and `usage_passed`.

    Returns:
        One row per invalid line and reason: `source_table`, `source_row` and `reason`.
    """
    violations = run_concurrently(
        raw_bill.sparkSession,
        lambda: _quarantine_invalid_lines(
            _add_duplicate_grain_counts(_stage_with_raw_line(raw_bill, BILL)),
            BILL,
            BILL_QUARANTINE_RULES,
            output_dir,
        ),
        lambda: _quarantine_invalid_lines(
            _stage_with_raw_line(raw_usage, USAGE),
            USAGE,
            USAGE_QUARANTINE_RULES,
            output_dir,
        ),
    )
    return union_by_name(*violations)


def _stage_with_raw_line(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Stage the lines, preserving each original row in the `raw_line` struct."""
    return clean_lines(
        with_row_id(raw_df, layout).withColumn("raw_line", struct("*")),
        layout,
        keep_nulls=True,
    )


def _add_duplicate_grain_counts(bill: DataFrame) -> DataFrame:
    """Add the row count `grain_lines` to duplicate grains. Grains containing a null never match, so they get null."""
    duplicates = materialize(
        bill.groupBy(*FULL_GRAIN)
        .agg(count("*").alias("grain_lines"))
        .filter("grain_lines > 1")
    )
    key_counts = duplicates.withColumnRenamed("grain_lines", "left_rows")
    return balanced_join(
        bill, duplicates, FULL_GRAIN, "left", left_id=[BILL.row_id], sizes=key_counts
    )


def _quarantine_invalid_lines(
    staged_df: DataFrame,
    layout: SourceLayout,
    rules: Mapping[str, str],
    output_dir: str,
) -> DataFrame:
    reasons_sql = ", ".join(
        f"if({condition}, array('{reason}'), array())"
        for reason, condition in rules.items()
    )
    flagged = staged_df.selectExpr("raw_line.*", f"concat({reasons_sql}) AS reasons")
    quarantined, _ = run_concurrently(
        staged_df.sparkSession,
        partial(
            write_table,
            flagged.filter("size(reasons) > 0"),
            output_dir,
            f"{layout.name}_quarantine",
        ),
        partial(
            write_table,
            flagged.filter("size(reasons) = 0").drop("reasons"),
            output_dir,
            f"{layout.name}_passed",
        ),
    )
    return quarantined.selectExpr(
        f"'{layout.table}' AS source_table",
        f"{layout.row_id} AS source_row",
        "explode(reasons) AS reason",
    )
