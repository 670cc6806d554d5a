"""Health checks for the assumptions the analysis makes about its inputs. Review them before relying on its results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.operators.audit import (
    aggregate_bill_by_grain,
    aggregate_usage_by_project_region,
    profile_usage,
    profile_whitespace_duplicates,
)
from carbon_ledger.operators.reconciliation import reconcile

# Full-precision shares sum to 1 well within this tolerance; shares rounded for an export do not.
SHARE_TOLERANCE = 1e-6


def run_health_checks(
    allocation: Allocation, share_tolerance: float = SHARE_TOLERANCE
) -> DataFrame:
    """Return four rows per scope unit, each with a `check_name`, `observed` and `expected` values, and a `passed` flag.

    Only 'allocation_adds_up' would block an analysis. If 'shares_sum_to_one' fails, the region materiality threshold
    is no longer meaningful. If 'one_region_per_project' fails, a project is ranked once per region. If
    'no_repeated_lines' fails, some emissions may have been billed twice.
    """
    scope = allocation.scope
    metrics = scope.record(
        profile_usage(
            aggregate_usage_by_project_region(allocation.usage, scope), scope
        ),
        profile_whitespace_duplicates(
            aggregate_bill_by_grain(allocation.bill, scope), scope
        ),
        reconcile(allocation.key_totals(), scope=scope),
    )
    share_total = col("project_share_total")
    max_regions = col("max_regions_per_project")
    duplicate_groups = col("whitespace_only_near_duplicate_full_grain_groups")
    return scope.rows(
        metrics,
        _build_check_result(
            "allocation_adds_up",
            expr("allocated_kg + overhead_kg"),
            col("billed_kg"),
            col("reconciled"),
        ),
        _build_check_result(
            "shares_sum_to_one",
            share_total,
            lit(1),
            F.abs(share_total - 1) <= share_tolerance,
        ),
        _build_check_result(
            "one_region_per_project", max_regions, lit(1), max_regions <= 1
        ),
        _build_check_result(
            "no_repeated_lines", duplicate_groups, lit(0), duplicate_groups == 0
        ),
    )


def _build_check_result(
    name: str, observed: Column, expected: Column, passed: Column
) -> dict[str, Column]:
    return {
        "check_name": lit(name),
        "observed": observed.cast("double"),
        "expected": expected.cast("double"),
        "passed": passed,
    }
