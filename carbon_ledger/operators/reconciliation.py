"""Reconciliation check required for every run: allocated kg plus overhead kg must equal billed kg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from carbon_ledger.errors import ReconciliationError
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope, union_by_name
from carbon_ledger.schema import KEY

TOLERANCE = 1e-9

_AMOUNT_COLUMNS = ["billed_kg", "allocated_kg", "overhead_kg"]


def reconcile(
    key_totals: DataFrame,
    allocated: DataFrame | None = None,
    scope: Scope = GLOBAL_SCOPE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per scope group with `billed_kg`, `allocated_kg`, `overhead_kg` and a `reconciled` flag.

    Args:
        key_totals: Per-key totals, which provide the billed and overhead kg.
        allocated: Totals to validate, with an `allocated_kg` column. Defaults to the amounts in `key_totals`.
        scope: The groups that must each reconcile.
        tolerance: Allowed difference per billed kg.
    """
    if allocated is not None:
        key_totals = union_by_name(
            key_totals.drop("allocated_kg"), allocated.select(*scope.by("allocated_kg"))
        )
    totals = scope.record(
        scope.aggregate(
            key_totals,
            **{name: F.sum(name) for name in (*_AMOUNT_COLUMNS, "absolute_kg")},
        )
    )
    return totals.select(*scope.by(*_AMOUNT_COLUMNS), _is_reconciled(tolerance))


def require_reconciled(allocation: Allocation, tolerance: float = TOLERANCE) -> None:
    """Raise `ReconciliationError` unless the project totals to be published plus overhead equal the billed total."""
    results = reconcile(
        allocation.keys, allocation.projects, allocation.scope, tolerance
    )
    if failure := results.filter("NOT reconciled").first():
        raise ReconciliationError(
            f"{failure.allocated_kg} kg allocated plus {failure.overhead_kg} kg of overhead "
            f"is not the {failure.billed_kg} kg billed."
        )


def key_reconciliation(
    key_totals: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile each billed key and report its count of negative-share lines, which can cause a mismatch."""
    billed_keys = key_totals.filter("bill_lines > 0").fillna(
        0.0, [*_AMOUNT_COLUMNS, "absolute_kg"]
    )
    return billed_keys.select(
        *KEY,
        *_AMOUNT_COLUMNS,
        col("negative_lines").alias("negative_share_lines"),
        _is_reconciled(tolerance),
    )


def _is_reconciled(tolerance: float) -> Column:
    """Build the `reconciled` flag. Tolerance scales with absolute kg, including credits, as rounding error does."""
    max_error = tolerance * greatest("absolute_kg", lit(1.0))
    return (expr("abs(allocated_kg + overhead_kg - billed_kg)") <= max_error).alias(
        "reconciled"
    )
