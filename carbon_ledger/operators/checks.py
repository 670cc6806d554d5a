"""Declarative data quality checks on named relations. Nulls pass every check except `not_null`."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from carbon_ledger.plans.scope import GLOBAL_SCOPE, union_by_name


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    Attributes:
        relation: Name of the relation.
        column: The column to check.
        name: The check type.
        fails: Builds the failure condition from the column.
        per_value: Whether to check distinct values, each with an `occurrences` count, instead of rows.
    """

    relation: str
    column: str
    name: str
    fails: Callable[[Column], Column]
    per_value: bool = False

    def subjects(self, df: DataFrame) -> DataFrame:
        """Return the rows or distinct values to check."""
        return (
            df.groupBy(self.column).agg(count("*").alias("occurrences"))
            if self.per_value
            else df
        )

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the rows or distinct values that fail the check."""
        return self.subjects(df).filter(self.fails(col(self.column)))


def not_null(relation: str, *columns: str) -> list[Check]:
    """Build a check for each of `columns` that fails on rows where it is null."""
    return [
        Check(relation, column, "not_null", lambda value: value.isNull())
        for column in columns
    ]


def unique(relation: str, column: str) -> Check:
    """Build a check that fails on duplicate values."""
    return Check(
        relation,
        column,
        "unique",
        lambda value: value.isNotNull() & (col("occurrences") > 1),
        True,
    )


def accepted_values(relation: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that fails on values not in `values`."""
    return Check(
        relation, column, "accepted_values", lambda value: ~value.isin(*values), True
    )


def expression_is_true(relation: str, column: str, name: str, predicate: str) -> Check:
    """Build a check called `name` that fails on rows where the SQL `predicate`, which may use any column, is false."""
    return Check(relation, column, name, lambda _: ~expr(predicate))


def non_negative(relation: str, column: str) -> Check:
    """Build a check that fails on rows where `column` is negative."""
    return expression_is_true(relation, column, "non_negative", f"`{column}` >= 0")


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag. Checks on the same rows share a scan."""
    checks_by_scan = defaultdict(list)
    for check in checks:
        checks_by_scan[
            check.relation, check.column if check.per_value else None
        ].append(check)
    failure_counts = union_by_name(
        *(
            _count_check_failures(relations[relation], group)
            for (relation, _), group in checks_by_scan.items()
        )
    )
    return failure_counts.withColumn("passed", col("failures") == 0)


def _count_check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    conditions = [check.fails(col(check.column)) for check in checks]
    failing_rows = checks[0].subjects(df).filter(reduce(or_, conditions))
    count_exprs = {
        f"failures_{i}": count_if(condition) for i, condition in enumerate(conditions)
    }
    result_rows = (
        {
            "relation_name": lit(check.relation),
            "column_name": lit(check.column),
            "check_name": lit(check.name),
            "failures": col(count_column),
        }
        for check, count_column in zip(checks, count_exprs, strict=True)
    )
    return GLOBAL_SCOPE.rows(
        GLOBAL_SCOPE.aggregate(failing_rows, **count_exprs), *result_rows
    )
