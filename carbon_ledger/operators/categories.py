"""Breakdowns of billed emissions by usage category and product category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from carbon_ledger.functions.numbers import safe_ratio, total
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope, alias_columns

DIMENSIONS = ("usage_category", "product_category")

_BILLED_KG_COLUMN = "billed_emissions_kgco2"
_MATCHED_KG_COLUMN = "exact_matched_emissions_kgco2"


def category_mix(
    bill: DataFrame, scope: Scope = GLOBAL_SCOPE, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return billed kg and share of the total bill per `dimension` and `category`, largest first."""
    totals = _aggregate_by_category(
        bill, scope, dimensions, {_BILLED_KG_COLUMN: total("emissions_kg")}
    )
    bill_total = F.sum(_BILLED_KG_COLUMN).over(
        Window.partitionBy(*scope.by("dimension"))
    )
    return _sort_by_billed_desc(
        totals.withColumn("share_of_total", safe_ratio(_BILLED_KG_COLUMN, bill_total)),
        scope,
    )


def category_coverage(
    flagged_bill: DataFrame,
    scope: Scope = GLOBAL_SCOPE,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return billed and exactly matched kg per `dimension` and `category`, largest billed kg first."""
    measures = {
        _BILLED_KG_COLUMN: total("emissions_kg"),
        _MATCHED_KG_COLUMN: total("emissions_kg", where=col("exact_match_available")),
    }
    totals = _aggregate_by_category(flagged_bill, scope, dimensions, measures)
    return _sort_by_billed_desc(
        totals.withColumn(
            "matched_share", safe_ratio(_MATCHED_KG_COLUMN, _BILLED_KG_COLUMN)
        ),
        scope,
    )


def select_dimension(breakdown: DataFrame, dimension: str) -> DataFrame:
    """Filter a mix or coverage breakdown to one dimension and rename the category column to that dimension."""
    return (
        breakdown.filter(col("dimension") == dimension)
        .drop("dimension")
        .withColumnRenamed("category", dimension)
    )


def _aggregate_by_category(
    bill: DataFrame,
    scope: Scope,
    dimensions: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Pre-aggregate the bill by all dimensions in one scan, then roll up the small result for each dimension."""
    pre_aggregated = bill.groupBy(*scope.by(*dimensions)).agg(*alias_columns(measures))
    unpivoted = pre_aggregated.unpivot(
        scope.by(*measures), list(dimensions), "dimension", "category"
    )
    return unpivoted.groupBy(*scope.by("dimension", "category")).agg(
        *(total(name).alias(name) for name in measures)
    )


def _sort_by_billed_desc(breakdown: DataFrame, scope: Scope) -> DataFrame:
    return breakdown.orderBy(
        *scope.by("dimension"), desc(_BILLED_KG_COLUMN), "category"
    )
