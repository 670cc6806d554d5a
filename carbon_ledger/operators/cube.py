"""Allocated emissions for every combination of provider, region, product category and usage category.

A *cell* is a combination of values of all four dimensions. It belongs to 16 *groups*, one per grouping set. Sums roll
up from the cells, but distinct project counts are not additive, and computing them with `cube` would shuffle 16 copies
of every row. Instead, each group gets an ID, and each project is reduced to the set of group IDs of its cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import CATEGORY_COLUMNS

# The bit set in `rollup_level` when each dimension is rolled up.
DIMENSION_BITS = {
    "provider": 8,
    "region_name": 4,
    "product_category": 2,
    "usage_category": 1,
}


def emissions_cube(allocation: Allocation) -> DataFrame:
    """Compute allocated kg, allocation counts and exact project counts for all 16 grouping sets of `DIMENSION_BITS`."""
    lines = allocation.allocated_lines(*CATEGORY_COLUMNS)
    sum_exprs = [F.sum(name).alias(name) for name in ("allocated_kg", "allocations")]
    cells = materialize(lines.groupBy(*DIMENSION_BITS).agg(*sum_exprs).fillna(0.0))
    cell_groups = cells.withColumn(
        "group",
        explode(array(*map(_rollup_group_key, range(2 ** len(DIMENSION_BITS))))),
    )
    groups = materialize(
        cell_groups.groupBy("group")
        .agg(*sum_exprs)
        .withColumn("number", monotonically_increasing_id())
    )
    cell_group_ids = (
        cell_groups.join(groups, "group")
        .groupBy(*DIMENSION_BITS)
        .agg(collect_list("number").alias("numbers"))
    )

    # Each project's set has at most one entry per cell, regardless of its row count.
    lines_with_group_ids = balanced_join(
        lines, materialize(cell_group_ids), list(DIMENSION_BITS), left_id=["usage_row"]
    )
    project_group_ids = lines_with_group_ids.groupBy("project_id").agg(
        collect_set("numbers").alias("numbers")
    )
    project_counts = (
        project_group_ids.selectExpr(
            "explode(array_distinct(flatten(numbers))) AS number"
        )
        .groupBy("number")
        .count()
    )
    return groups.join(project_counts, "number").selectExpr(
        "group.*", "allocated_kg", "allocations", "count AS projects"
    )


def _rollup_group_key(level: int) -> Column:
    """Build a cell's grouping key for the given `rollup_level`."""
    null_string = lit(None).cast("string")
    fields = (
        null_string.alias(name) if level & bit else name
        for name, bit in DIMENSION_BITS.items()
    )
    return struct(lit(level).alias("rollup_level"), *fields)
