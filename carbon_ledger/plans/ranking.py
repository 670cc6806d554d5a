"""Exact ranks and running totals over groups of any size.

A window function processes each group, or an entire ungrouped table, in a single task. To avoid that bottleneck, rows
are first range-partitioned by sort key into partitions of similar size, one per task. The window runs within each
partition, and the totals from a group's preceding partitions are added as offsets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from carbon_ledger.plans import limits
from carbon_ledger.plans.scratch import materialize

_MAX_RANGE_PARTITIONS = 10_000
_SAMPLES_PER_PARTITION = 48


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    *,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows within each group and compute running aggregates over the preceding rows.

    Args:
        df: Input DataFrame. It is evaluated only once.
        order_by: Ascending sort keys, which must not produce ties. Negate a numeric column to sort it descending.
        group_by: Non-null grouping columns. Each group is ranked separately.
        sums: Columns to sum. For `x`, `x_before` sums the preceding rows (0 if none) and `x_total` the whole group.
        minima: Columns to compute a running minimum for. For `x`, `x_before` is the minimum over the preceding rows
            (null if none).

    Returns:
        `df` with the aggregate columns, a 1-based `rank`, and `group_rows`.
    """
    df = materialize(df)
    sort_cols = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    group_hash = xxhash64(lit(0), *group_by)
    sort_key = struct(
        group_hash.alias("group"),
        *(column.alias(f"by_{i}") for i, column in enumerate(sort_cols)),
    )
    keyed_df = df.withColumns({"_position": sort_key, "_rows": lit(1)})
    row_count = df.count()
    num_partitions = _choose_partition_count(df.sparkSession, row_count)
    bounds_df = _sample_range_bounds(keyed_df, row_count, num_partitions)
    partitioned_df = _with_range_partition(keyed_df, bounds_df, num_partitions)

    # A group only spans partitions if a range bound falls inside it, so `offsets_df` has at most two rows per bound.
    spanning_df = partitioned_df
    if group_by:
        boundary_groups_df = broadcast(
            bounds_df.select(explode("cuts.group").alias("_cut_group"))
        )
        spanning_df = partitioned_df.join(
            boundary_groups_df, group_hash == col("_cut_group"), "left_semi"
        )
    sums = ["_rows", *sums]
    offsets_df = _compute_partition_offsets(
        spanning_df.filter(lit(num_partitions > 1)), group_by, sums, minima
    )

    full_window = Window.partitionBy("_slice", *group_by).orderBy(*sort_cols)
    full_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = full_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_cols = {
        f"{name}_before": least(F.min(name).over(preceding_window), f"_earlier_{name}")
        for name in minima
    }
    for name in sums:
        agg_cols[f"{name}_before"] = _add_null_safe(
            F.sum(name).over(preceding_window), col(f"_earlier_{name}")
        )
        agg_cols[f"{name}_total"] = coalesce(
            f"_all_{name}", F.sum(name).over(full_window), lit(0)
        )
    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .join(broadcast(offsets_df), ["_slice", *group_by], "left")
        .select(*df.columns, *(expr.alias(name) for name, expr in agg_cols.items()))
        .withColumns(
            {"rank": col("_rows_before") + 1, "group_rows": col("_rows_total")}
        )
        .drop("_rows_before", "_rows_total")
    )


def median_from_ranks(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of groups that `rank_rows` has ranked by `value_col`."""
    return F.expr(f"avg(if(abs(2 * rank - group_rows - 1) <= 1, `{value_col}`, NULL))")


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per group, with their `rank`. Each task drops its other rows before the shuffle."""
    if not group_by:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose enough partitions to respect the task row limit and, given enough rows to sample, use full parallelism."""
    parallelism = min(
        limits.get_parallelism(spark), row_count // _SAMPLES_PER_PARTITION
    )
    return min(
        max(parallelism, math.ceil(row_count / limits.get_max_task_rows(spark)), 1),
        _MAX_RANGE_PARTITIONS,
    )


def _sample_range_bounds(
    keyed_df: DataFrame, row_count: int, num_partitions: int
) -> DataFrame:
    """Return a single row whose `cuts` array holds the ascending bounds of roughly equal range partitions.

    The bounds affect load balancing only, not the result. Sampling is hash-based, so it is deterministic across runs.
    """
    sample_interval = max(row_count // (num_partitions * _SAMPLES_PER_PARTITION), 1)
    sample_df = keyed_df.filter(
        xxhash64("_position") % sample_interval == 0
    ).selectExpr("sort_array(collect_set(_position)) AS at")
    bounds_sql = f"transform(sequence(1L, {num_partitions - 1}), i -> get(at, int(i * size(at) div {num_partitions})))"
    return sample_df.selectExpr(f"{bounds_sql} AS cuts")


def _with_range_partition(
    keyed_df: DataFrame, bounds_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Replace the sort key `_position` with the partition ID `_slice`, the number of bounds at or below that key.

    The binary search is unrolled for code generation. Each step passes its single value through `explode`; otherwise
    Spark would collapse the projections, and the expression would triple in size with every step.
    """
    partitioned_df = keyed_df.withColumn("_slice", lit(0))
    bounds = bounds_df.scalar()
    for power in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = col("_slice") + 2**power
        meets_bound = try_element_at(bounds, candidate_id) <= col("_position")
        partitioned_df = partitioned_df.withColumn(
            "_slice",
            explode(array(when(meets_bound, candidate_id).otherwise(col("_slice")))),
        )
    return partitioned_df.drop("_position")


def _compute_partition_offsets(
    spanning_df: DataFrame,
    group_by: Sequence[str],
    sums: Sequence[str],
    minima: Sequence[str],
) -> DataFrame:
    """For each partition of a multi-partition group, aggregate over its preceding partitions and over all of them."""
    partition_aggs_df = spanning_df.groupBy("_slice", *group_by).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.min(name).alias(name) for name in minima),
    )
    ordered_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_aggs_df.select(
        "_slice",
        *group_by,
        *(
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in sums),
        *(
            F.min(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in minima
        ),
    )


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
