"""Approximate profiling that uses fixed-size sketches to avoid shuffling the full data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.scope import GLOBAL_SCOPE
from carbon_ledger.schema import KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14


def approx_usage_profile(usage: DataFrame) -> DataFrame:
    """Count lines and estimate distinct projects, active projects and keys by provider and region, with subtotals.

    `rollup_level` is 0 for provider and region, 1 for provider, 2 for region and 3 for the grand total. Sketches are
    built once at the finest grain and merged for the subtotals.
    """
    project_hash = xxhash64("project_id")
    sketch_inputs = {
        "approx_projects": project_hash,
        "approx_active_projects": when(col("input_share") > 0, project_hash),
        "approx_keys": xxhash64(*KEY),
    }
    sketches = usage.groupBy("provider", "region_name").agg(
        count("*").alias("usage_lines"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    profile = sketches.cube("provider", "region_name").agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("usage_lines").alias("usage_lines"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return profile.select(
        "rollup_level", "provider", "region_name", "usage_lines", *sketch_inputs
    )


def approx_project_quantiles(
    allocation: Allocation, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of project kg per usage category, with a relative rank error of at most 1/10,000."""
    footprints = allocation.allocated_by("project_id", "usage_category")
    estimates = percentile_approx(
        "allocated_kg", [percentile / 100 for percentile in percentiles], 10_000
    )
    category_stats = footprints.groupBy("usage_category").agg(
        count("*").alias("projects"), estimates.alias("approx_kg")
    )
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "approx_kg"
    )
    exploded = category_stats.select(
        "usage_category", "projects", inline(percentile_pairs)
    )
    return exploded.select("usage_category", "percentile", "projects", "approx_kg")


def approx_heavy_skus(usage: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Return the keys with at least `min_fraction` of all usage lines, with their line counts and `total_lines`.

    The counts are exact: one scan with partial aggregation is faster than a sketch plus a verification scan. The total
    count reads no columns.
    """
    counts = usage.groupBy(*KEY).agg(count("*").alias("approx_lines"))
    counts = GLOBAL_SCOPE.attach(
        counts, GLOBAL_SCOPE.aggregate(usage, total_lines=count("*"))
    )
    return counts.filter(col("approx_lines") / col("total_lines") >= min_fraction)
