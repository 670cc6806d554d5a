"""Profile the grain, key ambiguity and key overlap of the inputs before allocation.

The first half of the module computes the audit record's metrics; the second lists the underlying keys, lines and
projects. Findings are informational and never cause an input to be rejected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    lit,
)

from carbon_ledger.functions.numbers import null_to_zero, total
from carbon_ledger.functions.text import collapse_whitespace
from carbon_ledger.operators.allocation import key_totals, roll_up, add_usage_measures
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope
from carbon_ledger.plans.scratch import materialize_all
from carbon_ledger.schema import (
    CATEGORY_COLUMNS,
    FULL_GRAIN,
    KEY,
    MICRO_KG_THRESHOLD,
    PROJECT_REGION,
)


def source_audit(bill: DataFrame, usage: DataFrame) -> DataFrame:
    """Build the audit record for cleaned sources, scanning the bill once and the usage twice."""
    grains, projects = materialize_all(
        aggregate_bill_by_grain(bill), aggregate_usage_by_project_region(usage)
    )
    return build_audit_record(grains, key_totals(grains, usage), projects)


def build_audit_record(
    grains: DataFrame, keys: DataFrame, projects: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Build the 23-field audit record for each unit in `scope`.

    Args:
        grains: The materialized output of `aggregate_bill_by_grain`.
        keys: The `key_totals` of bill and usage.
        projects: Materialized usage totals per project and region, from `aggregate_usage_by_project_region` or an
            allocation.
        scope: The units to audit.
    """
    return scope.record(
        profile_grains(grains, scope),
        profile_bill(grains, scope),
        profile_usage(projects, scope),
        profile_key_overlap(keys, scope),
        profile_whitespace_duplicates(grains, scope),
    )


def aggregate_bill_by_grain(bill: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Return the first `bill_row`, total `emissions_kg`, `lines`, `zero_lines` and `micro_lines` per full grain."""
    return bill.groupBy(*scope.by(*FULL_GRAIN)).agg(
        F.min("bill_row").alias("bill_row"),
        F.sum("emissions_kg").alias("emissions_kg"),
        count("*").alias("lines"),
        count_if(col("emissions_kg") == 0).alias("zero_lines"),
        count_if(col("emissions_kg") <= MICRO_KG_THRESHOLD).alias("micro_lines"),
    )


def profile_grains(grains: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute the bill's cardinality at each grain and count its ambiguous keys."""
    return scope.aggregate(
        _aggregate_grains_by_key(grains, scope),
        bill_rows=coalesce(F.sum("bill_lines"), lit(0)),
        bill_unique_sku_descriptions=count_distinct("sku"),
        bill_unique_provider_sku=count("*"),
        bill_unique_provider_sku_product=coalesce(F.sum("product_categories"), lit(0)),
        bill_unique_full_grain=coalesce(F.sum("grains"), lit(0)),
        duplicate_provider_sku_groups=expr("count_if(bill_lines > 1)"),
        provider_sku_multi_product_category_groups=expr(
            "count_if(product_categories > 1)"
        ),
        provider_sku_multi_usage_category_groups=expr("count_if(usage_categories > 1)"),
    )


def profile_bill(grains: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute the bill's total kg and count its zero and micro lines. Micro lines include zeros and credits."""
    return scope.aggregate(
        grains,
        bill_zero_emission_rows=coalesce(F.sum("zero_lines"), lit(0)),
        bill_micro_rows_leq_1e_6=coalesce(F.sum("micro_lines"), lit(0)),
        bill_total_kg=total("emissions_kg"),
    )


def profile_usage(projects: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute usage line, project and region counts, the total share, and the maximum regions per project."""
    per_project = projects.groupBy(*scope.by("project_id")).agg(
        *(
            F.sum(name).alias(name)
            for name in ("usage_lines", "positive_lines", "total_input_share")
        ),
        count("*").alias("regions"),
    )
    count_metrics = {
        "project_rows": F.sum("usage_lines"),
        "project_unique_projects": count("*"),
        "project_active_projects_positive_share": expr("count_if(positive_lines > 0)"),
    }
    share_metrics = {
        "project_positive_rows": F.sum("positive_lines"),
        "project_share_total": F.sum("total_input_share"),
        "max_regions_per_project": F.max("regions"),
    }
    region_counts = scope.aggregate(
        projects, project_unique_regions=count_distinct("region_name")
    )
    record = scope.record(
        scope.aggregate(per_project, **count_metrics, **share_metrics), region_counts
    )
    return record.select(
        *scope.by(*count_metrics, "project_unique_regions", *share_metrics)
    )


def profile_key_overlap(keys: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Count overlapping, bill-only and usage-only keys, regardless of weight, and sum the share of unbilled keys."""
    return scope.aggregate(
        keys,
        exact_overlap_provider_sku=expr("count_if(bill_lines > 0 AND usage_lines > 0)"),
        bill_only_provider_sku=expr("count_if(usage_lines = 0)"),
        project_only_provider_sku=expr("count_if(bill_lines = 0)"),
        project_only_share_total=total("weight", where=col("bill_lines") == 0),
    )


def profile_whitespace_duplicates(
    grains: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Count bill lines that duplicate another line's full grain, either exactly or after whitespace normalization."""
    groups = (
        _collapse_grain_whitespace(grains)
        .groupBy(*scope.by(*FULL_GRAIN))
        .agg(F.sum("lines").alias("lines"))
    )
    duplicate_count = expr("coalesce(sum(lines - 1), 0)")
    return scope.aggregate(
        groups, whitespace_only_near_duplicate_full_grain_groups=duplicate_count
    )


def aggregate_usage_by_project_region(
    usage: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Roll up usage by project and region."""
    return roll_up(add_usage_measures(usage), *scope.by(*PROJECT_REGION))


def bridge_key_overlap(keys: DataFrame) -> DataFrame:
    """Classify each key in `key_totals` as bill-only, usage-only or both, with its billed kg and total share."""
    return keys.selectExpr(
        *KEY,
        "CASE WHEN usage_lines = 0 THEN 'bill_only' WHEN bill_lines = 0 THEN 'usage_only' ELSE 'both' END AS presence",
        "bill_lines",
        "usage_lines",
        "coalesce(billed_kg, 0) AS billed_kg",
        "coalesce(weight, 0) AS total_share",
        "matched",
    )


def ambiguous_bill_keys(bill: DataFrame) -> DataFrame:
    """Return the keys with multiple bill lines. Usage has no category columns to disambiguate these lines."""
    return (
        _aggregate_grains_by_key(aggregate_bill_by_grain(bill), GLOBAL_SCOPE)
        .filter("bill_lines > 1")
        .withColumn("surplus_lines", col("bill_lines") - col("grains"))
        .select(
            *KEY,
            "bill_lines",
            "product_categories",
            "usage_categories",
            "surplus_lines",
            "billed_kg",
        )
    )


def whitespace_near_duplicates(bill: DataFrame) -> DataFrame:
    """Return the full grains shared by multiple bill lines after collapsing consecutive whitespace."""
    groups = _collapse_grain_whitespace(aggregate_bill_by_grain(bill)).groupBy(
        *FULL_GRAIN
    )
    return groups.agg(
        F.sum("lines").alias("bill_lines"),
        count("*").alias("spellings"),
        F.min("bill_row").alias("first_bill_row"),
        total("emissions_kg").alias("billed_kg"),
    ).filter("bill_lines > 1")


def multi_region_projects(usage: DataFrame) -> DataFrame:
    """Return one row per region of each multi-region project. `is_first` flags the region of its first usage line."""
    project_window = Window.partitionBy("project_id")
    regions = aggregate_usage_by_project_region(usage).select(
        *PROJECT_REGION,
        count("*").over(project_window).alias("regions"),
        "usage_lines",
        null_to_zero("total_input_share").alias("total_share"),
        (col("first_usage_row") == F.min("first_usage_row").over(project_window)).alias(
            "is_first"
        ),
    )
    return regions.filter("regions > 1")


def _aggregate_grains_by_key(grains: DataFrame, scope: Scope) -> DataFrame:
    """Count lines, full grains and distinct categories, and sum kg, per key of the `aggregate_bill_by_grain` output."""
    key = scope.by(*KEY)
    ranks = {
        column: dense_rank().over(Window.partitionBy(*key).orderBy(column))
        for column in CATEGORY_COLUMNS
    }
    return (
        grains.withColumns(
            {f"{column}_rank": rank.cast("bigint") for column, rank in ranks.items()}
        )
        .groupBy(*key)
        .agg(
            F.sum("lines").alias("bill_lines"),
            F.max("product_category_rank").alias("product_categories"),
            F.max("usage_category_rank").alias("usage_categories"),
            count("*").alias("grains"),
            total("emissions_kg").alias("billed_kg"),
        )
    )


def _collapse_grain_whitespace(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: collapse_whitespace(column) for column in FULL_GRAIN}
    )
