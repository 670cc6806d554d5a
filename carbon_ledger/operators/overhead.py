"""Pareto and what-if analysis of overhead, the billed emissions that match no project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carbon_ledger.functions.numbers import safe_ratio, total
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scope import GLOBAL_SCOPE
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import KEY


def compute_overhead_pareto(key_totals: DataFrame) -> DataFrame:
    """Rank unmatched bill keys in materialized `key_totals` by descending kg, with cumulative coverage if mapped."""
    unmatched = key_totals.filter("bill_lines > 0 AND NOT matched").selectExpr(
        *KEY,
        "if(usage_lines = 0, 'no_usage', 'no_positive_weight') AS reason",
        "coalesce(billed_kg, 0) AS overhead_kg",
    )
    ranked = rank_rows(unmatched, [-col("overhead_kg"), *KEY], sums=["overhead_kg"])
    bill_totals = GLOBAL_SCOPE.aggregate(
        key_totals,
        billed_kg=total("billed_kg"),
        matched_kg=total("billed_kg", where=col("matched")),
    )
    cumulative_kg = col("overhead_kg_before") + col("overhead_kg")
    return GLOBAL_SCOPE.attach(ranked, bill_totals).select(
        *unmatched.columns,
        "rank",
        safe_ratio(cumulative_kg, "overhead_kg_total").alias("cumulative_share"),
        safe_ratio(col("matched_kg") + cumulative_kg, "billed_kg").alias(
            "coverage_if_mapped"
        ),
    )


def compute_overhead_spread_scenario(allocation: Allocation) -> DataFrame:
    """Compute each active project's footprint with each provider's overhead prorated over its positive shares.

    This is a what-if scenario only. The exact allocation never assigns overhead to a project.
    """
    overhead_rate = safe_ratio(total("overhead_kg"), F.sum("positive_share"))
    provider_rates = materialize(
        allocation.keys.groupBy("provider").agg(
            overhead_rate.alias("overhead_per_share")
        )
    )
    positive_usage = allocation.measured_lines().filter("input_share > 0")
    usage_with_rates = balanced_join(
        positive_usage, provider_rates, ["provider"], left_id=["usage_row"]
    )
    project_totals = usage_with_rates.groupBy("project_id").agg(
        total("allocated_kg").alias("allocated_kg"),
        total(col("input_share") * col("overhead_per_share")).alias("spread_kg"),
    )
    return project_totals.withColumn(
        "loaded_kg", col("allocated_kg") + col("spread_kg")
    )
