"""Sampling of bill lines for manual audit."""

from pyspark.sql import DataFrame

from carbon_ledger.plans.ranking import rank_rows


def bill_audit_sample(bill: DataFrame, num_points: int = 1000) -> DataFrame:
    """Return a deterministic systematic sample of bill lines, weighted by emissions.

    Whole grams are accumulated in `bill_row` order and the total is split into `num_points` equal intervals. A line is
    sampled once per interval midpoint it covers (`hits`), and each hit represents one interval (`represented_kg`).
    """
    grams_sql = "floor(emissions_kg * 1000) AS grams"
    weighted_lines = bill.filter("emissions_kg * 1000 >= 1").selectExpr(
        "bill_row", "emissions_kg", grams_sql
    )
    running_totals = rank_rows(weighted_lines, ["bill_row"], sums=["grams"])

    def build_points_below_sql(position: str) -> str:
        # Point i is below position p if (2i + 1) * total < 2 * num_points * p. Decimal arithmetic avoids overflow.
        return f"({2 * num_points} * cast({position} AS decimal(20)) + grams_total - 1) div (2BD * grams_total)"

    hits_sql = f"{build_points_below_sql('grams_before + grams')} - {build_points_below_sql('grams_before')}"
    sampled_lines = running_totals.selectExpr("*", f"{hits_sql} AS hits").filter(
        "hits > 0"
    )
    represented_kg_sql = (
        f"hits * double(grams_total) / {1000 * num_points} AS represented_kg"
    )
    return sampled_lines.selectExpr(
        "bill_row", "emissions_kg", "hits", represented_kg_sql
    )
