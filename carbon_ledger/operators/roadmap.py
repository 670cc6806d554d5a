"""Greedy ordering of a catalog of savings levers into a roadmap.

Lines that match the same levers are reduced by the same factor, so the bill is scanned once and aggregated to
`lever_combinations`. Each step then runs on that table, whose size depends on the catalog rather than on the bill.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_append, explode, get, lit

from carbon_ledger.operators.levers import Lever, lever_combinations
from carbon_ledger.schema import MICRO_KG_THRESHOLD
from carbon_ledger.sources.tables import create_literal_df


class _RemainingEmissions(NamedTuple):
    """Remaining kg for the lines matched by each lever, and for the whole bill."""

    per_lever: list[float]
    on_bill: float


def build_greedy_lever_plan(bill: DataFrame, levers: Sequence[Lever]) -> DataFrame:
    """Build a roadmap by repeatedly selecting the unused lever with the largest saving on the remaining emissions.

    Ties are broken by ascending name. Selection stops when no lever saves more than `MICRO_KG_THRESHOLD`.
    """
    levers = sorted(
        (lever for lever in levers if not math.isnan(lever.rate)),
        key=lambda lever: lever.name,
    )
    combinations = lever_combinations(bill, levers)
    unused_levers = dict(enumerate(levers))
    factors = [1.0] * len(levers)
    remaining, steps = _compute_remaining_emissions(combinations, factors), []
    while unused_levers:
        savings = {
            index: lever.rate * remaining.per_lever[index]
            for index, lever in unused_levers.items()
        }
        best_index = max(savings, key=savings.get)
        if savings[best_index] <= MICRO_KG_THRESHOLD:
            break
        factors[best_index] = 1 - levers[best_index].rate
        remaining = _compute_remaining_emissions(combinations, factors)
        steps.append(
            (
                len(steps) + 1,
                unused_levers.pop(best_index).name,
                savings[best_index],
                remaining.on_bill,
            )
        )
    return create_literal_df(
        bill.sparkSession,
        steps,
        "step_no int, lever string, saving_kg double, remaining_kg double",
    )


def _compute_remaining_emissions(
    combinations: DataFrame, factors: list[float]
) -> _RemainingEmissions:
    total_index = len(factors)
    remaining_kg = aggregate(
        "levers", "kg", lambda acc, index: acc * get(lit(factors), index)
    )
    exploded = combinations.select(
        explode(array_append("levers", total_index)).alias("lever"),
        remaining_kg.alias("kg"),
    )
    kg_by_lever = dict(exploded.groupBy("lever").sum("kg").collect())
    return _RemainingEmissions(
        [kg_by_lever.get(index, 0.0) for index in range(len(factors))],
        kg_by_lever.get(total_index, 0.0),
    )
