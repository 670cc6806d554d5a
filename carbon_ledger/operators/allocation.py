"""Allocate billed emissions to usage by exact key match.

The *weight* of a key is the sum of its usage shares. A key is *matched* if it is on the bill and its weight is above 0.
For a matched key, each bill line allocates `emissions_kg * input_share / weight` to each usage line with a positive
share. All other bill lines remain unsplit as shared overhead. Values are not clamped: credits are allocated like
charges, and a negative share lowers the weight but receives nothing, so its key is over-allocated and fails
reconciliation.

Only the ledger and the facts join bill and usage at line level. All totals pre-aggregate the bill to one row per key.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from carbon_ledger.functions.numbers import total
from carbon_ledger.operators.cleaning import (
    clean_bill,
    clean_usage,
    require_sources,
    stage_bill,
    stage_usage,
)
from carbon_ledger.plans.joins import surrogate_key_join
from carbon_ledger.plans.scope import GLOBAL_SCOPE, Scope, union_by_name
from carbon_ledger.plans.scratch import materialize, materialize_all
from carbon_ledger.plans.tasks import tasks_for
from carbon_ledger.schema import (
    CATEGORY_COLUMNS,
    EXACT_MATCH,
    FULL_GRAIN,
    KEY,
    PROJECT_REGION,
    SHARED_OVERHEAD,
    USAGE,
)

WEIGHT_COLUMN = "total_project_share_for_sku"

FACT_COLUMNS = (
    "bill_row",
    "usage_row",
    *FULL_GRAIN,
    *PROJECT_REGION,
    "input_share",
    WEIGHT_COLUMN,
    "allocated_emissions_kgco2",
    "allocation_method",
)

# Measures per usage line. All are additive, so they can be re-aggregated at a coarser grain.
_USAGE_MEASURES = {
    "usage_lines": "1",
    "positive_lines": "if(input_share > 0, 1, 0)",
    "total_input_share": "input_share",
}
_ALLOCATION_MEASURES = {
    "matched_input_share": "if(weight > 0, input_share, NULL)",
    "allocated_kg": "if(input_share > 0, billed_kg * input_share / weight, NULL)",
    "allocations": "if(input_share > 0 AND weight > 0, bill_lines, 0)",
    "share_of_allocations": "if(input_share > 0, bill_lines * input_share, NULL)",
}


def compute_key_weights(usage: DataFrame) -> DataFrame:
    """Compute the weight and line count of every usage key, including unbilled keys."""
    return usage.groupBy(*KEY).agg(
        total("input_share").alias(WEIGHT_COLUMN), count("*").alias("usage_lines")
    )


def key_totals(
    bill: DataFrame, usage: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Aggregate bill and usage by key, using a single shuffle with partial aggregation and no join.

    Returns:
        Per key: `bill_lines`, `billed_kg`, `absolute_kg` and `first_bill_row`; `usage_lines`, `weight`,
        `positive_share`, `positive_lines` and `negative_lines`; and `matched`, `allocated_kg` and `overhead_kg`.
        Sums with no input values are null.
    """
    key = scope.by(*KEY)
    lines = union_by_name(
        bill.select(*key, "bill_row", "emissions_kg"), usage.select(*key, "input_share")
    )
    aggregates = (
        "count(bill_row) AS bill_lines",
        "sum(emissions_kg) AS billed_kg",
        "sum(abs(emissions_kg)) AS absolute_kg",
        "min(bill_row) AS first_bill_row",
        "count_if(bill_row IS NULL) AS usage_lines",
        "sum(input_share) AS weight",
        "sum(if(input_share > 0, input_share, NULL)) AS positive_share",
        "count_if(input_share > 0) AS positive_lines",
        "count_if(input_share < 0) AS negative_lines",
    )
    is_matched = "bill_lines > 0 AND coalesce(weight, 0) > 0 AND provider IS NOT NULL AND sku IS NOT NULL"
    return (
        lines.groupBy(*key)
        .agg(*map(expr, aggregates))
        .selectExpr(
            "*",
            f"{is_matched} AS matched",
            f"if({is_matched}, billed_kg * (positive_share / weight), NULL) AS allocated_kg",
            f"if({is_matched}, NULL, billed_kg) AS overhead_kg",
        )
    )


def add_usage_measures(usage: DataFrame) -> DataFrame:
    """Add the usage measures that `roll_up` can aggregate without a bill."""
    return usage.selectExpr(
        "*", "usage_row AS first_usage_row", *_alias_expressions(_USAGE_MEASURES)
    )


def roll_up(df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate line-level or pre-aggregated usage measures by `group_columns`.

    The measures are `first_usage_row`, `usage_lines`, `positive_lines` and `total_input_share`. Allocated input also
    has `matched_input_share` (counted once per line on a matched key), `allocations` (number of bill/usage line pairs)
    and `share_of_allocations` (each share counted once per pair). Spark prunes unused measures.
    """
    sums = [
        f"sum({name}) AS {name}"
        for name in (*_USAGE_MEASURES, *_ALLOCATION_MEASURES)
        if name in df.columns
    ]
    return df.groupBy(*group_columns).agg(
        *map(expr, ["min(first_usage_row) AS first_usage_row", *sums])
    )


def to_fact_rows(pairs: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Convert pairs of matched bill lines and positive-share usage lines to rows with `FACT_COLUMNS`."""
    derived_columns = {
        "allocated_emissions_kgco2": _allocated_amount(),
        "allocation_method": lit(EXACT_MATCH),
    }
    return pairs.withColumns(derived_columns).select(*scope.by(*FACT_COLUMNS))


@dataclass(frozen=True)
class Allocation:
    """An allocation of bill lines to usage lines. Shared aggregates are computed on first use and cached.

    Attributes:
        bill: Cleaned or staged bill lines.
        usage: Usage lines prepared in the same way.
        scope: The units, such as workbooks, that are allocated independently.
        stored_keys: Precomputed `key_totals`. If set, `bill` and `usage` may be a subset of the underlying lines.
        stored_flags: The `flagged_bill`, if it has already been written.
    """

    bill: DataFrame
    usage: DataFrame
    scope: Scope = GLOBAL_SCOPE
    stored_keys: DataFrame | None = None
    stored_flags: DataFrame | None = None

    @cached_property
    def keys(self) -> DataFrame:
        """The `key_totals`, materialized once so that all results use identical weights."""
        return (
            materialize(self.key_totals())
            if self.stored_keys is None
            else self.stored_keys
        )

    @cached_property
    def line_count(self) -> int:
        """The number of bill and usage lines aggregated in `keys`."""
        return self.keys.agg(expr("sum(bill_lines + usage_lines)")).first()[0] or 0

    @cached_property
    def projects(self) -> DataFrame:
        """The `roll_up` of all usage by project and region, materialized once."""
        with tasks_for(self.usage.sparkSession, self.line_count):
            return materialize(self.usage_by(*PROJECT_REGION))

    @cached_property
    def flagged_bill(self) -> DataFrame:
        """All bill lines with their key's weight (null if the key has no usage) and `exact_match_available`."""
        return (
            self.flag_bill(self.keys.fillna(0.0, ["weight"]))
            if self.stored_flags is None
            else self.stored_flags
        )

    def flag_bill(self, keys: DataFrame) -> DataFrame:
        """Build the `flagged_bill` using the weights in `keys` as is."""
        weights = keys.filter("bill_lines > 0 AND usage_lines > 0").selectExpr(
            *self._key, f"weight AS {WEIGHT_COLUMN}"
        )
        key_counts = keys.selectExpr(*self._key, "bill_lines AS left_rows")
        flagged = surrogate_key_join(
            self.bill,
            weights,
            self._key,
            "left",
            left_id=["bill_row"],
            sizes=key_counts,
        )
        bill_columns = [f"`{name}`" for name in self.bill.columns]
        return flagged.selectExpr(
            *bill_columns,
            WEIGHT_COLUMN,
            f"coalesce({WEIGHT_COLUMN} > 0, false) AS exact_match_available",
        )

    def key_totals(self) -> DataFrame:
        """Return the `key_totals` without materializing them, for callers that read them only once."""
        return key_totals(self.bill, self.usage, self.scope)

    def overhead(self) -> DataFrame:
        """Return the unmatched bill lines, unsplit and labeled as shared overhead."""
        unmatched = self.flagged_bill.filter("NOT exact_match_available")
        return unmatched.withColumn("allocation_method", lit(SHARED_OVERHEAD))

    def matched_keys(self) -> DataFrame:
        """Return the keys whose bill lines are allocated."""
        return self.keys.filter("matched").select(*self._key)

    def matched_usage(self) -> DataFrame:
        """Return each usage line with a matched key exactly once, regardless of its share."""
        return self.join_usage(self.matched_keys(), "left_semi").select(
            *self._usage_columns
        )

    def facts(self) -> DataFrame:
        """Return one row per allocation: a matched bill line joined to a positive-share usage line on the same key."""
        pairs = self._pairs(self.flagged_bill.filter("exact_match_available")).filter(
            "input_share > 0"
        )
        return to_fact_rows(pairs, self.scope)

    def ledger(self) -> DataFrame:
        """Return the audit trail: all bill lines left-joined to the usage lines on their key.

        Rows with no allocation have 0 kg, so use `overhead` to get overhead amounts.
        """
        has_usage = col(WEIGHT_COLUMN).isNotNull()
        rows = union_by_name(
            self._pairs(self.flagged_bill.filter(has_usage)),
            self.flagged_bill.filter(~has_usage),
        )
        is_allocated = expr("exact_match_available AND coalesce(input_share, 0) > 0")
        return rows.select(
            *self.scope.by(
                "bill_row",
                "usage_row",
                *FULL_GRAIN,
                "emissions_kg",
                WEIGHT_COLUMN,
                "exact_match_available",
            ),
            *PROJECT_REGION,
            "input_share",
            is_allocated.alias("matched_project_row"),
            when(is_allocated, _allocated_amount())
            .otherwise(0.0)
            .alias("allocated_emissions_kgco2"),
            when(is_allocated, EXACT_MATCH)
            .otherwise(SHARED_OVERHEAD)
            .alias("allocation_method"),
        )

    def usage_by(self, *columns: str) -> DataFrame:
        """Roll up all usage lines, matched or not, by the given usage columns."""
        return roll_up(self.measured_lines(), *self.scope.by(*columns))

    def allocated_by(self, *columns: str) -> DataFrame:
        """Roll up the allocations by the given usage columns and bill categories, replacing null kg with 0."""
        lines = self.allocated_lines(
            *(column for column in columns if column in CATEGORY_COLUMNS)
        )
        return roll_up(lines, *self.scope.by(*columns)).fillna(0.0, ["allocated_kg"])

    def measured_lines(self) -> DataFrame:
        """Return all usage lines, matched or not, with the measures that `roll_up` aggregates."""
        return _add_allocation_measures(self.join_usage(self.rates(), "left"))

    def allocated_lines(self, *categories: str) -> DataFrame:
        """Return the usage lines that receive an allocation, with their measures, split by the bill's `categories`."""
        return self.lines_at(self.rates(*categories))

    def rates(self, *categories: str) -> DataFrame:
        """Return materialized bill totals per matched key and `categories`, with the key's weight."""
        matched = self.keys.filter("matched")
        if not categories:
            return matched.select(*self._key, "bill_lines", "billed_kg", "weight")
        amounts = self.bill.groupBy(*self._key, *categories).agg(
            count("*").alias("bill_lines"), F.sum("emissions_kg").alias("billed_kg")
        )
        return materialize(
            amounts.join(matched.select(*self._key, "weight"), self._key)
        )

    def lines_at(self, rates: DataFrame) -> DataFrame:
        """Compute the `allocated_lines` from materialized `rates`, passing through any extra columns of `rates`."""
        return _add_allocation_measures(
            self.join_usage(rates).filter("input_share > 0")
        )

    def only(self, units: DataFrame) -> "Allocation":
        """Filter the allocation to the materialized `units`, eagerly materializing their lines and key totals."""
        units = units.select(*self.scope.columns)
        filtered_dfs = (
            df.join(units, units.columns, "left_semi")
            for df in (self.bill, self.usage, self.keys)
        )
        bill, usage, keys = materialize_all(*filtered_dfs)
        return Allocation(bill, usage, Scope(units), keys)

    def join_usage(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the usage lines to a lookup table with one or a few rows per key, splitting hot keys to reduce skew."""
        key_counts = self.keys.selectExpr(*self._key, "usage_lines AS left_rows")
        lines = self.usage.select(*self._usage_columns)
        return surrogate_key_join(
            lines, lookup, self._key, how, left_id=["usage_row"], sizes=key_counts
        )

    @property
    def _key(self) -> list[str]:
        return self.scope.by(*KEY)

    @property
    def _usage_columns(self) -> list[str]:
        return self.scope.by(USAGE.row_id, *USAGE.columns)

    def _pairs(self, flagged_lines: DataFrame) -> DataFrame:
        """Join the given flagged bill lines to every usage line with the same key."""
        columns = self.scope.by(
            "bill_row",
            *FULL_GRAIN,
            "emissions_kg",
            WEIGHT_COLUMN,
            "exact_match_available",
        )
        return surrogate_key_join(
            self.usage.select(*self._usage_columns),
            materialize(flagged_lines.select(*columns)),
            self._key,
            left_id=["usage_row"],
            right_id=["bill_row"],
            sizes=self.keys.selectExpr(
                *self._key, "usage_lines AS left_rows", "bill_lines AS right_rows"
            ),
        )


def allocate(raw_bill: DataFrame, raw_usage: DataFrame) -> Allocation:
    """Validate, clean and allocate the raw inputs using the analysis rules, where missing key values can match."""
    require_sources(raw_bill, raw_usage)
    return Allocation(clean_bill(raw_bill), clean_usage(raw_usage))


def stage_and_allocate(raw_bill: DataFrame, raw_usage: DataFrame) -> Allocation:
    """Validate, stage and allocate the raw inputs using the warehouse rules, where missing key values never match."""
    require_sources(raw_bill, raw_usage)
    return Allocation(stage_bill(raw_bill), stage_usage(raw_usage))


def _allocated_amount() -> Column:
    return expr(f"emissions_kg * input_share / {WEIGHT_COLUMN}")


def _add_allocation_measures(lines_with_rates: DataFrame) -> DataFrame:
    return add_usage_measures(lines_with_rates).selectExpr(
        "*", *_alias_expressions(_ALLOCATION_MEASURES)
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
