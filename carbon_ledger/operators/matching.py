"""Diagnostics for the exact match rule: lost coverage and possible missed matches. The allocation is not affected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, expr, inline, lit, struct

from carbon_ledger.functions.numbers import null_to_zero, safe_ratio
from carbon_ledger.functions.text import collapse_whitespace, fold_text
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import GLOBAL_SCOPE, alias_columns, union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.plans.similarity import find_fuzzy_matches
from carbon_ledger.schema import KEY
from carbon_ledger.sources.tables import create_literal_df

# The (provider, SKU) normalizers that each match rule applies before comparing keys.
MATCH_RULES: dict[str, tuple[Callable[[str], Column], Callable[[str], Column]]] = {
    "exact": (col, col),
    "collapse_space": (collapse_whitespace, collapse_whitespace),
    "ignore_case": (fold_text, fold_text),
    "sku_only": (lambda _: lit(""), col),
}

_NORMALIZED_KEY = ("rule", "loose_provider", "loose_sku")


def match_rule_sensitivity(allocation: Allocation) -> DataFrame:
    """Compute how many keys, lines, kg and projects each rule in `MATCH_RULES` would match.

    A looser rule only merges exact keys, so the rules are applied to the key totals rather than to the lines.
    """
    key_variants = (
        struct(
            lit(rule_id).alias("rule"),
            normalize_provider("provider").alias("loose_provider"),
            normalize_sku("sku").alias("loose_sku"),
        )
        for rule_id, (normalize_provider, normalize_sku) in enumerate(
            MATCH_RULES.values()
        )
    )
    normalized_keys = allocation.keys.select("*", inline(array(*key_variants)))
    normalized_totals = normalized_keys.groupBy(*_NORMALIZED_KEY).agg(
        *(F.sum(name).alias(name) for name in ("bill_lines", "billed_kg", "weight"))
    )
    matched_keys = materialize(
        normalized_totals.filter("bill_lines > 0 AND weight > 0")
    )

    all_rules = create_literal_df(
        normalized_keys.sparkSession,
        list(enumerate(MATCH_RULES)),
        "rule int, match_rule string",
    )
    grouped_by_rule = union_by_name(
        all_rules,
        matched_keys,
        _count_projects_per_rule(allocation, normalized_keys, matched_keys),
    ).groupBy("rule")
    rule_totals = grouped_by_rule.agg(
        F.max("match_rule").alias("match_rule"),
        count("bill_lines").alias("matched_keys"),
        F.sum("bill_lines").alias("matched_lines"),
        F.sum("billed_kg").alias("matched_kg"),
        F.sum("projects").alias("allocated_projects"),
    )
    return GLOBAL_SCOPE.attach(
        rule_totals.fillna(0),
        GLOBAL_SCOPE.aggregate(allocation.keys, billed_kg=F.sum("billed_kg")),
    ).select(
        "match_rule",
        "matched_keys",
        "matched_lines",
        "matched_kg",
        safe_ratio("matched_kg", "billed_kg").alias("matched_share"),
        "allocated_projects",
    )


def null_policy_parity(staged_keys: DataFrame) -> DataFrame:
    """Return the keys that the analysis, which matches nulls as '', allocates differently from the warehouse.

    `staged_keys` holds the `key_totals` of staged inputs. An analysis key merges at most four staged keys, and only
    where the provider or the SKU is null or empty.
    """
    affected_keys = staged_keys.filter(
        "coalesce(provider, '') = '' OR coalesce(sku, '') = ''"
    )
    analysis_match_sql = "sum(bill_lines) > 0 AND sum(weight) > 0"
    metric_sql = {
        "analysis_matched_lines": f"if({analysis_match_sql}, sum(bill_lines), 0)",
        "warehouse_matched_lines": "sum(if(matched, bill_lines, 0))",
        "analysis_pairs": f"if({analysis_match_sql}, sum(bill_lines) * sum(positive_lines), 0)",
        "warehouse_pairs": "sum(if(matched, bill_lines * positive_lines, 0))",
        "analysis_matched_kg": f"coalesce(if({analysis_match_sql}, sum(billed_kg), NULL), 0)",
        "warehouse_matched_kg": "coalesce(sum(if(matched, billed_kg, NULL)), 0)",
    }
    comparison = (
        affected_keys.fillna("", list(KEY))
        .groupBy(*KEY)
        .agg(*alias_columns({name: expr(sql) for name, sql in metric_sql.items()}))
    )
    return comparison.filter(
        "analysis_matched_lines != warehouse_matched_lines OR analysis_pairs != warehouse_pairs"
    )


def find_sku_match_candidates(key_totals: DataFrame) -> DataFrame:
    """Fuzzy-match usage-only keys to bill-only keys in materialized `key_totals` to find possible typos.

    Ignoring case and spacing, the providers must be equal and the SKUs within an edit distance of two.
    """
    normalized_keys = key_totals.filter("sku != ''").withColumns(
        {"block": fold_text("provider"), "text": fold_text("sku")}
    )
    unbilled = normalized_keys.filter("bill_lines = 0")
    unused = normalized_keys.filter("usage_lines = 0")
    pairs = find_fuzzy_matches(
        unbilled.select("block", "text"), unused.select("block", "text")
    )
    usage_side = unbilled.selectExpr(
        "block", "text probe_text", "provider usage_provider", "sku usage_sku", "weight"
    )
    bill_side = unused.selectExpr(
        "block",
        "text target_text",
        "provider bill_provider",
        "sku bill_sku",
        "billed_kg",
    )
    return (
        pairs.join(usage_side, ["block", "probe_text"])
        .join(bill_side, ["block", "target_text"])
        .select(
            "usage_provider",
            "usage_sku",
            "bill_provider",
            "bill_sku",
            "edit_distance",
            null_to_zero("weight").alias("usage_share"),
            null_to_zero("billed_kg").alias("billed_kg"),
        )
    )


def _count_projects_per_rule(
    allocation: Allocation, normalized_keys: DataFrame, matched_keys: DataFrame
) -> DataFrame:
    """Return partial `projects` counts to sum per `rule`. Usage is joined only once, to a rule bitmask per exact key."""
    allocated_keys = balanced_join(
        normalized_keys.filter("positive_lines > 0"),
        matched_keys.select(*_NORMALIZED_KEY),
        _NORMALIZED_KEY,
        left_id=KEY,
    )
    key_masks = materialize(
        allocated_keys.groupBy(*KEY).agg(expr("bit_or(shiftleft(1, rule)) AS mask"))
    )
    positive_usage = allocation.join_usage(key_masks).filter("input_share > 0")
    mask_counts = (
        positive_usage.groupBy("project_id")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("mask")
        .count()
    )
    rule_counts = mask_counts.selectExpr(
        f"explode(sequence(0, {len(MATCH_RULES) - 1})) AS rule",
        "mask",
        "count AS projects",
    )
    return rule_counts.filter("getbit(mask, rule) = 1")
