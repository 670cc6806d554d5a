"""Test fuzzy matching and frequent itemset mining against brute-force results on the same tables."""

import itertools
import math
from collections import Counter
from types import SimpleNamespace

import pytest

from carbon_ledger import clean_usage
from carbon_ledger.operators import bundles
from carbon_ledger.operators.bundles import find_frequent_sku_bundles
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.queries.quality import sku_match_candidates
from tests.support import brute_force
from tests.support.compare import assert_rows, run_definition, get_sku_key
from tests.support.plans import count_rows_per_task
from tests.support.tables import create_raw_usage_df, used


def test_sku_match_candidates_equal_brute_force(spark, tables):
    def get_normalized_keys(presence: str) -> list[SimpleNamespace]:
        keys = []
        for row in run_definition("bridge_key_overlap", tables):
            if row.sku and row.presence == presence:
                provider, sku = (
                    " ".join(text.lower().split()) for text in get_sku_key(row)
                )
                keys.append(
                    SimpleNamespace(
                        row=row, provider=provider, sku=sku, letters=Counter(sku)
                    )
                )
        return keys

    expected = []
    for usage_key, bill_key in itertools.product(
        get_normalized_keys("usage_only"), get_normalized_keys("bill_only")
    ):
        is_candidate = (
            usage_key.provider == bill_key.provider
            and abs(len(usage_key.sku) - len(bill_key.sku)) <= 2
        )
        if is_candidate and (usage_key.letters - bill_key.letters).total() <= 2:
            distance = (
                0
                if usage_key.sku == bill_key.sku
                else brute_force.edit_distance(usage_key.sku, bill_key.sku)
            )
            if distance <= 2:
                amounts = usage_key.row.total_share, bill_key.row.billed_kg
                expected.append(
                    (
                        *get_sku_key(usage_key.row),
                        *get_sku_key(bill_key.row),
                        distance,
                        *amounts,
                    )
                )
    assert {distance for *_, distance, _, _ in expected} == {0, 1, 2}
    assert_rows(sku_match_candidates(spark, tables), expected)


def test_bundle_support_includes_project_using_all_skus(spark, divided_plans):
    baskets = {"giant": [f"sku {i:03}" for i in range(300)]}
    for i in range(0, 300, 3):
        baskets |= {f"{i} {copy}": baskets["giant"][i : i + 3] for copy in range(3)}
    baskets["0 0"].pop()
    usage_df = create_raw_usage_df(
        spark,
        [used(sku, project, 1.0) for project, skus in baskets.items() for sku in skus],
    )
    items = {
        project: [f"a || {sku}" for sku in skus]
        for project, skus in baskets.items()
        if project != "giant"
    }
    counts = Counter(
        bundle
        for basket in items.values()
        for n in (2, 3)
        for bundle in itertools.combinations(basket, n)
    )
    expected = [
        (*(*bundle, "")[:3], 4) for bundle, count in counts.items() if count == 3
    ]
    assert_rows(
        find_frequent_sku_bundles(clean_usage(usage_df), min_projects=4).drop("lift"),
        expected,
    )


def test_large_baskets_produce_exact_bundles_without_skew(spark, divided_plans):
    baskets = {
        f"p{project}": [sku for sku in range(40) if (sku + 1) * (project + 1) % 11]
        for project in range(25)
    }
    usage_df = create_raw_usage_df(
        spark,
        [
            used(f"{sku:02}", project, 1.0)
            for project, skus in baskets.items()
            for sku in skus
        ],
    )
    counts = Counter(
        bundle
        for basket in baskets.values()
        for n in (2, 3)
        for bundle in itertools.combinations(basket, n)
    )
    expected = [
        (*[*(f"a || {sku:02}" for sku in skus), ""][:3], n)
        for skus, n in counts.items()
        if n >= 20
    ]
    assert_rows(find_frequent_sku_bundles(clean_usage(usage_df)).drop("lift"), expected)

    items_df = materialize(spark.range(300).selectExpr("'giant' AS project_id", "id"))
    rows_per_task = count_rows_per_task(
        bundles._extend_itemsets(items_df, [], "a", "b")
    )
    assert (
        sum(rows_per_task) == math.comb(300, 2)
        and max(rows_per_task) < sum(rows_per_task) / 6
    )
