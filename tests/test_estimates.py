"""Test sketch error bounds and compare models with simple baselines on held-out keys."""

import itertools
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from carbon_ledger import clean_bill
from carbon_ledger.models.categories import predict_usage_categories
from carbon_ledger.models.families import discover_sku_families
from carbon_ledger.models.segments import project_segments
from carbon_ledger.models.unbilled import estimate_unbilled_emissions
from carbon_ledger.queries import estimates
from carbon_ledger.queries.quality import approx_usage_profile
from tests.support.compare import assert_rows, run_definition, get_sku_key, collect_rows
from tests.support.tables import build_allocation, billed, create_raw_bill_df, used


def test_usage_profile_is_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for _, provider, sku, project, region, share, _ in run_definition(
        "clean_usage", tables
    ):
        for group in (
            (0, provider, region),
            (1, provider, None),
            (2, None, region),
            (3, None, None),
        ):
            groups[group].append(
                (project, project if (share or 0) > 0 else None, (provider, sku))
            )
    profile = {
        row[:3]: row[3:] for row in collect_rows(approx_usage_profile(spark, tables))
    }
    assert profile.keys() == groups.keys()
    for group, lines in groups.items():
        distinct_counts = [
            len(set(values) - {None}) for values in zip(*lines, strict=True)
        ]
        assert profile[group][0] == len(lines)
        assert profile[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_category_model_halves_majority_class_baseline_errors(spark, generated_tables):
    rows = estimates.usage_category_model(spark, generated_tables).collect()
    test_rows = [row for row in rows if row.key_role == "test"]
    baseline_errors = len(test_rows) - max(
        Counter(row.actual_category for row in test_rows).values()
    )
    assert len(test_rows) >= 100
    assert (
        sum(row.predicted_category != row.actual_category for row in test_rows)
        <= baseline_errors / 2
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    keys = run_definition("bridge_key_overlap", generated_tables)
    unbilled = [get_sku_key(row) for row in keys if row.presence == "usage_only"]
    assert_rows(
        [get_sku_key(row) for row in rows if row.key_role == "unbilled"], unbilled
    )


@pytest.mark.parametrize("held_out_label", ["Disk", "never seen"])
def test_held_out_labels_do_not_leak_into_category_model(spark, held_out_label):
    labels = [
        ("big disk", "Disk"),
        ("old disk", "Disk"),
        ("old disk", ""),
        ("fast link", "Network"),
    ]
    labels += [
        ("slow link", held_out_label),
        *[("mixed", "Disk"), ("mixed", "Network")] * 2,
        (None, ""),
    ]
    bill = [billed(sku, 1.0, category=category) for sku, category in labels]
    allocation = build_allocation(
        spark, bill, [used("new disk", "p1", None), used("mixed", "p1", 1.0)]
    )
    expected = [
        ("slow link", "test", held_out_label, "Network"),
        ("new disk", "unbilled", None, "Disk"),
    ]
    assert_rows(
        predict_usage_categories(allocation.bill, allocation.usage).drop(
            "provider", "confidence"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "bill, category, kg", [([], None, None), ([billed("", 8.0)], "compute", 8.0)]
)
def test_models_handle_zero_or_one_training_example(spark, bill, category, kg):
    allocation = build_allocation(
        spark, bill, [used("123", "p1", 0.5), used("", "p1", 0.25)]
    )
    assert (
        predict_usage_categories(allocation.bill, allocation.usage)
        .first()
        .predicted_category
        == category
    )
    assert estimate_unbilled_emissions(
        allocation.keys
    ).first().predicted_kg == pytest.approx(kg)


def compute_log_errors(
    examples: dict[str, tuple[float, float]], predictions: list
) -> tuple[float, float]:
    """Return held-out L2 errors in log kg for the model and a log-log linear fit to the other (share, kg) pairs."""
    test_predictions = {
        get_sku_key(row): row.predicted_kg
        for row in predictions
        if row.key_role == "test"
    }
    assert len(test_predictions) >= 100
    baseline = np.polyfit(
        *np.log(
            [point for key, point in examples.items() if key not in test_predictions]
        ).T,
        deg=1,
    )
    log_share, log_kg = np.log([examples[key] for key in test_predictions]).T
    return math.dist(np.log(list(test_predictions.values())), log_kg), math.dist(
        np.polyval(baseline, log_share), log_kg
    )


def test_emissions_model_is_comparable_to_linear_baseline(spark, generated_tables):
    keys = run_definition("bridge_key_overlap", generated_tables)
    predictions = estimates.unbilled_emissions_model(spark, generated_tables).collect()
    examples = {
        get_sku_key(row): (row.total_share, row.billed_kg)
        for row in keys
        if row.matched and row.billed_kg > 1e-6
    }
    model_error, baseline_error = compute_log_errors(examples, predictions)
    assert model_error <= 1.1 * baseline_error
    assert all(0 < row.predicted_kg < math.inf for row in predictions)
    unbilled = [
        (*get_sku_key(row), None)
        for row in keys
        if row.presence == "usage_only" and row.total_share > 0
    ]
    assert_rows(
        [
            (*get_sku_key(row), row.billed_kg)
            for row in predictions
            if row.key_role == "unbilled"
        ],
        unbilled,
    )


def test_emissions_model_learns_from_sku_description(spark):
    rng = Random(5)
    shares = {
        f"{rng.choice(['gpu', 'disk'])} {i}": rng.uniform(0.1, 1) for i in range(600)
    }
    examples = {
        ("a", sku): (share, share * (100 if "gpu" in sku else 1))
        for sku, share in shares.items()
    }
    bill = [billed(sku, kg) for (_, sku), (_, kg) in examples.items()]
    keys_df = build_allocation(
        spark, bill, [used(sku, "p1", share) for sku, share in shares.items()]
    ).keys
    model_error, baseline_error = compute_log_errors(
        examples, estimate_unbilled_emissions(keys_df).collect()
    )
    assert model_error < 0.2 * baseline_error


def test_segmentation_groups_identical_category_mixes_and_ignores_credits(spark):
    bill = [
        billed("disk", 9.0, category=""),
        billed("link", 5.0, category="net"),
        billed("refund", -3.0),
    ]
    usage = [
        ("disk", "p1", 0.1),
        ("disk", "p2", 0.8),
        ("refund", "p2", 0.5),
        ("link", "p3", 1.0),
        ("refund", "p4", 0.5),
    ]
    rows = sorted(
        project_segments(
            build_allocation(spark, bill, [used(*line) for line in usage])
        ).collect()
    )
    expected = [("p1", 1, 0), ("p2", 8, 0), ("p3", 5, 0)]
    assert_rows(
        [(row.project_id, row.positive_kg, row.distance) for row in rows], expected
    )
    assert rows[0].segment == rows[1].segment != rows[2].segment


def test_discovers_all_sku_families_regardless_of_size(spark):
    words = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnp", repeat=3)
    ]
    products = [" ".join(words[start : start + 3]) for start in range(0, 1503, 3)]
    lines = [
        billed(f"{product} #{size}X", 1.0)
        for product in products[:-1]
        for size in range(5)
    ]
    bill_df = clean_bill(
        create_raw_bill_df(
            spark, [*lines, billed(products[-1], 1e6), billed("8086", 9.0)]
        )
    )
    families_df = discover_sku_families(bill_df, []).select("family", "skus")
    assert_rows(
        families_df,
        [(products[-1], 1), ("8086", 1), *((product, 5) for product in products[:-1])],
        ordered=True,
    )


def test_models_handle_high_cardinality_categories(spark):
    names = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnp", repeat=3)
    ]
    bill = [billed(name, 1.0, category=name.upper()) for name in names]
    allocation = build_allocation(
        spark, bill, [used("bbb", "p1", 0.5), used("new ppp", "p2", 0.5)]
    )
    assert_rows(project_segments(allocation), [("p1", 1, 0, 0)])
    unbilled_df = predict_usage_categories(allocation.bill, allocation.usage).filter(
        "key_role = 'unbilled'"
    )
    assert_rows(unbilled_df.select("sku", "predicted_category"), [("new ppp", "PPP")])


def test_sku_family_totals_reconcile_with_bill(spark, tables):
    kg_by_row = {
        line.bill_row: line.emissions_kg or 0
        for line in run_definition("clean_bill", tables)
    }
    uncovered_rows = kg_by_row.keys() - {
        hit.bill_row for hit in run_definition("lever_hits", tables)
    }
    expected = (
        len(kg_by_row),
        sum(kg_by_row.values()),
        sum(kg_by_row[row] for row in uncovered_rows),
    )
    families_df = estimates.sku_family_discovery(spark, tables)
    assert_rows(
        families_df.groupBy().sum("bill_lines", "billed_kg", "uncovered_kg"), [expected]
    )
