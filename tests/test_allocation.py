"""Unit tests for the individual allocation rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_ledger import ReconciliationError
from carbon_ledger.operators.allocation import stage_and_allocate
from carbon_ledger.operators.audit import aggregate_bill_by_grain, profile_bill
from carbon_ledger.operators.projects import (
    compute_project_chargeback,
    project_hotspots,
    project_match_flag,
)
from carbon_ledger.operators.reconciliation import (
    key_reconciliation,
    reconcile,
    require_reconciled,
)
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.samples import UNRECONCILED_BILL, UNRECONCILED_USAGE
from tests.support.tables import (
    build_allocation,
    billed,
    create_raw_bill_df,
    create_raw_usage_df,
    used,
)


def get_allocated_kg_by_project(allocation):
    return allocation.allocated_by("project_id").select("project_id", "allocated_kg")


def test_negative_share_over_allocates_and_fails_reconciliation(spark):
    allocation = build_allocation(spark, UNRECONCILED_BILL, UNRECONCILED_USAGE)
    assert_rows(get_allocated_kg_by_project(allocation), [("p1", 200.0)])
    assert_rows(
        key_reconciliation(allocation.keys),
        [("a", "disk", 100.0, 200.0, 0.0, 1, False)],
    )
    with pytest.raises(ReconciliationError, match="200.0 kg allocated"):
        require_reconciled(allocation)


def test_shares_summing_to_zero_leave_bill_line_as_overhead(spark):
    allocation = build_allocation(
        spark,
        [billed("disk", 100.0)],
        [used("disk", "p1", 0.25), used("disk", "p2", -0.25)],
    )
    assert_rows(
        reconcile(allocation.keys, allocation.projects), [(100.0, 0.0, 100.0, True)]
    )


def test_null_join_keys_match_in_analysis_but_not_in_warehouse(spark):
    bill = [billed("disk", 1.0, provider=None)]
    usage = [used("disk", "p1", 1.0, provider=None)]
    assert build_allocation(spark, bill, usage).overhead().count() == 0
    assert (
        stage_and_allocate(
            create_raw_bill_df(spark, bill), create_raw_usage_df(spark, usage)
        )
        .overhead()
        .count()
        == 1
    )


def test_join_ignores_only_leading_and_trailing_whitespace(spark):
    sku_variants = {
        "padded": "\tbig disk\N{NO-BREAK SPACE}",
        "cased": "Big disk",
        "spaced": "big  disk",
    }
    usage = [used(sku, project, 1.0) for project, sku in sku_variants.items()]
    assert_rows(
        get_allocated_kg_by_project(
            build_allocation(spark, [billed("big disk", 8.0)], usage)
        ),
        [("padded", 8.0)],
    )


def test_composite_keys_containing_separator_do_not_collide(spark):
    allocation = build_allocation(
        spark,
        [billed("c", 1.0, provider="a || b")],
        [used("b || c", "p1", 1.0, provider="a")],
    )
    assert allocation.matched_usage().count() == 0


def test_null_emissions_still_produce_allocation_row(spark):
    allocation = build_allocation(
        spark, [billed("disk", None)], [used("disk", "p1", 1.0)]
    )
    assert_rows(
        allocation.facts().select("project_id", "allocated_emissions_kgco2"),
        [("p1", None)],
    )
    assert_rows(get_allocated_kg_by_project(allocation), [("p1", 0.0)])


def test_ties_break_by_project_id_string_and_region_comes_from_first_line(spark):
    usage = [
        used("disk", "9", 1.0, region="us"),
        used("disk", "9", 1.0),
        used("disk", "10", 1.0),
    ]
    projects_df = build_allocation(spark, [billed("disk", 3.0)], usage).projects
    expected = [
        ("10", "eu", 1.0, 1, 1 / 3),
        ("9", "eu", 1.0, 2, 2 / 3),
        ("9", "us", 1.0, 3, 1.0),
    ]
    assert_rows(project_hotspots(projects_df), expected)
    assert_rows(
        project_match_flag(projects_df),
        [("9", 2.0, True, "us"), ("10", 1.0, True, "eu")],
    )


def test_chargeback_uses_largest_remainder_rounding(spark):
    bill = [billed("disk", 0.002), billed("refund", -0.0013)]
    usage = [
        *(used("disk", f"p{i}", 0.2) for i in range(5)),
        used("refund", "debtor", 1.0),
    ]
    chargeback_df = compute_project_chargeback(
        build_allocation(spark, bill, usage)
    ).select("project_id", "grams")
    assert_rows(
        chargeback_df,
        [("debtor", -1), ("p0", 1), ("p1", 1), ("p2", 0), ("p3", 0), ("p4", 0)],
    )


def test_micro_rows_include_zeros_and_credits(spark):
    bill_df = create_raw_bill_df(
        spark, [billed("disk", kg) for kg in (-1.0, 0.0, 1e-6, 2e-6, None)]
    )
    assert_rows(
        profile_bill(aggregate_bill_by_grain(bill_df)).drop("bill_total_kg"), [(1, 3)]
    )


skus = st.sampled_from("wxyz")
bill_lines = st.builds(billed, skus, st.none() | st.floats(0, 1e6))
usage_lines = st.builds(
    used, skus, st.sampled_from("pqr"), st.just(0.0) | st.floats(1e-9, 1)
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(bill_lines, min_size=3),
    st.lists(usage_lines, min_size=3),
    st.floats(1e-3, 1e3),
)
def test_totals_match_brute_force_regardless_of_row_order_and_share_scale(
    spark, bill, usage, scale_factor
):
    expected, _ = brute_force.allocate(bill, usage)
    allocation = build_allocation(
        spark, bill[::-1], [(*line[:4], line[4] * scale_factor) for line in usage[::-1]]
    )
    assert_rows(
        get_allocated_kg_by_project(allocation),
        [(project, kg) for (project, _), kg in expected.items()],
    )
    require_reconciled(allocation)
