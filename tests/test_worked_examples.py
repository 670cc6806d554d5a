"""Test queries against hand-calculated results for each boundary, since reference SQL could share a logic error."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from carbon_ledger.queries.catalog import discover_queries
from tests.support.compare import assert_rows, collect_rows
from tests.support.samples import EXAMPLE_BILL, EXAMPLE_USAGE
from tests.support.tables import billed, hour, used, write_tables

QUERIES = discover_queries()

MICROSECOND = 1 / 3.6e9
EU, US, ADMIN, EDGE, AP = (
    f"{name}.example.net" for name in ("eu", "us", "admin", "edge", "ap")
)
TRANSFER = "Data Transfer Out"
LARGE = "i3.4xlarge hour"
SNAPSHOT = "Snapshot data transfer out"
DISK_KEY = billed("disk", None)[:4]


def revision(
    revision_id: int,
    row: tuple,
    revised_hour: float,
    delay: float = 0,
    change: str = "upsert",
) -> tuple:
    return revision_id, change, *row, hour(revised_hour), hour(revised_hour + delay)


def build_tables_with_distinct_keys(
    region: str, *emissions_kg: float
) -> dict[str, list]:
    """Build bill and usage rows with one key and one project per emissions value, reusing `region` as the provider."""
    return {
        "bill": [
            billed(str(index), float(kg), region)
            for index, kg in enumerate(emissions_kg)
        ],
        "usage": [
            used(str(index), f"p{index}", 1.0, region, region)
            for index in range(len(emissions_kg))
        ],
    }


def together(*datasets: dict[str, list]) -> dict[str, list]:
    return {
        name: [row for dataset in datasets for row in dataset[name]]
        for name in datasets[0]
    }


WORKED_TABLES = {
    "bill": EXAMPLE_BILL,
    "usage": EXAMPLE_USAGE,
    "lever_rules": [
        ("transfer", "literal", "transfer OUT", 0.1),
        ("out", "regex", "^data.*out", 0.1),
        ("hour", "literal", "hour", 0.2),
    ],
}

# The disk bill key gets two upserts with the same timestamp, a delete and a reinsert. Provider b has no revisions.
CORRECTED_TABLES = {
    "bill": [billed("disk", 1.0), billed("disk", 2.0), billed("link", 50.0, "b")],
    "usage": [
        used("disk", "p1", 0.1),
        used("disk", "p1", 0.2, region="us"),
        used("disk", "p2", 0.3),
        used("disk", "p3", 0.4),
    ],
    "bill_revisions": [
        revision(7, billed("disk", 10.0), 0, delay=24),
        revision(6, billed("disk", 99.0), 0, delay=24 + MICROSECOND),
        *[revision(2, billed("disk", None), 24, delay=-MICROSECOND, change="delete")]
        * 2,
        revision(1, billed(" disk", 4.0), 100),
    ],
    "usage_revisions": [
        revision(1, used("disk", "p1", 0.9), -MICROSECOND),
        revision(2, used("disk", "p1", None), 1, change="delete"),
        revision(3, used("disk", "p1", 0.5), 72),
        revision(4, used("disk", "p2", 0.6), 72 + MICROSECOND),
        revision(5, used("disk", "p2", None), 72 + MICROSECOND, change="delete"),
    ],
}


class Example(NamedTuple):
    tables: dict[str, list]
    rows: list[tuple]
    where: str = "true"


EXAMPLES = {
    "emissions_cube": Example(
        WORKED_TABLES,
        [
            (7, "a", None, None, None, 460, 8, 3),
            (7, "b", None, None, None, 0, 1, 1),
            (15, *[None] * 4, 460, 9, 4),
        ],
        where="rollup_level IN (7, 15)",
    ),
    "ambiguous_bill_keys": Example(
        WORKED_TABLES, [("a", TRANSFER, 2, 2, 1, 0, 160), ("a", LARGE, 2, 1, 2, 0, 300)]
    ),
    "whitespace_near_duplicates": Example(
        WORKED_TABLES, [("b", SNAPSHOT, "unknown", "storage", 2, 2, 5, 60)]
    ),
    # Sampling points are 600 g apart: 300 g, 900 g, and so on.
    "bill_audit_sample": Example(
        WORKED_TABLES,
        [
            (row, EXAMPLE_BILL[row - 1][4], hits, 0.6 * hits)
            for row, hits in enumerate([167, 100, 333, 133, 67, 33], 1)
        ],
        where="bill_row < 8",
    ),
    "portfolio_mart": Example(WORKED_TABLES, [(600, 460, 140, 460 / 600, 140 / 600)]),
    "growth_mart": Example(WORKED_TABLES, [(6, 7, 600, 100, 600 / 7)]),
    "region_intensity_mart": Example(
        {
            "bill": [billed("disk", 8.0)],
            "usage": [
                used("disk", "p1", 0.25, region=region) for region in ("eu", None)
            ],
        },
        [("eu", 0.25, 0.25, 4, 1, 16), (None, 0.25, 0, None, 0, None)],
    ),
    # In log2, the median is 2.5 and the median absolute deviation (MAD) is 1.5. "equal" has zero MAD, so no scores.
    "sku_intensity_outliers": Example(
        together(
            build_tables_with_distinct_keys("even", 1, 2, 4, 8, 16, 2**20),
            build_tables_with_distinct_keys("equal", 1, 1, 1, 2**20),
        ),
        [("even", "5", 2**20, 2**20, 17.5 / (1.4826 * 1.5))],
    ),
    "multi_region_projects": Example(
        {
            "usage": [
                used("x", "p1", math.nan, region="us"),
                *[used("x", "p1", 0.25)] * 2,
                used("x", "p2", 0.5),
            ]
        },
        [("p1", "us", 2, 1, 0, True), ("p1", "eu", 2, 2, 0.5, False)],
    ),
    "null_policy_parity": Example(
        {
            "bill": [billed(None, 1.0), billed("", 2.0)],
            "usage": [used(None, "p1", 0.5), used(" ", "p2", 0.5)],
        },
        [("a", "", 2, 1, 4, 1, 3, 2)],
    ),
    "match_rule_sensitivity": Example(
        {
            "bill": [
                billed("same", 1.0),
                billed("a  b", 2.0),
                billed("Über", 4.0),
                billed("moved", 9.0),
            ],
            "usage": [
                *(used(sku, sku, 0.1) for sku in ("same", "a\tb", "über")),
                used("moved", "p4", 0.1, "b"),
            ],
        },
        [
            ("exact", 1, 1, 1, 1 / 16, 1),
            ("collapse_space", 2, 2, 3, 3 / 16, 2),
            ("ignore_case", 3, 3, 7, 7 / 16, 3),
            ("sku_only", 2, 2, 10, 10 / 16, 2),
        ],
    ),
    "bill_revision_history": Example(
        CORRECTED_TABLES,
        [
            (*DISK_KEY, 1, None, 3, None, hour(0)),
            (*DISK_KEY, 2, 7, 10, hour(0), hour(24)),
            (*DISK_KEY, 3, 1, 4, hour(100), None),
        ],
        where="provider = 'a'",
    ),
    "restated_bill_timeline": Example(
        CORRECTED_TABLES,
        [
            ("a", date(2025, 4, 1), 1, 1, 7, 10),
            ("a", date(2025, 4, 2), 0, 1, -10, 0),
            ("a", date(2025, 4, 5), 1, 0, 4, 4),
            *(("b", date(2025, 4, day), 0, 0, 0, 50) for day in (1, 2, 5)),
        ],
    ),
    "usage_revision_merge": Example(
        CORRECTED_TABLES,
        [
            ("revision", 3, *used("disk", "p1", 0.5)),
            ("source", 4, *used("disk", "p3", 0.4)),
        ],
    ),
    "stream_revision_activity": Example(
        CORRECTED_TABLES,
        [
            ("bill", "a", date(2025, 4, 1), 2, 0, 1, 86_400),
            ("bill", "a", date(2025, 4, 2), 1, 1, 0, -1),
            ("bill", "a", date(2025, 4, 5), 1, 0, 0, 0),
        ],
        where="feed = 'bill'",
    ),
    "stream_usage_follow_up": Example(
        CORRECTED_TABLES,
        [
            (1, "a", "disk", hour(100), 0, None),
            *((rev_id, "a", "disk", hour(0), 1, hour(72)) for rev_id in (6, 7)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_query(name: str, data_dir: str) -> list[tuple]:
        return collect_rows(QUERIES[name](spark, data_dir).filter(EXAMPLES[name].where))

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name].tables)
        for name in names
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_rows(results[name].result(), EXAMPLES[name].rows)


def test_timeline_last_day_total_matches_revised_bill(spark, generated_tables):
    daily_totals_df = (
        QUERIES["restated_bill_timeline"](spark, generated_tables)
        .groupBy("day")
        .sum("billed_kg")
    )
    revised_total_df = (
        QUERIES["bill_revision_merge"](spark, generated_tables)
        .groupBy()
        .sum("emissions_kg")
    )
    assert max(daily_totals_df.collect())[1] == pytest.approx(
        revised_total_df.first()[0]
    )
