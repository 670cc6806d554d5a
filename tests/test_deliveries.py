"""Test the workbook and CSV export queries against a brute-force reference implementation."""

import re
from collections import Counter

from carbon_ledger.queries import deliveries, streams
from tests.support import brute_force
from tests.support.brute_force import (
    DeliveredFile,
    allocate,
    read_exports,
    read_workbooks,
    total,
)
from tests.support.compare import assert_rows


def accepted(files: list[DeliveredFile]) -> list[DeliveredFile]:
    return [file for file in files if file.status == "ok"]


def lines_of(files: list[DeliveredFile], sheet: str) -> list[tuple]:
    lines_by_path = {file.path: file.lines.get(sheet, {}) for file in accepted(files)}
    return [
        (path, row_num, *line)
        for path, lines in lines_by_path.items()
        for row_num, line in lines.items()
    ]


def get_latest_exports(
    tables: str, workbook: DeliveredFile
) -> dict[str, DeliveredFile]:
    exports = (
        file
        for file in read_exports(tables)
        if file.row["workbook_path"] == workbook.path
    )
    return {
        file.row["sheet_name"]: file
        for file in exports
        if file.row["sheet_name"] in brute_force.HEADERS
    }


def get_project_ids(keys) -> set[str]:
    return {project for project, _ in keys}


def is_negligible(kg: float, bill: list[tuple]) -> bool:
    return abs(kg) <= 1e-9 * max(1, sum(abs(line[4] or 0) for line in bill))


def test_workbook_validation(spark, tables):
    expected = []
    for file in read_workbooks(tables):
        line_counts = [len(rows) for rows in file.lines.values()] or [None, None]
        expected.append(
            (file.path, file.status, file.missing, file.bad_cells, *line_counts)
        )
    assert_rows(deliveries.workbook_validation(spark, tables), expected)


def test_export_validation(spark, tables):
    expected = [
        (
            file.path,
            file.status,
            file.missing,
            file.bad_cells,
            next(map(len, file.lines.values()), None),
        )
        for file in read_exports(tables)
    ]
    assert_rows(deliveries.csv_export_validation(spark, tables), expected)


def test_workbook_ingest(spark, tables):
    assert_rows(
        deliveries.workbook_bill_ingest(spark, tables),
        lines_of(read_workbooks(tables), "SKUs"),
    )
    assert_rows(
        deliveries.workbook_usage_ingest(spark, tables),
        lines_of(read_workbooks(tables), "Projects"),
    )


def test_export_ingest(spark, tables):
    assert_rows(
        deliveries.csv_bill_ingest(spark, tables),
        lines_of(read_exports(tables), "SKUs"),
    )
    assert_rows(
        deliveries.csv_usage_ingest(spark, tables),
        lines_of(read_exports(tables), "Projects"),
    )


def test_cross_check(spark, tables):
    expected = []
    for workbook in accepted(read_workbooks(tables)):
        exports = get_latest_exports(tables, workbook)
        if all(export.status == "ok" for export in exports.values()):
            row = [
                workbook.path,
                total(workbook.sheet("SKUs")),
                total(workbook.sheet("Projects")),
            ]
            for sheet in brute_force.HEADERS:
                csv_total = (
                    total(exports[sheet].sheet(sheet)) if sheet in exports else None
                )
                row += [
                    csv_total,
                    (
                        None
                        if csv_total is None
                        else round(csv_total - total(workbook.sheet(sheet)), 6)
                    ),
                ]
            expected.append(row)
    assert_rows(deliveries.source_cross_check(spark, tables), expected)


def test_rounding_impact(spark, tables):
    workbooks = {
        workbook.path: workbook for workbook in accepted(read_workbooks(tables))
    }
    expected = []
    for export in accepted(read_exports(tables)):
        if export.row["sheet_name"] == "Projects" and (
            workbook := workbooks.get(export.row["workbook_path"])
        ):
            exact, exact_kg = allocate(
                workbook.sheet("SKUs"), workbook.sheet("Projects")
            )
            rounded, rounded_kg = allocate(
                workbook.sheet("SKUs"), export.sheet("Projects")
            )
            before = get_project_ids(exact)
            after = get_project_ids(rounded)
            expected.append(
                (
                    export.path,
                    workbook.path,
                    exact_kg,
                    rounded_kg,
                    len(before),
                    len(after),
                    len(before - after),
                )
            )
    assert any(row[-1] for row in expected)
    assert_rows(deliveries.csv_rounding_impact(spark, tables), expected)


def test_health_checks(spark, tables):
    expected = []
    for workbook in accepted(read_workbooks(tables)):
        bill, usage = workbook.sheet("SKUs"), workbook.sheet("Projects")
        projects, matched_kg = allocate(bill, usage)
        surplus_kg = sum(projects.values()) - matched_kg
        max_regions = max(
            Counter(project for project, _ in {line[2:4] for line in usage}).values(),
            default=0,
        )
        duplicate_count = len(bill) - len(
            {tuple(" ".join(text.split()) for text in line[:4]) for line in bill}
        )
        expected += [
            (
                workbook.path,
                "allocation_adds_up",
                total(bill) + surplus_kg,
                total(bill),
                is_negligible(surplus_kg, bill),
            ),
            (
                workbook.path,
                "shares_sum_to_one",
                total(usage),
                1,
                abs(total(usage) - 1) <= 1e-6,
            ),
            (workbook.path, "one_region_per_project", max_regions, 1, max_regions <= 1),
            (
                workbook.path,
                "no_repeated_lines",
                duplicate_count,
                0,
                duplicate_count == 0,
            ),
        ]
    assert len({(row[1], row[4]) for row in expected}) >= 7
    assert_rows(deliveries.workbook_health_checks(spark, tables), expected)


def test_intake_stream(spark, tables):
    expected = brute_force.compute_monthly_project_totals(read_workbooks(tables))
    assert_rows(streams.stream_workbook_intake(spark, tables), expected)


def compute_expected_outcome(tables: str, workbook: DeliveredFile) -> tuple:
    if workbook.status != "ok":
        return workbook.status, *[None] * 6
    if any(
        export.status != "ok"
        for export in get_latest_exports(tables, workbook).values()
    ):
        return "bad_export", *[None] * 6
    bill = workbook.sheet("SKUs")
    usage = workbook.sheet("Projects")
    projects, matched_kg = allocate(bill, usage)
    allocated_kg = sum(projects.values())
    if not is_negligible(allocated_kg - matched_kg, bill):
        return "unreconciled", *[None] * 6
    top_ten_share = (
        sum(sorted(projects.values())[-10:]) / allocated_kg if allocated_kg else None
    )
    project_counts = len({line[2] for line in usage}), len(get_project_ids(projects))
    return (
        "ok",
        total(bill),
        allocated_kg,
        total(bill) - matched_kg,
        *project_counts,
        top_ten_share,
    )


def test_analysis_run(spark, tables):
    expected = [
        (workbook.path, *compute_expected_outcome(tables, workbook))
        for workbook in read_workbooks(tables)
    ]
    assert {"ok", "bad_export", "unreconciled"} < {row[1] for row in expected}
    assert_rows(deliveries.workbook_analysis_run(spark, tables), expected)


def get_valid_workbooks(tables: str) -> list[DeliveredFile]:
    return [
        workbook
        for workbook in read_workbooks(tables)
        if compute_expected_outcome(tables, workbook)[0] == "ok"
    ]


def sum_by_key(pairs) -> dict:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value or 0.0
    return totals


def test_overhead_export(spark, tables):
    expected = []
    for workbook in get_valid_workbooks(tables):
        weights = sum_by_key((line[:2], line[4]) for line in workbook.sheet("Projects"))
        unmatched = (
            (row_num, line)
            for row_num, line in workbook.lines["SKUs"].items()
            if weights[line[:2]] <= 0
        )
        expected += [
            (workbook.path, row_num, *line, weights.get(line[:2]), "shared_overhead")
            for row_num, line in unmatched
        ]
    assert_rows(
        deliveries.workbook_overhead_export(spark, tables).drop(
            "extra_headers", "extra_values"
        ),
        expected,
    )


def compute_chart_bars(bill: list[tuple], usage: list[tuple]) -> dict[str, list[tuple]]:
    def sort_by_value_desc(amounts: dict) -> list[tuple]:
        return sorted(amounts.items(), key=lambda item: (-item[1], item[0]))

    def compute_footprint_pct(column_index: int) -> list[tuple]:
        totals = sort_by_value_desc(
            sum_by_key((line[column_index], line[4]) for line in bill)
        )
        return [
            (name, 100 * kg / total(bill) if total(bill) else None)
            for name, kg in totals
        ]

    def shorten_region(region: str) -> str:
        return (
            region.removesuffix(".hosting.example")
            if region.endswith(".hosting.example")
            else region.split(".")[0]
        )

    allocated = allocate(bill, usage)[0]
    num_projects = len({line[2] for line in usage})
    tonnes = total(bill) / 1000
    weights = sum_by_key((line[:2], line[4]) for line in usage)
    billed_keys = {line[:2] for line in bill}
    shares = sum_by_key(
        (line[3], line[4])
        for line in usage
        if line[:2] in billed_keys and weights[line[:2]] > 0
    )
    customer_regions = [
        name for name in shares if not re.search("(?is)admin|vpn.internal", name)
    ]
    shares = {name: shares[name] for name in customer_regions if shares[name] >= 0.05}
    kg = sum_by_key(
        (region, amount)
        for (_, region), amount in allocated.items()
        if region in shares
    )
    intensity = {
        name: kg[name] / share * sum(shares.values()) / kg.total()
        for name, share in shares.items()
        if kg.total()
    }
    ranking = sort_by_value_desc(
        {name: round(value, 9) for name, value in intensity.items()}
    )
    top_projects = sort_by_value_desc(allocated)[:10]
    bands = ["low", "elevated", "high"]
    return {
        "usage_footprint": compute_footprint_pct(3),
        "product_footprint": compute_footprint_pct(2),
        "funnel": [
            ("All projects in source", num_projects),
            (
                "Projects with >0% share",
                len({line[2] for line in usage if (line[4] or 0) > 0}),
            ),
            ("Projects in exact mapped subset", len(get_project_ids(allocated))),
        ],
        "top_projects": [
            (f"{project} ({shorten_region(region)})", amount / 1000)
            for (project, region), amount in top_projects
        ],
        "region_ranking": [
            (shorten_region(name), intensity[name], bands[(value >= 1) + (value > 1.5)])
            for name, value in ranking
        ],
        "growth": [
            ("Current", tonnes),
            (
                "+20% projects BAU",
                (
                    tonnes * round(1.2 * num_projects) / num_projects
                    if num_projects
                    else None
                ),
            ),
            ("Flat-emissions target", tonnes),
            ("Stretch (-10% abs.)", 0.9 * tonnes),
        ],
    }


def test_chart_data(spark, tables):
    expected = [
        (workbook.path, report, position, *bar, None)[:6]
        for workbook in get_valid_workbooks(tables)
        for report, bars in compute_chart_bars(
            workbook.sheet("SKUs"), workbook.sheet("Projects")
        ).items()
        for position, bar in enumerate(bars, start=1)
    ]
    assert_rows(deliveries.workbook_chart_data(spark, tables), expected)
