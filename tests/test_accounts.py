"""Tests that monthly account reports match a brute-force reference computed from the workbooks."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from carbon_ledger import RawTables
from carbon_ledger.jobs.annual_close import close_years
from carbon_ledger.operators.accounts import delivery_gaps
from carbon_ledger.queries import accounts
from carbon_ledger.sources.workbooks import Workbooks
from tests.support.brute_force import (
    DeliveredFile,
    allocate,
    get_latest_valid_workbooks,
    read_workbooks,
    total,
)
from tests.support.compare import assert_rows
from tests.support.files import build_standard_workbook
from tests.support.samples import UNRECONCILED_BILL, UNRECONCILED_USAGE
from tests.support.tables import billed, hour, used, write_tables


def previous_month(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)


def group_files_by_month(data_dir: str) -> dict[tuple, list[DeliveredFile]]:
    files_by_month = defaultdict(list)
    for file in read_workbooks(data_dir):
        files_by_month[file.row["billing_account"], file.row["billing_month"]].append(
            file
        )
    return {
        account_month: files
        for account_month, files in files_by_month.items()
        if None not in account_month
    }


def sum_by_key(amounts: list[tuple]) -> Counter:
    totals = Counter()
    for key, kg in amounts:
        totals[key] += kg or 0.0
    return totals


def test_monthly_trend(spark, tables):
    workbooks = get_latest_valid_workbooks(read_workbooks(tables))
    billed_kg = {
        account_month: total(file.sheet("SKUs"))
        for account_month, file in workbooks.items()
    }
    expected = []
    for (account, month), file in workbooks.items():
        kg = billed_kg[account, month]
        project_count = len({line[2] for line in file.sheet("Projects")})
        _, matched_kg = allocate(file.sheet("SKUs"), file.sheet("Projects"))
        previous_kg = billed_kg.get((account, previous_month(month)))
        on_target = kg <= billed_kg[min(key for key in billed_kg if key[0] == account)]
        kg_per_project = kg / project_count if project_count else None
        expected.append(
            (
                account,
                month,
                file.path,
                kg,
                matched_kg,
                project_count,
                kg_per_project,
                previous_kg,
                on_target,
            )
        )
    assert_rows(accounts.account_monthly_trend(spark, tables), expected)


def test_change_drivers(spark, tables):
    workbooks = get_latest_valid_workbooks(read_workbooks(tables))
    bills = {
        account_month: sum_by_key([(line[:2], line[4]) for line in file.sheet("SKUs")])
        for account_month, file in workbooks.items()
    }
    expected = []
    for (account, month), current in bills.items():
        if (previous := bills.get((account, previous_month(month)))) is not None:
            deltas = {
                key: current[key] - previous[key]
                for key in sorted({*previous, *current})
            }
            common_key_deltas = [
                deltas[key] for key in previous.keys() & current.keys()
            ]
            breakdown = (
                sum(deltas[key] for key in current.keys() - previous.keys()),
                sum(deltas[key] for key in previous.keys() - current.keys()),
                sum(delta for delta in common_key_deltas if delta > 0),
                sum(delta for delta in common_key_deltas if delta < 0),
            )
            top_key = max(
                deltas, key=lambda key: abs(deltas[key]), default=(None, None)
            )
            expected.append(
                (
                    account,
                    month,
                    sum(breakdown),
                    *breakdown,
                    *top_key,
                    deltas.get(top_key),
                )
            )
    assert expected
    assert_rows(accounts.monthly_change_drivers(spark, tables), expected)


def test_change_drivers_match_hand_computed_example(spark, tmp_path):
    bills = [
        {"old": 4.0, "up": 1.0, "down": 9.0},
        {"new": 2.0, "up": 6.0, "down": 8.0},
        {},
        {},
    ]
    files = [
        (
            f"{month}.xlsx",
            "x",
            date(2024, month, 1),
            hour(0),
            build_standard_workbook([billed(*line) for line in bill.items()], []),
        )
        for month, bill in enumerate(bills, start=1)
    ]
    expected = [
        ("x", date(2024, 2, 1), 2, 2, -4, 5, -1, "a", "up", 5),
        ("x", date(2024, 3, 1), -16, 0, -16, 0, 0, "a", "down", -8),
        ("x", date(2024, 4, 1), 0, 0, 0, 0, 0, None, None, None),
    ]
    assert_rows(
        accounts.monthly_change_drivers(
            spark, write_tables(tmp_path, workbook_files=files)
        ),
        expected,
    )


def test_correction_impact(spark, tables):
    def get_allocated_kg_by_project(file: DeliveredFile) -> Counter:
        allocated_kg, _ = allocate(file.sheet("SKUs"), file.sheet("Projects"))
        return sum_by_key([(project, kg) for (project, _), kg in allocated_kg.items()])

    expected = []
    for account_month, files in group_files_by_month(tables).items():
        if len(versions := [file for file in files if file.status == "ok"][-2:]) == 2:
            paths, (before, after) = (versions[1].path, versions[0].path), map(
                get_allocated_kg_by_project, versions
            )
            for project in {*before, *after}:
                status = (
                    "new"
                    if project not in before
                    else "changed" if project in after else "dropped"
                )
                if status != "changed" or abs(after[project] - before[project]) > 1e-6:
                    expected.append(
                        (
                            *account_month,
                            *paths,
                            project,
                            before.get(project),
                            after.get(project),
                            status,
                        )
                    )
    assert expected
    assert_rows(accounts.workbook_correction_impact(spark, tables), expected)


def test_delivery_gaps(spark, tables):
    files_by_month = group_files_by_month(tables)
    expected = []
    for account in {account for account, _ in files_by_month}:
        delivered_months = sorted(
            month
            for billing_account, month in files_by_month
            if billing_account == account
        )
        month = max(month for _, month in files_by_month)
        while month >= delivered_months[0]:
            files = files_by_month.get((account, month), [])
            if not any(file.status == "ok" for file in files):
                expected.append(
                    (account, month, len(files), month > delivered_months[-1])
                )
            month = previous_month(month)
    assert expected
    assert_rows(accounts.delivery_gaps(spark, tables), expected)


def test_delivery_gaps_extend_through_cutoff_when_account_stops_delivering(
    spark, tmp_path
):
    files = [
        ("1", "x", date(2024, 11, 1), hour(0), build_standard_workbook([], [])),
        ("2", "x", date(2024, 12, 1), hour(0), b""),
    ]
    workbooks = Workbooks.load(
        RawTables(spark, write_tables(tmp_path, workbook_files=files)).workbook_files()
    )
    expected = [
        ("x", date(2024, 12, 1), 1, False),
        ("x", date(2025, 1, 1), 0, True),
        ("x", date(2025, 2, 1), 0, True),
    ]
    assert_rows(delivery_gaps(workbooks, through=date(2025, 2, 14)), expected)
    assert_rows(delivery_gaps(workbooks, through=date(2024, 11, 30)), [])


def test_annual_close(spark, tables):
    monthly_kg = defaultdict(list)
    annual_billed_kg = Counter()
    for (account, month), file in get_latest_valid_workbooks(
        read_workbooks(tables)
    ).items():
        bill = file.sheet("SKUs")
        allocated_kg, matched_kg = allocate(bill, file.sheet("Projects"))
        if abs(sum(allocated_kg.values()) - matched_kg) <= 1e-9 * max(
            1, sum(abs(line[4] or 0) for line in bill)
        ):
            annual_billed_kg[account, month.year] += total(bill)
            monthly_kg[account, month.year, "shared_overhead", ""].append(
                total(bill) - matched_kg
            )
            for project, kg in sum_by_key(
                [(project, kg) for (project, _), kg in allocated_kg.items()]
            ).items():
                monthly_kg[account, month.year, "project", project].append(kg)
    expected = [
        (
            *key,
            sum(kg),
            len(kg),
            sum(kg) / annual_billed_kg[key[:2]] if annual_billed_kg[key[:2]] else None,
        )
        for key, kg in monthly_kg.items()
    ]
    assert_rows(accounts.annual_footprint_close(spark, tables), expected)


def test_unreconciled_correction_removes_month_from_closed_year(spark, tmp_path):
    valid_workbook = build_standard_workbook(
        [billed("disk", 6.0), billed("idle", 2.0)], [used("disk", "p1", 1.0)]
    )
    files = [
        ("dec", "x", date(2024, 12, 1), hour(0), valid_workbook),
        ("jan", "x", date(2025, 1, 1), hour(0), valid_workbook),
    ]
    unreconciled_workbook = build_standard_workbook(
        UNRECONCILED_BILL, UNRECONCILED_USAGE
    )
    late_files = [
        ("fix", "x", date(2024, 12, 1), hour(1), unreconciled_workbook),
        ("bad", None, None, hour(1), b""),
    ]
    for delivered_files in (files, [*files, *late_files]):
        tables = RawTables(
            spark,
            write_tables(
                tmp_path / str(len(delivered_files)), workbook_files=delivered_files
            ),
        )
        footprints_df = close_years(tables.workbook_files(), str(tmp_path))
    assert_rows(
        footprints_df,
        [
            ("x", 2025, "project", "p1", 6, 1, 0.75),
            ("x", 2025, "shared_overhead", "", 2, 1, 0.25),
        ],
    )
    assert [path.name for path in tmp_path.glob("annual_footprints/*=*")] == [
        "billing_year=2025"
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/counted_months").select("file_path"), [("jan",)]
    )
    excluded_df = spark.read.parquet(f"{tmp_path}/excluded_workbooks").select(
        "file_path", "status"
    )
    assert_rows(excluded_df, [("fix", "unreconciled"), ("bad", "unreadable")])
