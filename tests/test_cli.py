"""Test that each CLI command runs its job and reports validation failures through the exit code."""

import json
from pathlib import Path

import pytest

from carbon_ledger import RawTables
from carbon_ledger.cli import main
from carbon_ledger.schema import LAYOUTS
from carbon_ledger.sources.tables import create_database
from tests.support.files import (
    BILL_HEADER,
    USAGE_HEADER,
    csv_text,
    build_standard_workbook,
)
from tests.support.samples import (
    UNRECONCILED_BILL,
    UNRECONCILED_USAGE,
    EXAMPLE_BILL,
    EXAMPLE_USAGE,
)
from tests.support.tables import create_raw_bill_df, write_tables

pytestmark = pytest.mark.usefixtures("spark")

SOURCE_ARGS = (
    "--bill {tables}/bill_skus.parquet --usage {tables}/project_sku_usage.parquet"
)


def run(*args: str) -> int:
    return main(" ".join(args).split())


def text_of(output: Path) -> str:
    return "".join(part_file.read_text() for part_file in sorted(output.glob("part-*")))


@pytest.mark.parametrize(
    "command, output",
    [
        (f"issue-statements {SOURCE_ARGS} --output", "project_statements.json"),
        (f"quarantine-lines {SOURCE_ARGS} --output", "usage_passed"),
        ("restate --tables {tables} --output", "project_totals"),
        ("bill-history --tables {tables} --output", "bill_history"),
    ],
)
def test_table_commands_write_outputs(worked_example, tmp_path, command, output):
    assert run(command.format(tables=worked_example), str(tmp_path)) == 0
    assert (tmp_path / output).exists()


@pytest.mark.parametrize(
    "command",
    [
        f"analyze {SOURCE_ARGS}",
        f"allocate {SOURCE_ARGS}",
        "chart-data --input {tables}",
    ],
)
def test_invalid_input_exits_with_code_one(tmp_path, command):
    tables = write_tables(tmp_path / "tables", UNRECONCILED_BILL, UNRECONCILED_USAGE)
    assert run(command.format(tables=tables), f"--output {tmp_path}/out") == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("location", ["{folder}/mislaid.xlsx", "table:mislaid"])
def test_missing_input_is_logged_without_traceback(tmp_path, caplog, location):
    assert (
        run(
            f"analyze-workbooks --workbooks {location.format(folder=tmp_path)} --output {tmp_path}/out"
        )
        == 1
    )
    assert "mislaid" in caplog.text


def test_analyze_reads_catalog_table_and_csv_with_custom_assumptions(spark, tmp_path):
    create_raw_bill_df(spark, EXAMPLE_BILL).createOrReplaceTempView("march_bill")
    percent_rows = [(*line[:4], f"{line[4]:%}") for line in EXAMPLE_USAGE]
    (tmp_path / "usage.csv").write_text(csv_text(USAGE_HEADER, *percent_rows))
    tables = write_tables(
        tmp_path / "tables", lever_rules=[("smaller_disks", "literal", "GP3", 0.5)]
    )
    assumptions = f"--growth 1.5 --material-share 0.2 --split-csv --levers {tables}/lever_rules.parquet"
    assert (
        run(
            f"analyze --bill table:march_bill --usage {tmp_path}/usage.csv --output {tmp_path}",
            assumptions,
        )
        == 0
    )
    assert "p1 (eu),0.305" in text_of(tmp_path / "charts/top_projects.csv")
    assert "+50% projects BAU,0.9" in text_of(tmp_path / "charts/growth.csv")
    assert text_of(tmp_path / "charts/region_ranking.csv").splitlines()[1:] == [
        "1,eu,1.0,elevated"
    ]
    assert "smaller_disks,80.0,0.5,40.0" in text_of(tmp_path / "reduction_levers.csv")


def test_single_workbook_analysis_and_charts_end_to_end(tmp_path):
    workbook = tmp_path / "march.xlsx"
    export = tmp_path / "copy.csv"
    output = tmp_path / "out"
    workbook.write_bytes(build_standard_workbook(EXAMPLE_BILL, EXAMPLE_USAGE))
    export.write_text(csv_text(BILL_HEADER, *EXAMPLE_BILL[1:]))
    assert (
        run(
            f"analyze-workbooks --workbooks {workbook} --bill-csv {export} --output {output}"
        )
        == 0
    )
    notes = json.loads(text_of(output / "source_notes.json"))
    assert (
        notes["bill_csv_delta_vs_workbook_kg"],
        notes["project_csv_share_total"],
    ) == (-100, None)
    assert (
        run(
            f"chart-data --input {output} --workbook file:{workbook} --output {tmp_path}/charts"
        )
        == 0
    )
    for folder in (output, tmp_path):
        assert "p1 (eu),0.305" in text_of(folder / "charts/top_projects.csv")


def test_charts_cover_all_workbooks_and_rerun_removes_stale_data(tmp_path):
    for name in ("march", "april"):
        (tmp_path / f"{name}.xlsx").write_bytes(
            build_standard_workbook(EXAMPLE_BILL, EXAMPLE_USAGE)
        )
    charts = tmp_path / "out" / "charts"
    options = f"--output {charts.parent} --folder-per-workbook --extra-columns"
    assert run(f"analyze-workbooks --workbooks {tmp_path}", options) == 0
    assert len(list(charts.parent.glob("overhead_for_review/file_path=*"))) == 2
    assert [
        "march" in text and "april" in text
        for text in map(text_of, charts.glob("*.csv"))
    ] == [True] * 6
    assert (
        run(f"chart-workbooks --workbooks {tmp_path}/april.xlsx --output {charts}") == 0
    )
    assert [
        "march" not in text and "april" in text
        for text in map(text_of, charts.glob("*.csv"))
    ] == [True] * 6


def test_ingest_and_cross_check_commands_write_outputs(odd_tables, tmp_path):
    workbooks = f"{odd_tables}/workbook_files.parquet"
    exports = f"{odd_tables}/csv_exports.parquet"
    assert (
        run(f"ingest-workbooks --workbooks {workbooks} --output {tmp_path}/workbooks")
        == 0
    )
    assert run(f"ingest-exports {exports} --output {tmp_path}/exports") == 0
    assert (
        run(
            f"cross-check --workbooks {workbooks} --exports {exports} --output {tmp_path}/notes"
        )
        == 0
    )
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 9


def test_failing_data_tests_exit_with_code_one(spark, odd_tables, tmp_path, caplog):
    create_database(spark, "landing", str(tmp_path / "landing"))
    bill_table, usage_table = (
        RawTables(spark, odd_tables).register(layout.table, "landing")
        for layout in LAYOUTS
    )
    target_args = f"--database marts --location {tmp_path}/marts"
    assert (
        run(
            f"build-warehouse --bill-table {bill_table} --usage-table {usage_table}",
            target_args,
        )
        == 0
    )
    assert run("check-warehouse --database marts") == 1
    assert "of 19 data tests failed" in caplog.text


def test_stream_processes_available_data_and_terminates(spark, tmp_path, capsys):
    tables = write_tables(tmp_path / "tables", EXAMPLE_BILL, EXAMPLE_USAGE)
    RawTables(spark, tables).bill().write.parquet(f"{tables}/bill_skus")
    assert run(f"stream bill-allocation --tables {tables} --output {tmp_path}/job") == 0
    assert "140.0" in capsys.readouterr().out
