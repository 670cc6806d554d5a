"""Test the analysis job's output files against hand-calculated values."""

import csv
import json
from pathlib import Path

import pytest

from carbon_ledger import (
    MissingOutputsError,
    RawTables,
    ReconciliationError,
    run_analysis,
    run_workbook_analysis,
)
from carbon_ledger.jobs.charts import build_chart_data
from carbon_ledger.queries.portfolio import portfolio_analysis_run
from carbon_ledger.sources.outputs import OutputFolder
from carbon_ledger.sources.tables import create_literal_df
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import build_standard_workbook
from tests.support.samples import (
    UNRECONCILED_BILL,
    UNRECONCILED_USAGE,
    EXAMPLE_BILL,
    EXAMPLE_USAGE,
)
from tests.support.tables import create_raw_bill_df, create_raw_usage_df, write_tables

EXPECTED_RECORDS = {
    "source_audit": (
        8,
        6,
        6,
        7,
        8,
        2,
        1,
        1,
        1,
        1,
        600,
        9,
        6,
        5,
        5,
        7,
        1,
        1,
        4,
        2,
        2,
        0.21875,
        1,
    ),
    "calculation_summary": (
        4,
        0.90625,
        1,
        305 / 460,
        305 / 460,
        100,
        120,
        600 / 7,
        1 / 7,
    ),
}


def read_csv_rows(folder: Path) -> list[list]:
    """Read all CSV part files in order without Spark, parsing cells that start with a digit as floats."""
    rows = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1:]
    return [
        [float(cell) if cell[:1].isdigit() else cell for cell in row] for row in rows
    ]


def read_json_records(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]


def create_workbook_df(spark, **contents: bytes):
    return create_literal_df(
        spark, list(contents.items()), "file_path string, file_bytes binary"
    )


@pytest.fixture(scope="module")
def from_tables(spark, worked_example, odd_tables, tmp_path_factory) -> Path:
    """Write the worked example's outputs to a directory containing a previous run and an unrelated user file."""
    output_dir = tmp_path_factory.mktemp("analysis") / "new"
    run_analysis(*RawTables(spark, odd_tables).sources(), str(output_dir), "earlier")
    (output_dir / "minutes.txt").write_text("keep")
    run_analysis(
        *RawTables(spark, worked_example).sources(), str(output_dir), "example"
    )
    return output_dir


@pytest.fixture(scope="module")
def from_workbooks(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("workbooks")
    (output_dir / "usage_mix.csv" / "file_path=stale").mkdir(parents=True)
    workbooks_df = create_workbook_df(
        spark,
        worked=build_standard_workbook(EXAMPLE_BILL, EXAMPLE_USAGE),
        blank=build_standard_workbook([], []),
        overdrawn=build_standard_workbook(UNRECONCILED_BILL, UNRECONCILED_USAGE),
        broken=b"no workbook",
    )
    run_workbook_analysis(workbooks_df, None, str(output_dir), folder_per_workbook=True)
    return output_dir


@pytest.mark.parametrize("name", EXPECTED_RECORDS)
def test_json_outputs_match_expected_values(from_tables, from_workbooks, name):
    for folder in (
        from_tables / f"{name}.json",
        from_workbooks / f"{name}.json" / "file_path=worked",
    ):
        assert_rows(
            [list(record.values()) for record in read_json_records(folder)],
            [EXPECTED_RECORDS[name]],
        )


def test_source_notes_include_source_name_and_totals(from_tables):
    expected = {
        "numeric_source_of_truth": "example",
        "workbook_bill_total_kg": 600,
        "workbook_project_share_total": 1,
    }
    assert read_json_records(from_tables / "source_notes.json") == [expected]


def test_rerun_overwrites_outputs_and_preserves_unrelated_files(from_tables):
    assert (
        len(list(from_tables.glob("*.csv"))),
        len(list(from_tables.glob("*.json"))),
    ) == (12, 3)
    assert (from_tables / "minutes.txt").read_text() == "keep"


def test_failed_workbooks_have_error_status_and_no_outputs(spark, from_workbooks):
    status_df = spark.read.parquet(str(from_workbooks / "workbook_status")).select(
        "file_path", "status"
    )
    assert_rows(
        status_df,
        [
            ("worked", "ok"),
            ("blank", "ok"),
            ("overdrawn", "unreconciled"),
            ("broken", "unreadable"),
        ],
    )
    assert {path.name for path in from_workbooks.glob("*/file_path=*")} == {
        "file_path=worked",
        "file_path=blank",
    }
    assert len(list(from_workbooks.glob("*/file_path=worked"))) == 15


def test_json_outputs_preserve_null_fields(from_workbooks):
    (record,) = read_json_records(
        from_workbooks / "calculation_summary.json" / "file_path=blank"
    )
    assert list(record.values()) == [0, 0, *[None] * 7]


def test_unreconciled_bill_produces_no_output(spark, tmp_path):
    sources = create_raw_bill_df(spark, UNRECONCILED_BILL), create_raw_usage_df(
        spark, UNRECONCILED_USAGE
    )
    with pytest.raises(ReconciliationError):
        run_analysis(*sources, str(tmp_path / "out"), "example")
    assert not (tmp_path / "out").exists()
    assert (
        portfolio_analysis_run(
            spark, write_tables(tmp_path, UNRECONCILED_BILL, UNRECONCILED_USAGE)
        ).count()
        == 0
    )


def test_chart_data_is_rebuilt_from_output_files(spark, from_tables, tmp_path):
    build_chart_data(spark, str(from_tables), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 6
    assert [row[2] for row in read_csv_rows(tmp_path / "funnel.csv")] == [6, 5, 4]
    assert [row[2] for row in read_csv_rows(tmp_path / "growth.csv")] == pytest.approx(
        [0.6, 0.7, 0.6, 0.54]
    )
    assert read_csv_rows(tmp_path / "top_projects.csv")[0] == [1, "p1 (eu)", 0.305]
    expected_ranking = [(1, "us", 640 / 616, "elevated"), (2, "eu", 610 / 616, "low")]
    assert_rows(read_csv_rows(tmp_path / "region_ranking.csv"), expected_ranking)


def test_error_lists_all_missing_chart_inputs(spark, tmp_path):
    (tmp_path / "usage_mix.csv").mkdir()
    with pytest.raises(
        MissingOutputsError,
        match="outputs product_mix.csv, .*, calculation_summary.json",
    ):
        build_chart_data(spark, str(tmp_path), str(tmp_path / "charts"))


@pytest.mark.parametrize("name", ["table.csv", "records.json"])
def test_write_read_round_trip_is_lossless(spark, tmp_path, name):
    texts = ["", "NA", "null", "0043", ' a, "b" ', "two\nlines", "a\r\nb\rc"]
    texts += ["back\\", '\\"', "#hash", '""', "監視 🌱"]
    rows = [
        (text, [0.1 + 0.2, None, 5e-324][i % 3], i % 2 == 0, 2**60 + i)
        for i, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark, rows, "text string, amount double, flag boolean, number bigint"
    )
    output_folder = OutputFolder(spark, str(tmp_path))
    output_folder.write({name: df})
    assert collect_rows(output_folder.read(name, df.schema).orderBy("number")) == rows


def test_unsupported_output_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="must end in"):
        OutputFolder(spark, str(tmp_path)).write({"chart.png": spark.range(1)})
