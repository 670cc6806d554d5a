"""Edge cases for XLSX and CSV parsing. The malformed files are synthetic test data."""

import subprocess
import sys
from datetime import date
from zipfile import ZIP_LZMA

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from carbon_ledger import RawTables, clean_usage
from carbon_ledger.jobs.ingest import ingest_exports, ingest_workbooks
from carbon_ledger.jobs.workbook_analysis import export_overhead
from carbon_ledger.plans import limits
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources import xlsx
from carbon_ledger.sources.exports import Exports, read_csv_table, scan_exports
from carbon_ledger.sources.tables import create_literal_df
from carbon_ledger.sources.workbooks import Workbooks, scan_workbooks
from carbon_ledger.streaming.base import ReplaySource
from carbon_ledger.streaming.workbooks import WorkbookIntakeStream
from tests.support.compare import assert_rows
from tests.support.files import (
    BILL_HEADER,
    USAGE_HEADER,
    RawXml,
    archive,
    csv_text,
    build_standard_workbook,
    workbook,
)
from tests.support.tables import billed, hour, used, write_tables

BILL_HEADER_LINE = ",".join(BILL_HEADER)


def load_workbooks(spark, **contents: bytes) -> Workbooks:
    return Workbooks.load(
        create_literal_df(
            spark, list(contents.items()), "file_path string, file_bytes binary"
        )
    )


def load_exports(spark, sheet: str = "SKUs", **texts: str) -> Exports:
    rows = [(path, sheet, text) for path, text in texts.items()]
    return Exports.load(
        create_literal_df(
            spark, rows, "file_path string, sheet_name string, csv_text string"
        )
    )


def test_parses_all_cell_types(spark):
    shared_strings = [
        "<t>plain</t>",
        "<r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>reading aid</t></rPh>",
    ]
    plain, rich = (RawXml(f'<c t="s"><v>{index}</v></c>') for index in range(2))
    formula = RawXml("<c><f>1/4</f><v>0.25</v></c>")
    text_formula = RawXml('<c t="str"><f>A1</f><v>eu</v></c>')
    rows = [
        [
            USAGE_HEADER[4],
            " Region ",
            "Remark",
            "Project",
            "SKU Description",
            "provider",
            "provider",
        ],
        [formula, text_formula, None, 43.0, rich, plain, "second of its name"],
        [],
        [" 1e-2 ", "NA", None, "0043", " a\n b "],
        ["N/A", None, None, RawXml("<c><v>1.2345678901E10</v></c>")],
        [None, None, "only a remark"],
        RawXml('<row><c><v>0.5</v></c><c/><c/><c t="b"><v>1</v></c></row>'),
        RawXml('<row r="40"><c r="A40" s="1"/><c r="B40"><f>NOW()</f></c></row>'),
    ]
    content = workbook(
        {"Notes": [["ignored"]], "Projects": rows, "SKUs": [BILL_HEADER]},
        shared_strings,
    )
    expected = [
        (2, "plain", "rich", "43", "eu", 0.25),
        (4, "", "a\n b", "0043", "NA", 0.01),
        (5, "", "", "12345678901", "", None),
        (6, "", "", "", "", None),
        (7, "", "", "True", "", 0.5),
    ]
    assert_rows(
        load_workbooks(spark, book=content).lines(USAGE).drop("file_path"), expected
    )


def test_workbook_validation_statuses(spark):
    valid_workbook = build_standard_workbook([["a", "disk", "x", "y", 1.5]], [])
    workbooks = load_workbooks(
        spark,
        sound=valid_workbook,
        cut_off=valid_workbook[:-40],
        corrupted=valid_workbook[:60] + bytes(20) + valid_workbook[80:],
        other_zip=archive({"readme.txt": "hello"}),
        broken_xml=workbook({"SKUs": [RawXml("<row>")], "Projects": []}),
        lost_string=build_standard_workbook([[RawXml('<c t="s"><v>7</v></c>')]], []),
        wrong_case=workbook({"skus": [], "projects": []}),
        headers_in_row_two=workbook(
            {"SKUs": [BILL_HEADER[1:]], "Projects": [USAGE_HEADER[:3], USAGE_HEADER]}
        ),
        text_amounts=build_standard_workbook(
            [[*"abcd", "1,5"], [*"abcd", RawXml('<c t="e"><v>#DIV/0!</v></c>')]],
            [[*"abcd", "5%"]],
        ),
    )
    unreadable = ["cut_off", "corrupted", "other_zip", "broken_xml", "lost_string"]
    missing_columns = f"Projects:{USAGE_HEADER[4]};Projects:Region;SKUs:provider"
    expected = [
        ("sound", "ok", "", 0, 1, 0),
        *((name, "unreadable", "", None, None, None) for name in unreadable),
        ("wrong_case", "missing_sheet", "Projects;SKUs", None, None, None),
        ("headers_in_row_two", "missing_columns", missing_columns, None, None, None),
        ("text_amounts", "bad_number", "", 3, 2, 1),
    ]
    assert_rows(workbooks.validation(), expected)


def test_unreadable_workbooks_do_not_block_batch_or_streaming_ingestion(
    spark, tmp_path
):
    lzma_workbook = workbook(
        {"SKUs": [BILL_HEADER], "Projects": [USAGE_HEADER]}, method=ZIP_LZMA
    )
    unreadable = {
        "lzma": lzma_workbook[:50] + b"\xff" * 8 + lzma_workbook[58:],
        "row": build_standard_workbook(
            [RawXml('<row r="99999999999999999999"><c><v>1</v></c></row>')], []
        ),
        "column": workbook(
            {
                "SKUs": [RawXml('<row r="1"><c r="ZZZZZZZZ1"><v>1</v></c></row>')],
                "Projects": [],
            }
        ),
        "inflating": build_standard_workbook([["x" * 10**6]], []),
    }
    contents = {
        **unreadable,
        "sound": build_standard_workbook(
            [billed("disk", 2.0)], [used("disk", "p1", 1.0)]
        ),
    }
    rows = [
        (name, "x", date(2024, 1, 1), hour(0), content)
        for name, content in contents.items()
    ]
    session = spark.newSession()
    session.conf.set(limits.SHEET_BYTES_CONF, 10**5)
    files_df = RawTables(
        session, write_tables(tmp_path / "tables", workbook_files=rows)
    ).workbook_files()

    rejected = [(name, "unreadable") for name in unreadable]
    assert_rows(
        Workbooks.check(files_df).files.select("file_path", "status"),
        [*rejected, ("sound", "ok")],
    )
    stream = WorkbookIntakeStream(session, str(tmp_path / "job"))
    assert_rows(
        stream.play_back(ReplaySource(files_df, "delivered_at"), batches=1).select(
            "allocated_kg"
        ),
        [(2.0,)],
    )
    assert_rows(stream.rejected_files().select("file_path", "status"), rejected)


def test_overhead_export_preserves_raw_extra_columns(spark, tmp_path):
    header = [" Owner ", *BILL_HEADER, "  ", "provider", "Owner", "sheet_row"]
    raw_cells = (
        RawXml("<c><v>4.3E1</v></c>"),
        RawXml("<c><v>0.10000000000000001</v></c>"),
        RawXml('<c t="b"><v>1</v></c>'),
    )
    unmatched = [" NA ", *billed("idle", -1.0), "nameless", *raw_cells], [
        None,
        *billed("zero", None),
    ]
    usage = [USAGE_HEADER, used("disk", "p1", 1.0), used("zero", "p1", None)]
    wide_workbook = workbook(
        {"SKUs": [header, *unmatched, ["x", *billed("disk", 1.0)]], "Projects": usage}
    )
    files = [
        ("wide", wide_workbook),
        ("plain", build_standard_workbook([billed("idle", 2.0)], [])),
        ("bad", b""),
    ]
    overhead_df = export_overhead(
        create_literal_df(spark, files, "file_path string, file_bytes binary"),
        None,
        str(tmp_path),
    )
    extra_columns = ["Owner", "provider", "Owner", "sheet_row"]
    expected = [
        ("wide", 2, None, extra_columns, [" NA ", "43", "0.10000000000000001", "1"]),
        ("wide", 3, 0.0, extra_columns, [None] * 4),
        ("plain", 2, None, [], []),
    ]
    assert_rows(overhead_df.drop(*BILL.columns, "allocation_method"), expected)


@pytest.mark.parametrize("rows", [3, 20_000])
def test_reads_all_rows_of_small_and_large_sheets(rows):
    lines = [
        ["a", f"disk {i}", "x", "y", RawXml("<c><v>0.10000000000000001</v></c>")]
        for i in range(rows)
    ]
    sheet = xlsx.read_sheets(build_standard_workbook(lines, []), [BILL.sheet])[
        BILL.sheet
    ]
    assert [row["cells"] for row in sheet["rows"]] == [
        [*line[:4], "0.1"] for line in lines
    ]


def test_pickled_xlsx_reader_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['carbon_ledger'] = None; "
        "read, content = pickle.load(sys.stdin.buffer); print(read(content, ['SKUs']))"
    )
    payload = cloudpickle.dumps(
        (xlsx.read_sheets, build_standard_workbook([["a", "disk"]], []))
    )
    assert (
        b"disk"
        in subprocess.run(
            [sys.executable, "-c", script], input=payload, capture_output=True
        ).stdout
    )


def test_parses_csv_syntax_edge_cases(spark):
    records = [
        'a,"x, ""y""\r\n\r\nz",b\\,3.5" slot,"1.5"',
        "",
        "short,NA",
        '""',
        "a,b,c,d,2,surplus",
    ]
    text = "\N{BYTE ORDER MARK}\r\n" + "\r\n".join([BILL_HEADER_LINE, *records])
    expected = [
        (1, "a", 'x, "y"\r\n\r\nz', "b\\", '3.5" slot', 1.5),
        (2, "short", "NA", "", "", None),
        (3, "", "", "", "", None),
        (4, "a", "b", "c", "d", 2.0),
    ]
    assert_rows(load_exports(spark, file=text).lines(BILL).drop("file_path"), expected)


def test_export_validation_statuses(spark):
    exports = load_exports(
        spark,
        header_only=BILL_HEADER_LINE + "\n\n",
        blank="\r\n\n",
        unclosed=BILL_HEADER_LINE + '\na,"b""\nc,d,1',
        narrow="Usage category,Provider,SKU Description,Product category",
        bad=BILL_HEADER_LINE + '\na,b,c,d,"1,204.50"\na,b,c,d,3d\na,b,c,d,null',
    )
    expected = [
        ("header_only", "ok", "", 0, 0),
        ("blank", "unreadable", "", None, None),
        ("unclosed", "unreadable", "", None, None),
        ("narrow", "missing_columns", "Total emissions kgCO2;provider", None, None),
        ("bad", "bad_number", "", 2, 3),
    ]
    assert_rows(exports.validation(), expected)


def test_parses_long_field_in_large_export(spark):
    records = [
        ("a", 'say "when", ' * 20_000, "c", "d", 1),
        *[("a", "b", "c", "d", 1)] * 30_000,
    ]
    lines_df = load_exports(spark, file=csv_text(BILL_HEADER, *records)).lines(BILL)
    assert_rows(
        lines_df.selectExpr("sum(emissions_kg)", "max(length(sku))"),
        [(30_001.0, 239_999)],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\\r\n é', max_size=6), min_size=4, max_size=4),
        min_size=30,
    )
)
def test_text_round_trips_through_standard_csv_writer(spark, records):
    lines_df = load_exports(spark, file=csv_text(BILL_HEADER, *records)).lines(BILL)
    expected = [
        (row_number, *map(str.strip, record), None)
        for row_number, record in enumerate(records, start=1)
    ]
    assert_rows(lines_df.drop("file_path"), expected)


def test_ingests_files_from_directory(spark, tmp_path):
    landing_dir = tmp_path / "drop" / "march"
    output_dir = str(tmp_path / "tables")
    landing_dir.mkdir(parents=True)
    (landing_dir / "good.xlsx").write_bytes(
        build_standard_workbook([["a", "disk", "x", "y", 1.5]], [])
    )
    (landing_dir / "bad ü.xlsx").write_bytes(b"no workbook")
    (landing_dir / "empty + 100%.xlsx").write_bytes(b"")
    (landing_dir / "good-projects.csv").write_text(
        csv_text(USAGE_HEADER, ["a", "disk", "07", "NA", "25%"])
    )
    (landing_dir / "good-skus.csv").write_text(BILL_HEADER_LINE)

    bill_df = ingest_workbooks(
        scan_workbooks(spark, str(landing_dir.parent)), BILL, output_dir
    )
    assert_rows(
        bill_df, [(f"file:{landing_dir}/good.xlsx", 2, "a", "disk", "x", "y", 1.5)]
    )
    rejected_df = spark.read.parquet(f"{output_dir}/bill_rejected_files").select(
        "file_path", "status"
    )
    assert_rows(
        rejected_df,
        [
            (f"file:{landing_dir}/{name}.xlsx", "unreadable")
            for name in ("bad ü", "empty + 100%")
        ],
    )

    exports_df = scan_exports(spark, str(landing_dir.parent))
    expected_sources = [
        (f"file:{landing_dir}/good.xlsx", sheet) for sheet in ("SKUs", "Projects")
    ]
    assert_rows(exports_df.select("workbook_path", "sheet_name"), expected_sources)
    assert_rows(
        ingest_exports(exports_df, USAGE, output_dir).drop("file_path"),
        [(1, "a", "disk", "07", "NA", 0.25)],
    )


def test_reads_csv_export_as_table(spark, tmp_path):
    (tmp_path / "usage.csv").write_text(
        csv_text(USAGE_HEADER, ["a", 'x, "y"\nz', "07", "NA", "25%"])
    )
    usage_df = clean_usage(read_csv_table(spark, str(tmp_path), USAGE))
    assert_rows(usage_df.select(*USAGE.columns), [("a", 'x, "y"\nz', "07", "NA", 0.25)])
