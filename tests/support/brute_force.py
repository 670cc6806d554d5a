"""Brute-force references for logic with no SQL definition, in plain Python and independent of the library's readers."""

import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from tests.support.files import BILL_HEADER, USAGE_HEADER

HEADERS = {"SKUs": BILL_HEADER, "Projects": USAGE_HEADER}

_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_NULL_VALUES = ("", "NA", "N/A", "NaN", "null")


@dataclass
class DeliveredFile:
    """A delivered file's source row, validation result and parsed lines, keyed by sheet and row number."""

    row: dict
    status: str = "ok"
    missing: str = ""
    bad_cells: int | None = None
    lines: dict[str, dict[int, tuple]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return self.row["file_path"]

    def sheet(self, name: str) -> list[tuple]:
        return list(self.lines[name].values())


def total(lines: list[tuple]) -> float:
    return float(sum(line[4] or 0 for line in lines))


def allocate(bill: list[tuple], usage: list[tuple]) -> tuple[dict[tuple, float], float]:
    """Return the allocated kg per (project, region) and the total billed kg on matched join keys."""
    weights = Counter()
    allocated_kg = defaultdict(float)
    matched_kg = 0.0
    for usage_line in usage:
        weights[usage_line[:2]] += usage_line[4] or 0
    for bill_line in bill:
        if weights[bill_line[:2]] > 0:
            matched_kg += bill_line[4] or 0
            for usage_line in usage:
                if usage_line[:2] == bill_line[:2] and (usage_line[4] or 0) > 0:
                    allocated_kg[usage_line[2:4]] += (
                        (bill_line[4] or 0) * usage_line[4] / weights[usage_line[:2]]
                    )
    return allocated_kg, matched_kg


def get_latest_valid_workbooks(
    workbooks: list[DeliveredFile],
) -> dict[tuple, DeliveredFile]:
    """Return the latest valid workbook for each account and month, given workbooks in delivery order."""
    latest_by_key = {
        (file.row["billing_account"], file.row["billing_month"]): file
        for file in workbooks
        if file.status == "ok"
    }
    return {key: file for key, file in latest_by_key.items() if None not in key}


def compute_monthly_project_totals(workbooks: list[DeliveredFile]) -> list[tuple]:
    return [
        (*account_month, *project_region, file.path, kg)
        for account_month, file in get_latest_valid_workbooks(workbooks).items()
        for project_region, kg in allocate(file.sheet("SKUs"), file.sheet("Projects"))[
            0
        ].items()
    ]


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(
                min(previous_row[j + 1] + 1, row[j] + 1, previous_row[j] + (a != b))
            )
    return row[-1]


def find_connected_components(edges: list[tuple]) -> list[set]:
    component_by_node: dict[object, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


@cache
def read_workbooks(data_dir: str) -> list[DeliveredFile]:
    """Parse and validate all workbooks, deduplicated by path and sorted by delivery time."""
    files = _read_files(f"{data_dir}/workbook_files.parquet")
    for file in files:
        try:
            sheets = _parse_sheets(ZipFile(io.BytesIO(file.row["file_bytes"])))
        except BadZipFile:
            file.status = "unreadable"
            continue
        if missing_sheets := sorted(HEADERS.keys() - sheets.keys()):
            file.status, file.missing = "missing_sheet", ";".join(missing_sheets)
        else:
            _validate_file(
                file, {name: sheets[name] for name in HEADERS}, is_export=False
            )
    return files


@cache
def read_exports(data_dir: str) -> list[DeliveredFile]:
    """Parse and validate all CSV exports, deduplicated by path and sorted by delivery time."""
    files = _read_files(f"{data_dir}/csv_exports.parquet")
    for file in files:
        buffer = io.StringIO(file.row["csv_text"].removeprefix("\ufeff"))
        try:
            records = list(filter(None, csv.reader(buffer, strict=True)))
        except csv.Error:
            records = []
        if records:
            header, *rows = (dict(enumerate(record)) for record in records)
            sheet_name = "SKUs" if file.row["sheet_name"] == "SKUs" else "Projects"
            _validate_file(
                file,
                {sheet_name: (header, dict(enumerate(rows, start=1)))},
                is_export=True,
            )
        else:
            file.status = "unreadable"
    return files


def _read_files(path: str) -> list[DeliveredFile]:
    rows = {row["file_path"]: row for row in pq.read_table(path).to_pylist()}.values()
    return [
        DeliveredFile(row)
        for row in sorted(rows, key=lambda row: (row["delivered_at"], row["file_path"]))
    ]


def _validate_file(
    file: DeliveredFile, sheets: dict[str, tuple[dict, dict]], is_export: bool
) -> None:
    columns = {
        name: {text.strip(): column for column, text in reversed(header.items())}
        for name, (header, _) in sheets.items()
    }
    missing_columns = [
        (name, header)
        for name in sheets
        for header in HEADERS[name]
        if header not in columns[name]
    ]
    if missing_columns:
        file.status = "missing_columns"
        file.missing = ";".join(
            sorted(
                header if is_export else f"{name}:{header}"
                for name, header in missing_columns
            )
        )
        return
    file.bad_cells = 0
    for name, (_, rows) in sheets.items():
        is_percent, file.lines[name] = is_export and name == "Projects", {}
        for row_number, cells in rows.items():
            *dimensions, measure = (
                cells.get(columns[name][header], "").strip() for header in HEADERS[name]
            )
            measure = measure.rstrip("%") if is_percent else measure
            value = (
                float(measure) / (100 if is_percent else 1)
                if _NUMBER_PATTERN.fullmatch(measure)
                else None
            )
            file.bad_cells += (
                value is None and measure not in _NULL_VALUES and not is_percent
            )
            file.lines[name][row_number] = (*dimensions, value)
    file.status = "bad_number" if file.bad_cells else "ok"


def _parse_sheets(archive: ZipFile) -> dict[str, tuple[dict, dict]]:
    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            text_node.data
            for child in node.getElementsByTagName(tag)
            for text_node in child.childNodes
        )

    shared_strings = [
        get_text(element, "t")
        for element in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = defaultdict(dict)
        for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "v") + get_text(cell, "t")
            )
            if value:
                rows[int(cell.getAttribute("r")[1:])][cell.getAttribute("r")[0]] = value
        sheets[sheet.getAttribute("name")] = (rows.pop(1, {}), rows)
    return sheets
