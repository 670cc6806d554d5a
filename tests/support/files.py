"""Helpers for building XLSX workbooks and CSV exports."""

import csv
import io
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from carbon_ledger.schema import BILL, USAGE

BILL_HEADER = list(BILL.headers.values())
USAGE_HEADER = list(USAGE.headers.values())

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawXml(str):
    """Raw XML for a cell or row, written without escaping."""


def workbook(
    sheets: Mapping[str, Sequence],
    shared_strings: Sequence[str] = (),
    method: int = ZIP_DEFLATED,
) -> bytes:
    """Build an XLSX file. Strings are stored inline, and cells set to None are omitted."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="link{i}"/>'
        for i, name in enumerate(sheets)
    )
    relationships = [
        ("worksheet", f"worksheets/part{i}.xml") for i in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [*relationships, ("sharedStrings", "/xl/sharedStrings.xml")]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(f"<si>{text}</si>" for text in shared_strings)}</sst>',
    }
    for i, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            _row(row_number, row) for row_number, row in enumerate(rows, start=1)
        )
        parts[f"xl/worksheets/part{i}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return archive(parts, method)


def build_standard_workbook(
    bill: Sequence[Sequence], usage: Sequence[Sequence]
) -> bytes:
    """Build a workbook with bill and usage sheets that use the standard headers."""
    return workbook(
        {BILL.sheet: [BILL_HEADER, *bill], USAGE.sheet: [USAGE_HEADER, *usage]}
    )


def archive(parts: Mapping[str, str], method: int = ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", method) as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def csv_text(*records: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="link{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def _row(row_number: int, row: Sequence) -> str:
    if isinstance(row, RawXml):
        return row
    cells = (
        _cell(f"{chr(ord('A') + column)}{row_number}", value)
        for column, value in enumerate(row)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell(address: str, value: object) -> str:
    if isinstance(value, RawXml):
        return value.replace("<c", f'<c r="{address}"', 1)
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value!r}</v></c>'
