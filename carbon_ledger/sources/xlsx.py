"""Parse XLSX files into string cells on the executors.

Spark has no reader for the format, a ZIP archive of XML. This module only extracts cells: column lookup, validation and
type casting are left to Spark expressions.
"""

import io
import math
import posixpath
import sys
from collections.abc import Collection, Iterator, Mapping
from typing import IO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType

from carbon_ledger.plans import limits
from carbon_ledger.schema import LAYOUTS
from carbon_ledger.sources.sheets import SHEET_TYPE

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row and column limits of the XLSX format.
_MOST_ROWS, _MOST_COLUMNS = 2**20, 2**14

# Minimum memory per cell in a parsed row, even if the cell is empty.
_CELL_BYTES = 8

_HEADERS_BY_SHEET = {layout.sheet: list(layout.headers.values()) for layout in LAYOUTS}

# Parsed cells use far more memory than the archive, so yield a batch to Spark after this much compressed input.
_COMPRESSED_BYTES_PER_BATCH = 2**20

# Larger parts are parsed row by row, which is slower but avoids loading the whole XML tree into memory.
_PARSE_CHUNK_BYTES = 2**21


def unpack_workbooks(files_df: DataFrame, sheets: Mapping[str, str]) -> DataFrame:
    """Replace `file_bytes` with a `readable` flag and one column per requested sheet, null if the sheet is missing.

    Args:
        files_df: One workbook per row.
        sheets: Mapping of output column name to sheet name.
    """
    base_schema = files_df.drop("file_bytes").schema
    new_fields = [
        StructField("readable", BooleanType()),
        *(StructField(column, SHEET_TYPE) for column in sheets),
    ]
    schema = StructType([*base_schema.fields, *new_fields])
    max_bytes = limits.get_max_sheet_bytes(files_df.sparkSession)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sheet_type = to_arrow_type(SHEET_TYPE)
        for batch in _split_batches(batches):
            workbooks = [
                read_sheets(content.as_py(), sheets.values(), max_bytes)
                for content in batch["file_bytes"]
            ]
            readable = pa.array([wb is not None for wb in workbooks])
            sheet_arrays = [
                pa.array([(wb or {}).get(name) for wb in workbooks], sheet_type)
                for name in sheets.values()
            ]
            yield pa.record_batch(
                [*batch.select(base_schema.names).columns, readable, *sheet_arrays],
                schema.names,
            )

    return files_df.mapInArrow(parse_batches, schema)


def read_sheets(
    content: bytes, names: Collection[str], max_bytes: int = sys.maxsize
) -> dict[str, dict] | None:
    """Read the header and rows of each sheet in `names` that exists in the workbook.

    Return None if the workbook is invalid, or if one of its parts would exceed `max_bytes` when unpacked.
    """
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            workbook = _Workbook(archive, max_bytes)
            return {
                name: workbook.sheet(name)
                for name in names
                if name in workbook.sheet_parts
            }
    # Decompressors and parsers raise many exception types on corrupt input, and one bad file must not fail the rest.
    except Exception:
        return None


class _Workbook:
    def __init__(self, archive: ZipFile, max_bytes: int):
        self._archive = archive
        self._max_bytes = max_bytes
        main_part = self._linked_parts("")["officeDocument"]
        root = self._parsed(main_part)
        parts = self._linked_parts(main_part)
        if not root.tag.endswith("workbook"):
            raise ValueError("The archive is another kind of document.")
        namespace = root.tag.removesuffix("workbook")
        self._row = f"{namespace}row"
        self._value = f"{namespace}v"
        self._inline = f"{namespace}is"
        self._text = f"{namespace}t"
        self._run = f"{namespace}r"
        self.sheet_parts = {
            sheet.get("name"): parts[rel_id]
            for sheet in root.iter(f"{namespace}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        shared_strings = (
            self._elements(parts["sharedStrings"], f"{namespace}si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared = [self._joined_text(element) for element in shared_strings]

    def sheet(self, name: str) -> dict:
        """Return row 1 as the header, and all other non-empty rows truncated to the header's width.

        Extra columns are only passed through, so their booleans and non-integer numbers keep their raw values.
        """
        header, extra_indices, rows, row_number = [], set(), [], 0
        for row in self._elements(self.sheet_parts[name], self._row):
            row_number = int(row.get("r", row_number + 1))
            values = self._values(row, extra_indices)
            if (
                not 0 < row_number <= _MOST_ROWS
                or values
                and not 0 <= min(values) <= max(values) < _MOST_COLUMNS
            ):
                raise ValueError("A cell lies outside any sheet.")
            if row_number == 1:
                header = [
                    values.get(column, "")
                    for column in range(max(values, default=-1) + 1)
                ]
                first_indices = {
                    text.strip(): column
                    for column, text in sorted(values.items(), reverse=True)
                }
                extra_indices = values.keys() - {
                    first_indices.get(text) for text in _HEADERS_BY_SHEET.get(name, ())
                }
            elif values:
                rows.append(
                    {
                        "number": row_number,
                        "cells": [values.get(column) for column in range(len(header))],
                    }
                )
            if len(rows) * len(header) * _CELL_BYTES > self._max_bytes:
                raise ValueError("The sheet is too large for one task.")
        return {"header": header, "rows": rows}

    def _values(self, row: Element, extra_indices: Collection[int]) -> dict[int, str]:
        values, column = {}, -1
        for cell in row:
            address = cell.get("r")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if value := self._cell_text(cell, column in extra_indices):
                values[column] = value
        return values

    def _cell_text(self, cell: Element, keep_raw: bool) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_text, cell.findall(self._inline)))
        raw_value = cell.findtext(self._value)
        if not raw_value:
            return None
        if cell_type == "s":
            return self._shared[int(raw_value)]
        if cell_type == "b" and not keep_raw:
            return str(raw_value == "1")
        return _format_number(raw_value, keep_raw) if cell_type == "n" else raw_value

    def _joined_text(self, element: Element) -> str:
        return "".join(
            node.findtext(self._text, "")
            for node in (element, *element.findall(self._run))
        )

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        if self._archive.getinfo(part).file_size <= _PARSE_CHUNK_BYTES:
            return self._parsed(part).iter(tag)
        return self._streamed_elements(part, tag)

    def _parsed(self, part: str) -> Element:
        with self._open(part) as stream:
            return fromstring(stream.read())

    def _open(self, part: str) -> IO[bytes]:
        if self._archive.getinfo(part).file_size > self._max_bytes:
            raise ValueError("The part is too large for one task.")
        return self._archive.open(part)

    def _streamed_elements(self, part: str, tag: str) -> Iterator[Element]:
        with self._open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _linked_parts(self, part: str) -> dict[str, str]:
        """Return the archive paths that `part` references, keyed by both relationship ID and relationship type."""
        folder, name = posixpath.split(part)
        parts = {}
        for rel in self._parsed(posixpath.join(folder, "_rels", f"{name}.rels")):
            path = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                path
            )
        return parts


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _format_number(raw_value: str, keep_raw: bool) -> str:
    """Format whole numbers as plain digits, so that a numeric project ID matches the same ID entered as text."""
    if raw_value.isdigit():
        return raw_value
    number = float(raw_value)
    if number.is_integer():
        return str(int(number))
    return repr(number) if math.isfinite(number) and not keep_raw else raw_value


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_size = max(
            1, batch.num_rows * _COMPRESSED_BYTES_PER_BATCH // max(1, batch.nbytes)
        )
        yield from (
            batch.slice(start, chunk_size)
            for start in range(0, batch.num_rows, chunk_size)
        )
