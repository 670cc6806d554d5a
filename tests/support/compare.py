"""Helpers for comparing a DataFrame against expected rows or its SQL definition."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from carbon_ledger.queries.definitions import build_definition_sql


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, comparing floats with a relative tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_definition(name: str, data_dir: str) -> list[Row]:
    """Run the SQL definition of `name` and return its rows."""
    return [
        Row(**fields)
        for fields in run_sql(build_definition_sql(name), data_dir).to_pylist()
    ]


def get_sku_key(row: Row) -> tuple[str, str]:
    return row.provider, row.sku


def assert_matches_definition(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `actual_df` has the same columns, types and rows as the SQL definition of `name`."""
    got = actual_df.toArrow()
    wanted = run_sql(build_definition_sql(name), data_dir)
    assert [(f.name, f.type.id) for f in got.schema] == [
        (f.name, f.type.id) for f in wanted.schema
    ], got.schema
    assert_rows(collect_rows(got), collect_rows(wanted))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-numeric values first, so floating-point error in a measure does not reorder rows."""
    numbers = [
        float(f"{value:.7g}") if isinstance(value, float) else value
        for value in row
        if _is_number(value)
    ]
    return [
        (i, str(value)) for i, value in enumerate(row) if not _is_number(value)
    ], numbers


def _is_number(value: object) -> bool:
    return isinstance(value, int | float)
