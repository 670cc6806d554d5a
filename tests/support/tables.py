"""Helpers for building small raw tables. Pass bill and usage lines without row IDs; these are added automatically."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carbon_ledger import Allocation, allocate
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources.exports import EXPORTS_SCHEMA
from carbon_ledger.sources.tables import create_literal_df
from carbon_ledger.sources.workbooks import WORKBOOKS_SCHEMA

Rows = Sequence[tuple]

_SCHEMAS = {
    BILL.table: BILL.schema,
    USAGE.table: USAGE.schema,
    "bill_revisions": BILL.revision_schema,
    "usage_revisions": USAGE.revision_schema,
    "workbook_files": WORKBOOKS_SCHEMA,
    "csv_exports": EXPORTS_SCHEMA,
    "lever_rules": "lever string, match_kind string, match_text string, reduction_rate double",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after 2025-04-01 00:00 UTC."""
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(hours=offset)


def add_row_numbers(lines: Rows) -> list[tuple]:
    return [(row_number, *line) for row_number, line in enumerate(lines, start=1)]


def create_raw_bill_df(spark: SparkSession, lines: Rows) -> DataFrame:
    return create_literal_df(spark, add_row_numbers(lines), BILL.schema)


def create_raw_usage_df(spark: SparkSession, lines: Rows) -> DataFrame:
    return create_literal_df(spark, add_row_numbers(lines), USAGE.schema)


def build_allocation(spark: SparkSession, bill: Rows, usage: Rows) -> Allocation:
    return allocate(create_raw_bill_df(spark, bill), create_raw_usage_df(spark, usage))


def billed(
    sku: str | None,
    kg: float | None,
    provider: str | None = "a",
    category: str = "compute",
) -> tuple:
    return provider, sku, "shared", category, kg


def used(
    sku: str | None,
    project: str,
    share: float | None,
    provider: str | None = "a",
    region: str = "eu",
) -> tuple:
    return provider, sku, project, region, share


def write_tables(
    folder: Path, bill: Rows = (), usage: Rows = (), **other_tables: Rows
) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    tables = {
        BILL.table: add_row_numbers(bill),
        USAGE.table: add_row_numbers(usage),
        **other_tables,
    }
    folder.mkdir(exist_ok=True)
    for name, ddl in _SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
