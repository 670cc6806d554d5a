"""Convert raw rows to typed rows with normalized join keys.

There are two null policies for text. *Cleaning*, for the analysis, replaces null with '', which matches '' in joins.
*Staging*, for the warehouse, preserves nulls, which never match. Both trim text while preserving case and inner
whitespace, convert NaN to null, and never drop or merge rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import (
    FractionalType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from carbon_ledger.errors import SchemaError
from carbon_ledger.functions.numbers import parse_number_sql
from carbon_ledger.functions.text import composite_key, normalize_text_sql, strip_sql
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, USAGE, SourceLayout


def clean_bill(raw_df: DataFrame) -> DataFrame:
    """Clean the bill for the analysis and add its bridge key and full-grain key. Extra columns are preserved."""
    return clean_source(raw_df, BILL)


def clean_usage(raw_df: DataFrame) -> DataFrame:
    """Clean the usage for the analysis and add its bridge key. Extra columns are preserved."""
    return clean_source(raw_df, USAGE)


def stage_bill(raw_df: DataFrame) -> DataFrame:
    """Stage the bill for the warehouse, preserving nulls and dropping extra columns."""
    return _stage_source(raw_df, BILL)


def stage_usage(raw_df: DataFrame) -> DataFrame:
    """Stage the usage for the warehouse, preserving nulls and dropping extra columns."""
    return _stage_source(raw_df, USAGE)


def clean_source(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Clean a bill or usage input that has either canonical column names or spreadsheet headers."""
    return with_text_keys(with_row_id(clean_lines(raw_df, layout), layout), layout)


def clean_lines(
    raw_df: DataFrame, layout: SourceLayout, keep_nulls: bool = False
) -> DataFrame:
    """Trim the text columns and cast the measure of any DataFrame that has the columns of `layout`.

    Raises:
        SchemaError: If columns are missing or the measure has an unsupported type. Non-numeric text in the measure
            fails the Spark job that first reads it.
    """
    df = normalize_headers(raw_df, layout)
    return df.withColumns(
        {
            name: expr(sql)
            for name, sql in build_cleaning_sql(df, layout, keep_nulls).items()
        }
    )


def build_cleaning_sql(
    raw_df: DataFrame, layout: SourceLayout, keep_nulls: bool
) -> dict[str, str]:
    """Map each column of `layout` to the SQL that cleans it from `raw_df`. The warehouse views use the same SQL."""
    df = normalize_headers(raw_df, layout)
    require_columns(df, layout.columns, layout.name)
    source_fields = dict(zip(df.columns, raw_df.schema, strict=True))
    clean_text_sql = strip_sql if keep_nulls else normalize_text_sql
    dimension_sql = {
        name: clean_text_sql(_build_text_sql(source_fields[name]))
        for name in layout.dimensions
    }
    return {
        **dimension_sql,
        layout.measure: _build_measure_sql(
            source_fields[layout.measure], layout.measure
        ),
    }


def normalize_headers(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Trim column names and map spreadsheet headers to canonical column names."""
    header_to_column = {header: column for column, header in layout.headers.items()}
    names = [
        header_to_column.get(name.strip(), name.strip()) for name in raw_df.columns
    ]
    return raw_df if names == raw_df.columns else raw_df.toDF(*names)


def require_columns(df: DataFrame, required: Sequence[str], label: str) -> None:
    """Raise a single `SchemaError` listing any `required` columns missing from `df`."""
    if missing := [column for column in required if column not in df.columns]:
        raise SchemaError(f"The {label} lacks required columns: {', '.join(missing)}.")


def require_sources(raw_bill: DataFrame, raw_usage: DataFrame) -> None:
    """Validate both inputs and raise a single `SchemaError` listing any missing columns."""
    error_messages = []
    for raw_df, layout in ((raw_bill, BILL), (raw_usage, USAGE)):
        try:
            require_columns(
                normalize_headers(raw_df, layout), layout.columns, layout.name
            )
        except SchemaError as error:
            error_messages.append(str(error))
    if error_messages:
        raise SchemaError(" ".join(error_messages))


def with_text_keys(df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Add the human-readable composite keys defined by `layout`."""
    return df.withColumns(
        {
            name: composite_key(*key_columns)
            for name, key_columns in layout.text_keys.items()
        }
    )


def with_row_id(df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Add a row ID in input order if there is none, materializing the result to keep the IDs stable."""
    if layout.row_id in df.columns:
        return df
    return materialize(
        df.select((monotonically_increasing_id() + 1).alias(layout.row_id), "*")
    )


def _stage_source(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    df = with_row_id(clean_lines(raw_df, layout, keep_nulls=True), layout)
    return with_text_keys(df.select(layout.row_id, *layout.columns), layout)


def _build_text_sql(field: StructField) -> str:
    """Build a SQL string cast that formats whole numbers as integers, so numeric and text project IDs match."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, FractionalType):
        return f"if({quoted_name} = try_cast({quoted_name} AS bigint), string(bigint({quoted_name})), string({quoted_name}))"
    return f"string({quoted_name})"


def _build_measure_sql(field: StructField, label: str) -> str:
    if isinstance(field.dataType, StringType):
        return parse_number_sql(f"`{field.name}`", label)
    if isinstance(field.dataType, NumericType | NullType):
        return f"nanvl(double(`{field.name}`), NULL)"
    raise SchemaError(
        f"The column {label} must hold numbers, not {field.dataType.simpleString()}."
    )
