"""Numeric parsing and shared sum, ratio and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    rtrim,
    try_divide,
    when,
)

from carbon_ledger.functions.text import strip, strip_sql

# Spreadsheet placeholders for missing numeric values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# A plain cast would also accept '3d', '1f', '0x1p3' and 'Infinity'.
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _try_parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_bad_number(text: Column) -> Column:
    """Return whether `text` is neither a decimal number nor a missing value."""
    stripped = strip(text)
    return (
        text.isNotNull() & ~stripped.rlike(_DECIMAL) & ~stripped.isin(*MISSING_TOKENS)
    )


def parse_number_sql(text: str, label: str) -> str:
    """Return the SQL equivalent of `parse_number` for the SQL expression `text`, usable in view definitions."""
    stripped = strip_sql(text)
    return (
        f"CASE WHEN {stripped} RLIKE r'{_DECIMAL}' THEN double({stripped}) "
        f"WHEN {stripped} NOT IN {MISSING_TOKENS} THEN raise_error('{label} is not a number: ' || {text}) END"
    )


def parse_number(column: str, label: str) -> Column:
    """Parse a decimal string as a double. Missing values become null; invalid values raise an error naming `label`."""
    return expr(parse_number_sql(f"`{column}`", label))


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction, with or without trailing percent signs. Invalid values become null."""
    return _try_parse_decimal(rtrim(strip(text), lit("%"))) / 100


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if where is None else when(where, value)))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return try_divide(numerator, denominator)


def scale_count(count: Column, factor: float, minimum: int = 0) -> Column:
    """Multiply `count` by `factor` and round half to even, returning an integer of at least `minimum`."""
    return greatest(bround(count * factor).cast("bigint"), lit(minimum))
