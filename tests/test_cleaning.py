"""Test validation and cleaning of raw rows. The malformed values are synthetic."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from carbon_ledger import SchemaError, allocate, clean_bill, clean_usage
from carbon_ledger.operators.cleaning import stage_bill
from carbon_ledger.sources.tables import create_literal_df
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import USAGE_HEADER
from tests.support.tables import billed, create_raw_bill_df, create_raw_usage_df

DIRTY_ROWS = [("\ta ", " Big  Disk\n", None, " ", math.nan)]


def test_cleaning_fills_null_strings_and_staging_preserves_them(spark):
    expected_cleaned = [
        (1, "a", "Big  Disk", "", "", None, "a || Big  Disk", "a || Big  Disk ||  || ")
    ]
    assert_rows(clean_bill(create_raw_bill_df(spark, DIRTY_ROWS)), expected_cleaned)
    assert_rows(
        stage_bill(create_raw_bill_df(spark, DIRTY_ROWS)),
        [(1, "a", "Big  Disk", None, "", None, "a || Big  Disk", None)],
    )


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_bill(create_raw_bill_df(spark, DIRTY_ROWS))
    assert_rows(clean_bill(cleaned_df), collect_rows(cleaned_df))


def test_schema_error_lists_missing_columns_of_both_inputs(spark):
    with pytest.raises(
        SchemaError, match="bill .*: sku, emissions_kg.*usage .*: region_name"
    ):
        allocate(
            create_raw_bill_df(spark, []).drop("sku", "emissions_kg"),
            create_raw_usage_df(spark, []).drop("region_name"),
        )


def test_extra_columns_are_preserved_in_overhead_and_dropped_in_staging(spark):
    bill_df = create_raw_bill_df(spark, [billed("disk", 1.0)]).withColumn(
        "cost centre", lit("ops")
    )
    assert (
        allocate(bill_df, create_raw_usage_df(spark, []))
        .overhead()
        .first()["cost centre"]
        == "ops"
    )
    assert "cost centre" not in stage_bill(bill_df).columns


def test_clean_usage_handles_padded_headers_numeric_ids_and_missing_row_ids(spark):
    rows = [
        ("a", "disk", 43.0, "NA", "0.5"),
        ("a", "disk", 12345678901.0, "NA", "N/A"),
        ("a", "disk", 1.5, "NA", ""),
    ]
    sheet_df = create_literal_df(
        spark, rows, "a string, b string, c double, d string, e string"
    )
    cleaned_df = clean_usage(
        sheet_df.toDF(*(f" {header} " for header in USAGE_HEADER))
    ).orderBy("usage_row")
    expected = [("43", "NA", 0.5), ("12345678901", "NA", None), ("1.5", "NA", None)]
    assert_rows(
        cleaned_df.select("project_id", "region_name", "input_share"),
        expected,
        ordered=True,
    )


def test_non_numeric_measure_is_rejected(spark):
    bill_df = create_raw_bill_df(spark, [billed("disk", 1.0)])
    with pytest.raises(SchemaError, match="emissions_kg must hold numbers"):
        clean_bill(bill_df.withColumn("emissions_kg", lit(True)))
    with pytest.raises(SparkRuntimeException, match="emissions_kg is not a number: 3d"):
        clean_bill(bill_df.withColumn("emissions_kg", lit("3d"))).collect()
