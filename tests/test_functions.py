"""Tests for text, number and label column expressions. The malformed values are synthetic test data."""

import sys
from collections.abc import Callable, Iterable

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from carbon_ledger.functions import labels, numbers, text
from carbon_ledger.sources.tables import create_literal_df


def evaluate_column_function(
    spark,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(
    spark,
    function: Callable[[Column], Column],
    expected: dict,
    data_type: str = "string",
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITESPACE + "a!~\x00\x7f\N{ZERO WIDTH SPACE}à監🌱", max_size=6),
        min_size=50,
    )
)
def test_strip_and_collapse_whitespace_match_python(spark, values):
    assert evaluate_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert evaluate_column_function(
        spark, lambda _: text.normalize_text("value"), values
    ) == [value.strip() for value in values]
    assert evaluate_column_function(spark, text.collapse_whitespace, values) == [
        " ".join(value.split()) for value in values
    ]


def test_fold_text_lowercases_non_ascii_letters(spark):
    assert_maps(spark, text.fold_text, {"GEBÜHR \t Für": "gebühr für", None: None})


def test_composite_key_propagates_nulls(spark):
    assert_maps(
        spark,
        lambda _: text.composite_key("value", "value"),
        {"a": "a || a", "": " || ", None: None},
    )


def test_dot_is_wildcard_only_in_regex_mode(spark):
    values = ["I3.4xLarge", "i3-4xlarge", "i3\r4xlarge", "i3\n4xlarge", None]
    literal_matches = evaluate_column_function(
        spark, lambda sku: text.text_matches(sku, "i3.4X"), values
    )
    regex_matches = evaluate_column_function(
        spark, lambda sku: text.text_matches(sku, "i3.4X", regex=True), values
    )
    assert literal_matches == [True, False, False, False, False]
    assert regex_matches == [True, True, True, False, False]


def test_truthy_parses_boolean_strings(spark):
    assert_maps(
        spark,
        text.truthy,
        {"True": True, "1": True, "YES": True, "y": False, "0": False, None: False},
    )


def test_parse_number_handles_numeric_strings_and_null_tokens(spark):
    expected = {
        " 1.5\t": 1.5,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-3": 0.001,
        " ": None,
        "N/A": None,
        "NaN": None,
        None: None,
    }
    assert_maps(spark, lambda _: numbers.parse_number("value", "amount"), expected)


@pytest.mark.parametrize(
    "value", ["abc", "1d", "1,204.50", "Infinity", "0x1p3", "1 2", "nan", "١٢"]
)
def test_parse_number_raises_on_invalid_input(spark, value):
    with pytest.raises(SparkRuntimeException, match="amount is not a number"):
        evaluate_column_function(
            spark, lambda _: numbers.parse_number("value", "amount"), [value]
        )


def test_parse_percent_always_divides_by_100(spark):
    expected = {
        "12.5%": 0.125,
        "12.5": 0.125,
        " 12.5%% ": 0.125,
        "-5e1%": -0.5,
        "x": None,
        "%": None,
        "1%2": None,
    }
    assert_maps(spark, numbers.parse_percent, expected)


def test_scale_count_rounds_half_to_even(spark):
    expected = {0: 1, 50: 1, 150: 2, 250: 2, 350: 4}
    assert_maps(
        spark,
        lambda count: numbers.scale_count(count, 0.01, minimum=1),
        expected,
        "bigint",
    )


def test_division_by_zero_is_null(spark):
    assert_maps(
        spark,
        lambda value: numbers.safe_ratio(lit(1.0), value),
        {0.0: None, 4.0: 0.25},
        "double",
    )


def test_short_region_strips_domain_suffix(spark):
    expected = {
        "us.west.hosting.example": "us.west",
        "eu.partner.test": "eu",
        "NA": "NA",
        ".hosting.example": "",
    }
    assert_maps(spark, labels.short_region, expected)


def test_elevated_band_bounds_are_inclusive(spark):
    assert_maps(
        spark,
        labels.intensity_band,
        {0.99: "low", 1.0: "elevated", 1.5: "elevated", 1.51: "high"},
        "double",
    )
