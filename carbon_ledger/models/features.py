"""Shared model features: SKU description tokenization and the train/test split of keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    when,
)

_HOLDOUT_MODULUS = 5

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]++"


def sku_words() -> Column:
    """Tokenize the `sku` column into lowercase words, in order, excluding numbers and codes that contain digits."""
    return regexp_extract_all(lower("sku"), lit(rf"(?U)\b{_WORD_PATTERN}\b"), 0)


def sku_word_pairs() -> Column:
    """Extract bigrams of `sku_words` that are separated by a single space in the original text."""
    return regexp_extract_all(
        lower("sku"), lit(rf"(?U)\b(?=({_WORD_PATTERN} {_WORD_PATTERN})\b)"), 1
    )


def key_terms() -> Column:
    """Return the distinct words of a key's SKU plus a provider token. The array is never empty."""
    return array_append(
        array_distinct(sku_words()), concat(lit("provider="), "provider")
    )


def key_role(is_labeled: Column, is_unbilled: Column) -> Column:
    """Return 'train' or 'test' for labeled keys, 'unbilled' for keys to predict, and null otherwise.

    A labeled key is held out for testing if its `first_bill_row` is divisible by five.
    """
    is_holdout = col("first_bill_row") % _HOLDOUT_MODULUS == 0
    return (
        when(is_labeled & is_holdout, "test")
        .when(is_labeled, "train")
        .when(is_unbilled, "unbilled")
    )
