"""Expressions for trimming, normalizing, concatenating and matching strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    expr,
    lit,
    lower,
    regexp_replace,
    rlike,
    trim,
    when,
)

# Matches `str.strip`: includes tabs, line breaks, no-break and ideographic spaces, but not zero-width characters.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_ESCAPED_WHITESPACE = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)

KEY_SEPARATOR = " || "


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    return btrim(text, lit(WHITESPACE))


def strip_sql(text: str) -> str:
    """Return the SQL equivalent of `strip` for the SQL expression `text`, usable in view definitions.

    Trimming by a set of characters decodes the whole string and triples the cost of a scan, so values that begin and
    end with a printable ASCII byte skip the trim.
    """
    last_byte = f"substring(cast({text} AS binary), -1)"
    is_trimmed = (
        f"{text} >= '!' AND {text} < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return f"if({is_trimmed}, {text}, btrim({text}, '{_ESCAPED_WHITESPACE}'))"


def normalize_text_sql(text: str) -> str:
    """Return the SQL equivalent of `normalize_text` for the SQL expression `text`."""
    return f"coalesce({strip_sql(text)}, '')"


def normalize_text(column: str) -> Column:
    """Trim a string column and replace null with an empty string."""
    return expr(normalize_text_sql(f"`{column}`"))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    is_simple_ascii = ~contains(text, lit("  ")) & rlike(text, lit(r"\A[ -~]*+\z"))
    return when(is_simple_ascii, trim(text)).otherwise(
        trim(regexp_replace(text, r"(?U)[\s\x1c-\x1f]+", " "))
    )


def fold_text(text: Column | str) -> Column:
    """Normalize text for comparison by collapsing whitespace and lowercasing."""
    return lower(collapse_whitespace(text))


def composite_key_sql(*columns: str) -> str:
    """Return SQL that concatenates columns into a readable key. The key is null if any column is null.

    Separators inside values are not escaped, so the key is for display only. Join on the individual columns.
    """
    return (
        "concat("
        + f", '{KEY_SEPARATOR}', ".join(f"`{column}`" for column in columns)
        + ")"
    )


def composite_key(*columns: str) -> Column:
    """Return `composite_key_sql` as a column expression."""
    return expr(composite_key_sql(*columns))


def text_matches(
    text: Column, pattern: str, regex: bool = False, lower_text: Column | None = None
) -> Column:
    """Return whether `text` contains `pattern`, ignoring case. Null input returns false.

    In regex mode, the dot matches any character except a line feed. Pass `lower_text` to reuse a lowercased column
    across multiple searches.
    """
    lower_text = lower(text) if lower_text is None else lower_text
    is_match = (
        text.rlike(f"(?iud){pattern}")
        if regex
        else lower_text.contains(pattern.lower())
    )
    return coalesce(is_match, lit(False))


def truthy(text: Column) -> Column:
    """Parse a boolean flag: 'true', '1' and 'yes' (case-insensitive) are true; anything else is false."""
    return coalesce(lower(text).isin("true", "1", "yes"), lit(False))
