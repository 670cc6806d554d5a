"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, xxhash64

from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import get_top_rows
from carbon_ledger.plans.scratch import materialize

ROW_KEY = ["_id", "_content"]

# The sampling prefilter keeps roughly this multiple of the requested sample size.
_OVERSAMPLING_FACTOR = 2


def row_key(*content_columns: str) -> list[Column]:
    """Build the non-null `ROW_KEY` columns, which identify a document by its id and a hash of `content_columns`.

    Unlike the id alone, the key distinguishes different documents with duplicate or null ids. Unlike a row number, it
    is deterministic across scans and task retries.
    """
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = [col(name).isNull() for name in ("doc_id", *content_columns)]
    key_exprs = coalesce(col("doc_id").cast("long"), lit(0)), xxhash64(
        *null_flags, *content_columns
    )
    return [expr.alias(name) for name, expr in zip(ROW_KEY, key_exprs, strict=True)]


def attach(docs: DataFrame, results: DataFrame, *content_columns: str) -> DataFrame:
    """Left-join `results`, which has at most one row per `row_key`, onto `docs`. Unmatched documents get nulls.

    The join key is computed before the join, so the text is shuffled only if it is used downstream.
    """
    docs, keys = docs.drop(*results.drop(*ROW_KEY).columns), ROW_KEY
    while {name.lower() for name in docs.columns} & set(keys):
        keys = [f"_{name}" for name in keys]
    keyed_docs = docs.withColumns(
        dict(zip(keys, row_key(*content_columns), strict=True))
    )
    return keyed_docs.join(
        results.withColumnsRenamed(dict(zip(ROW_KEY, keys, strict=True))), keys, "left"
    ).drop(*keys)


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as columns. The struct is evaluated once, even if later filters use them."""
    fields = inline(array(struct_column))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def sample_texts(df: DataFrame, group_column: str, sample_size: int) -> DataFrame:
    """Return `group_column` and `text` for up to `sample_size` distinct texts per non-null group, sampled by hash.

    A per-group cutoff first filters out nearly all other rows map-side, so little more than the sample is shuffled.
    """
    hashed = df.select(
        group_column, "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    cutoff = F.min("draw") + _OVERSAMPLING_FACTOR * sample_size / count("*")
    cutoffs = materialize(hashed.groupBy(group_column).agg(cutoff.alias("cutoff")))
    candidates = balanced_join(
        hashed, cutoffs, [group_column], left_id=["draw"]
    ).filter("draw <= cutoff")
    return get_top_rows(
        candidates.distinct(), ["draw"], sample_size, [group_column]
    ).select(group_column, "text")
