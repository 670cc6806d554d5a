"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carbon_ledger.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# The operators' intermediate and output column names, plus one that needs quoting and one that differs only in case.
CONFLICTING_COLUMNS = (
    *(
        "_id",
        "_content",
        "anchor",
        "bits",
        "component",
        "copies",
        "copy",
        "count",
        "data",
        "digest",
        "doc",
        "docs",
    ),
    *(
        "draw",
        "findings",
        "fingerprint",
        "group",
        "items",
        "keep",
        "kept",
        "key",
        "mask",
        "n_words",
        "payload",
    ),
    *(
        "perplexity",
        "place",
        "rank",
        "row",
        "score",
        "shard",
        "size",
        "spans",
        "target",
        "toxic",
        "a.b",
        "TAKEN",
    ),
)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. The last two fields default to null."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
