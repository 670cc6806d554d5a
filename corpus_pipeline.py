"""From raw documents to a training mix: drop toxic texts and near copies, cut repeats, drop benchmark leaks, and mix.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
return the same columns as their input. Every stage processes texts of any length without truncation, passes extra
columns through regardless of name, and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from carbon_ledger.llm.decontamination import Benchmark, drop_contaminated
from carbon_ledger.llm.mixing import mix_sources
from carbon_ledger.llm.queries import DEFAULT_MIX_CONFIG, read_table
from carbon_ledger.llm.repeats import remove_repeats
from carbon_ledger.llm.simhash import drop_near_duplicates
from carbon_ledger.llm.toxicity import drop_toxic, train_toxicity_model
from carbon_ledger.plans.scratch import materialize_with_cleanup
from carbon_ledger.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Exactly one row is kept per cluster, even if IDs are tied or null. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 51 words or 400 bytes, drop documents left empty, and recompute `n_chars`.

    Null and empty input texts are unchanged. The text of a duplicate row counts as a duplicate span.
    """
    deduped_df = remove_repeats(docs, length=400, words=51)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def filter_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. The `copy` column numbers a document's copies.

    Null is treated as a separate source, and duplicate rows are sampled equally often. A document with no words is
    included once, unless its entire source has no words.
    """
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", filter_contamination),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
