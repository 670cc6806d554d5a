"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and applies one operator to all rows."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    when,
)

from carbon_ledger.llm.decontamination import Benchmark, find_contamination
from carbon_ledger.llm.kneser_ney import train_ngram_model
from carbon_ledger.llm.language import identify_language, train_language_model
from carbon_ledger.llm.licences import scan_licences, train_licence_model
from carbon_ledger.llm.mixing import MixConfig, plan_mix
from carbon_ledger.llm.neighbours import build_index, search_index
from carbon_ledger.llm.quality import score_quality
from carbon_ledger.llm.repeats import find_repeats
from carbon_ledger.llm.simhash import cluster_near_duplicates
from carbon_ledger.llm.toxicity import score_toxicity, train_toxicity_model
from carbon_ledger.llm.warc import read_archives, write_archives
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.0, max_copies=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for `archived_pages` or `benchmark_overlap`. It expects the tables as views."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return the record metadata. A corrupt record fails the query."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    record_type = when(col("error").isNull(), col("record_type")).otherwise(
        raise_error(col("error"))
    )
    records = read_archives(spark, archive_path).withColumn("record_type", record_type)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    is_held_out = _in_fold(1, of=3)
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words sampled from each document under the default mix configuration."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"), DEFAULT_MIX_CONFIG)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate spans of at least 400 bytes, and hash the remaining text.

    The last three columns also count duplicate passages of over 50 words that have too few bytes to be removed.
    """
    return find_repeats(read_table(spark, folder, "documents"), report_words=51).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _sum_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _sum_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
        (size("passages") > 0).alias("has_repeat"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlapping words and matched benchmark items, using 10-gram matching."""
    benchmark = Benchmark(read_table(spark, folder, "benchmark"))
    return find_contamination(read_table(spark, folder, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's perplexity and `keep` flag with a model trained on all documents labelled as good."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    good_ids = labels.filter("quality = 1").select("doc_id")
    training_docs = balanced_join(
        docs.select("doc_id", "text"),
        good_ids,
        ["doc_id"],
        "left_semi",
        left_id=["text"],
    )
    model = train_ngram_model(training_docs)
    return score_quality(docs, model).select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", "keep"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document, and count the predictions not confirmed by template matching."""
    docs = read_table(spark, folder, "documents")
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        "licence",
        array_join("licences", ",").alias("licences"),
        expr(
            "get(filter(findings, finding -> finding.confirmed), 0).probability AS probability"
        ),
        expr(
            "bigint(size(filter(findings, finding -> NOT finding.confirmed))) AS n_unconfirmed"
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def _sum_span_bytes(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to this fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
