"""Tests that queries match their reference SQL and handle empty tables, and that the pipeline removes injected bad data."""

import itertools
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from carbon_ledger.llm import queries
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows, run_sql

SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
ALL_QUERIES = (
    queries.document_languages,
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.source_mix,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.document_quality,
    queries.document_licences,
    queries.near_duplicates,
    corpus_pipeline.run,
)


def write_tables(spark, folder: Path, **rows: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        with_conflicting_columns(
            create_literal_df(spark, rows.get(name, []), schema)
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [queries.archived_pages, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, generated_tables, query):
    result_df = query(spark, generated_tables)
    expected = run_sql(queries.get_reference_sql(query.__name__), generated_tables)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


def test_empty_tables_return_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    jobs = (
        lambda query=query: query(spark.newSession(), folder).collect()
        for query in ALL_QUERIES
    )
    results = run_concurrently(spark, *jobs)
    assert results == [[]] * len(ALL_QUERIES)


def test_removes_repeats_over_50_words_regardless_of_byte_length(spark):
    rng = Random(2)
    passage, fifty_words, left, right = (
        generate_text(rng, n_words) for n_words in (51, 50, 30, 30)
    )
    letters = " ".join(rng.choices("abcdefgh", k=51))
    long_words = generate_text(rng, 30, "kalomine sutaripo")
    assert len(letters) < len(passage) < 400 <= len(long_words)
    removal_cases = [
        (delimiter + text + delimiter, delimiter * 2)
        for text in (passage, long_words)
        for delimiter in "<>"
    ]
    removal_cases += [(f"one\n{letters} two", "one\n two"), (letters, None)]
    unchanged_texts = [
        f"red. {fifty_words} seven",
        f"blue. {fifty_words} six",
        f"{left} {right}",
        f"{left} 1",
        f"2 {right}",
    ]
    cases = list(enumerate([*removal_cases, *zip(unchanged_texts, unchanged_texts)]))
    result_df = corpus_pipeline.cut_repeats(
        spark, documents(spark, [(doc_id, text) for doc_id, (text, _) in cases]), ""
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, (_, expected) in cases if expected],
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = Random(1)
    passage = generate_text(rng, 90)
    question = generate_text(rng, 20)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(200)}
    # "grumblewort" is a made-up placeholder for a toxic term.
    toxic_texts = {
        doc_id: f"{generate_text(rng, 40)} grumblewort {generate_text(rng, 40)}"
        for doc_id in range(200, 240)
    }
    injected_texts = {
        300: texts[7],
        301: texts[8].upper(),
        302: None,
        303: "",
        304: f"{generate_text(rng, 50)} {question.title()}",
    }
    injected_texts |= {
        None: generate_text(rng, 30),
        305: f"{'word ' * 200_000}{question}",
    }
    unique_parts = {
        doc_id: (
            generate_text(rng, 300) + delimiter,
            delimiter + generate_text(rng, 300),
        )
        for doc_id, delimiter in ((400, "<"), (401, ">"))
    }
    texts |= (
        toxic_texts
        | injected_texts
        | {doc_id: passage.join(parts) for doc_id, parts in unique_parts.items()}
    )
    sources = itertools.cycle(["a", "b", None])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(230)]
    folder = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[0]],
        labels=labels,
        benchmark=[(1, question)],
    )

    docs, remaining_ids = queries.read_table(spark, folder, "documents"), set(texts)
    removed_ids_by_stage = toxic_texts.keys(), {300, 301, 303}, set(), {304, 305}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder))
        remaining_ids -= removed_ids
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    texts |= {doc_id: "".join(parts) for doc_id, parts in unique_parts.items()}
    expected = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]))
        for doc_id in remaining_ids
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)

    corpus_pipeline.main([folder, f"{folder}/mix"])
    mixed_rows = spark.read.parquet(f"{folder}/mix").collect()
    assert all(
        row.doc_id in remaining_ids and row.text == texts[row.doc_id]
        for row in mixed_rows
    )
    word_counts = [
        sum(len((row.text or "").split()) for row in mixed_rows if row.source == source)
        for source in ("a", "b", None)
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.02
    )
