"""Tests that the automaton's matches and spans agree with a brute-force comparison of word windows."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_ledger.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from carbon_ledger.llm.texts import ALPHANUMERIC, Words
from carbon_ledger.llm.window_sieve import WindowBloomFilter
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows
from tests.support.plans import get_formatted_plan, recording_plans, stored_plans

ITEMS_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(st.text("ab ", max_size=24), min_size=1, max_size=5)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, item_words)
        for item_id, item_text in items
        if (item_words := tokenize(item_text))
    ):
        size = min(window, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def run_prefilter(
    items: list[str], texts: list[str], window: int, filter_bytes: int
) -> list[bool]:
    bloom_filter = WindowBloomFilter(np.zeros(filter_bytes, np.uint8), window)
    bloom_filter.add(Words.split(pa.array(items), ALPHANUMERIC))
    return bloom_filter.may_hold(Words.split(pa.array(texts), ALPHANUMERIC)).tolist()


@pytest.mark.parametrize(
    "sizes", [{}, {"part_bytes": 80}, {"part_bytes": 80, "sieve_bytes": 1}]
)
def test_overlapping_windows_and_edge_cases_match_brute_force_across_part_sizes(
    spark, sizes
):
    rng = Random(1)

    def random_text(n_words: int) -> str:
        spellings = ["a", "A", "ab", "É", "é", "7"]
        separators = [" ", ", ", "\n", "_"]
        return "".join(
            rng.choice(spellings) + rng.choice(separators) for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 9))) for item_id in range(5, 15)]
    items += [(5, random_text(6)), (None, random_text(5)), (1, None), (2, "?!")]
    texts = [None, "", "...", *(random_text(rng.randrange(30)) for _ in range(200))] * 2
    benchmark = Benchmark(
        with_conflicting_columns(create_literal_df(spark, items * 2, ITEMS_SCHEMA)),
        window=4,
        **sizes,
    )
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        benchmark,
    )
    expected = [(text, *brute_force_contamination(text, items, 4)) for text in texts]
    assert_rows(
        result_df.select("text", "n_words", "n_hit", "items", "contaminated"), expected
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 5))
def test_large_bloom_filter_passes_only_contaminated_texts(items, texts, window):
    expected = [
        brute_force_contamination(text, list(enumerate(items)), window)[-1]
        for text in texts
    ]
    assert run_prefilter(items, texts, window, 2**16) == expected


def test_benchmark_sized_bloom_filter_has_few_false_positives():
    rng = Random(3)
    items = [generate_text(rng, 50) for _ in range(1000)]
    clean_texts = [generate_text(rng, 200) for _ in range(500)]
    passed = run_prefilter(items, items + clean_texts, 10, sum(map(len, items)))
    assert all(passed[: len(items)]) and sum(passed[len(items) :]) <= 1


def test_multipart_benchmark_scans_corpus_twice(spark, tmp_path):
    rng = Random(4)
    items = [(item_id, generate_text(rng, 15)) for item_id in range(30)]
    texts = [
        *(generate_text(rng, 40) for _ in range(50)),
        *(f"{generate_text(rng, 5)} {text}" for _, text in items),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/raw")
    benchmark = Benchmark(create_literal_df(spark, items, ITEMS_SCHEMA), part_bytes=600)
    with recording_plans(), stored_plans() as plans:
        clean_df = drop_contaminated(
            spark.read.parquet(f"{tmp_path}/raw").filter("doc_id != -12345"), benchmark
        )
    assert len(benchmark.parts()) > 3
    assert (
        sum(
            plan.count("EqualTo(doc_id,-12345)")
            for plan in [*plans, get_formatted_plan(clean_df)]
        )
        == 2
    )
    assert_rows(clean_df.select("doc_id"), [(doc_id,) for doc_id in range(50)])


def test_spans_index_original_text_and_matches_do_not_cross_documents(spark, capsys):
    schema = "item_id string, question string, answer string"
    items_df = create_literal_df(
        spark, [("q1", "Où est la gare?", "second left")], schema
    )
    benchmark = Benchmark(items_df, ["question", "answer"])
    long_text = f"{generate_text(Random(2), 200_000)} 🙂 où  EST—\n la où--est, LA gare! ÿ Second\tleft"
    texts = [
        long_text,
        "the second",
        "left over",
        "second left",
        "second left.",
        "second leftover",
    ]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    contaminated_df = find_contamination(docs, benchmark).filter("contaminated")
    plan = capture_plan(contaminated_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    passages = {
        row.doc_id: [row.text[start:end] for start, end in row.spans]
        for row in contaminated_df.collect()
    }
    assert passages == {
        0: ["où--est, LA gare", "Second\tleft"],
        3: ["second left"],
        4: ["second left"],
    }
    assert_rows(drop_contaminated(docs, benchmark).select("doc_id"), [(1,), (2,), (5,)])


def test_empty_benchmark_matches_nothing(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]),
        Benchmark(create_literal_df(spark, [], ITEMS_SCHEMA)),
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "items", "spans"), [(2, 0, [], [])]
    )
