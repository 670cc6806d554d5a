"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

import re
import zlib
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_ledger.llm import language, queries
from carbon_ledger.llm.language import identify_language, train_language_model
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "zür ach ein sch tz", "cc": "да не про ско"}


def count_greedy_phrases(text: str, sample: bytes) -> int:
    normalized = b"".join(
        word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    n_phrases = 0
    for start in range(0, len(normalized), language.PASSAGE_BYTES):
        remaining = normalized[start : start + language.PASSAGE_BYTES]
        while remaining:
            match_length = max(
                size
                for size in range(min(len(remaining), len(sample)) + 1)
                if remaining[:size] in sample
            )
            remaining, n_phrases = remaining[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.text("abé ", min_size=1, max_size=40),
    st.lists(st.tuples(st.text("aAbcÉ .1"), st.sampled_from([1, 70])), min_size=1),
)
def test_phrase_counts_match_greedy_longest_match_parsing(sample, text_repeats):
    texts = [text * repeats for text, repeats in text_repeats]
    phrase_counts, _ = language.count_phrases(
        pa.array(texts), [language.build_suffix_automaton(sample.encode())]
    )
    assert phrase_counts[:, 0].tolist() == [
        count_greedy_phrases(text, sample.encode()) for text in texts
    ]


def test_handles_edge_cases_and_scores_full_text(spark, capsys):
    rng = Random(1)
    training_rows = [
        (None, generate_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    edge_case_rows = [
        (1, None, "nulls"),
        (2, "12 + 3", "digits"),
        (3, "kalo mine", None),
        (4, "q", "tiny"),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, [*training_rows, *edge_case_rows])),
        sample_docs=3,
    )
    assert model.languages == ["aa", "bb", "cc", "tiny"]

    mostly_bb = f"{generate_text(rng, 3000, SYLLABLES['aa'])} {generate_text(rng, 150_000, SYLLABLES['bb'])}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("42 … 🙂", "und"),
        ("ДАНЕ ПРОСКО!", "cc"),
        (mostly_bb, "bb"),
    ]
    cases += [("kalo", "aa")] * 2
    predictions_df = identify_language(
        with_conflicting_columns(
            documents(spark, [(None, text, "bb") for text, _ in cases])
        ),
        model,
    )
    assert_rows(predictions_df.select("text", "lang_pred"), cases)
    assert all(
        0 <= row.score <= 1 and row["a.b"] == "mine" for row in predictions_df.collect()
    )
    assert "Exchange" not in capture_plan(predictions_df, capsys)


def test_ties_resolve_to_first_language_and_empty_model_predicts_und(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert_rows(
        identify_language(docs, train_language_model(docs)).select(
            "lang_pred", "score"
        ),
        [("yy", 0.5)] * 2,
    )
    assert_rows(
        identify_language(docs, train_language_model(docs.limit(0))).select(
            "lang_pred"
        ),
        [("und",)] * 2,
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs, max_languages=1)


def test_held_out_accuracy(spark, generated_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(generated_tables, "documents")
    }
    rows = queries.document_languages(spark, generated_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.95 * len(is_correct)
