"""Tests that the join-based model matches the Kneser-Ney recursion and its thresholds reject low-quality text."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from carbon_ledger.llm import queries
from carbon_ledger.llm.kneser_ney import compute_log_probabilities, train_ngram_model
from carbon_ledger.llm.quality import score_quality
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney that computes each probability recursively."""

    def __init__(self, texts: list[str | None], order: int, min_count: int):
        self.order, self.min_count = order, min_count
        self.seen = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        counts = Counter(ngram[1:] for ngram in self.seen if len(ngram) > 1)
        counts.update(
            {ngram: count for ngram, count in self.seen.items() if len(ngram) == order}
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram] = count
        for context_length in range(order):
            n = Counter(
                count
                for ngram, count in counts.items()
                if len(ngram) == context_length + 1
            )
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[context_length] = (
                estimates if min(estimates) > 0 else [0.5, 1, 1.5]
            )

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["<s>"] * (self.order - 1) + (text or "").lower().split() + ["</s>"]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram) - 1]
        discounted = {
            other: n - discounts[min(n, 3) - 1]
            for other, n in counts.items()
            if self.seen[other] >= self.min_count
        }
        total = sum(counts.values())
        lower_order_prob = self.probability(ngram[1:])
        return (
            (
                discounted.get(ngram, 0)
                + (total - sum(discounted.values())) * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )


@pytest.mark.parametrize(
    "order, min_count, cache_slots",
    [(1, 1, 2**10), (2, 2, 2**21), (3, 1, 1), (4, 2, 64)],
)
def test_probabilities_match_reference_across_cache_sizes(
    spark, order, min_count, cache_slots
):
    rng = Random(order)
    training_texts = [
        None,
        "",
        *(generate_text(rng, rng.randrange(60), "ka lo Mí") for _ in range(80)),
    ]
    texts = [
        *training_texts[:6],
        "never seen",
        "KA ka\nMÍ",
        *(generate_text(rng, 40, "ka lo Mí ne") for _ in range(10)),
    ]
    reference = ReferenceKneserNey(training_texts, order, min_count)
    vocabulary = [*reference.followers[()], ("unknown",)]
    assert sum(
        reference.probability(("ka",) * (order - 1) + word) for word in vocabulary
    ) == pytest.approx(1)

    model = train_ngram_model(
        documents(spark, list(enumerate(training_texts))), order, min_count
    )
    scored_rows = (
        compute_log_probabilities(
            documents(spark, list(enumerate(texts))), model, cache_slots
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, ngrams in zip(scored_rows, map(reference.ngrams, texts), strict=True):
        assert row.n_tokens == len(ngrams)
        assert row.log_probability == pytest.approx(
            sum(math.log(reference.probability(ngram)) for ngram in ngrams)
        )


def test_per_language_thresholds_with_edge_cases(spark, either_plan):
    rng = Random(1)
    model = train_ngram_model(
        with_conflicting_columns(
            documents(
                spark, [(doc_id, generate_text(rng, 100)) for doc_id in range(50)]
            )
        )
    )
    rows = [
        (doc_id, generate_text(rng, 30), ["xx", "xx", "", None][doc_id % 4])
        for doc_id in range(200)
    ]
    rows += [
        *[rows[0]] * 30,
        (0, "#$% &*!", "xx"),
        (None, generate_text(rng, 100_000), "yy"),
    ]
    rows += [(-1, None, "xx"), (-2, " ", "zz")]
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, rows)), model, quantile=0.8
    ).collect()
    assert_rows([row[:3] for row in scored_rows], rows)
    for row in scored_rows:
        lang_perplexities = [
            other.perplexity
            for other in scored_rows
            if other.lang == row.lang and other.n_words
        ]
        assert row.threshold == (
            np.quantile(lang_perplexities, 0.8, method="inverted_cdf")
            if lang_perplexities
            else None
        )
        assert row.keep == (row.n_words > 0 and row.perplexity <= row.threshold)
    assert not any(
        row.keep for row in scored_rows if row.text in (None, " ", "#$% &*!")
    )


def test_empty_model_keeps_non_blank_text(spark):
    docs = documents(spark, [(1, "any words")])
    assert_rows(
        score_quality(docs, train_ngram_model(docs.limit(0))).select(
            "perplexity", "keep"
        ),
        [(1.0, True)],
    )


def test_keeps_held_out_high_quality_documents(spark, generated_tables):
    docs, labels_df = (
        queries.read_table(spark, generated_tables, name)
        for name in ("documents", "labels")
    )
    model = train_ngram_model(
        docs.join(
            labels_df.filter("quality = 1 AND doc_id % 3 != 0"), "doc_id", "left_semi"
        )
    )
    held_out_df = (
        score_quality(docs, model)
        .join(labels_df, "doc_id")
        .filter("doc_id % 3 = 0")
        .select("quality", "keep")
    )
    rows = held_out_df.collect()
    low_quality_kept, high_quality_kept = (
        [row.keep for row in rows if row.quality == label] for label in (0, 1)
    )
    assert np.mean(high_quality_kept) >= 0.95 and np.mean(low_quality_kept) <= 0.6


def test_query_filters_low_quality_and_keeps_high_quality_documents(
    spark, generated_tables
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(generated_tables, "labels")
    }
    rows = queries.document_quality(spark, generated_tables).collect()
    low_quality_kept, high_quality_kept = (
        [row.keep for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) >= 0.98 and np.mean(low_quality_kept) <= 0.6
