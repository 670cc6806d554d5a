"""Tests for the unigram, bigram and skip-gram toxicity classifier. All insults are synthetic test data."""

import math
import zlib
from random import Random

import numpy as np
import pytest

from carbon_ledger.llm import queries
from carbon_ledger.llm.ftrl import FtrlConfig, SparseRows
from carbon_ledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_single_example_updates_match_published_ftrl_rule():
    rng = Random(1)
    config = FtrlConfig(
        alpha=0.5, beta=1.0, l1=1.5, l2=0.1, dropout=0, batch_size=1, updates=1
    )
    examples = [sorted(rng.sample(range(6), rng.randrange(4))) for _ in range(60)]
    values = [2.0, 1.0, 0.5, 0.2, 0.2, 0.2, 1.0]
    z = [0.0] * 7
    n = [0.0] * 7

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 1.5
            else -(z[i] - math.copysign(1.5, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for features in examples:
        error = 1 / (
            1 + math.exp(-sum(compute_weight(i) * values[i] for i in [*features, 6]))
        ) - (0 in features)
        for i in [*features, 6]:
            gradient = error * values[i]
            z[i] += (
                gradient
                - compute_weight(i)
                * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / 0.5
            )
            n[i] += gradient**2

    rows = SparseRows(
        np.cumsum([0, *map(len, examples)]),
        np.array(sum(examples, [])),
        np.array(values[:6]),
    )
    weights, bias = config.fit(
        rows, np.array([0 in features for features in examples]), np.ones(60)
    )
    assert [*weights, bias] == pytest.approx(
        list(map(compute_weight, range(7)))
    ) and 0 in weights


def test_detects_unigrams_bigrams_and_skip_grams_at_any_position(spark, capsys):
    rng = Random(2)
    toxic = ["grumblewort", "soggy biscuit", "you {} turnip"]
    harmless = ["biscuit soggy", "turnip {} you", "you turnip"]

    def pad_phrase(phrase: str, prefix_words: int = 20) -> str:
        return f"{generate_text(rng, prefix_words)} {phrase.format(generate_text(rng, 1))} {generate_text(rng, 10)}"

    rows = [
        (doc_id, pad_phrase((toxic + harmless)[doc_id % 6])) for doc_id in range(600)
    ]
    labels = [
        *((doc_id, int(doc_id % 6 < 3)) for doc_id in range(600)),
        (0, 0),
        (1, None),
        (None, 1),
        (7000, 1),
        (600, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (600, None), (None, "kalo")])
    )
    labels = with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA))
    model = train_toxicity_model(docs_df, labels, max_examples=200)
    retrained_model = train_toxicity_model(
        docs_df.repartition(3), labels.repartition(2), max_examples=200
    )
    assert (
        3 <= len(model.grams) < 30
        and model.weights.tolist() == retrained_model.weights.tolist()
    )

    cases = [(pad_phrase(phrase.upper()), 1) for phrase in toxic] + [
        (pad_phrase(phrase), 0) for phrase in harmless
    ]
    cases += [
        (pad_phrase(toxic[0], 200_000), 1),
        (pad_phrase("", 200_000), 0),
        (None, 0),
        ("", 0),
        ("", 0),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    assert_rows(score_toxicity(input_df, model).select("text", "predicted"), cases)
    filtered_df = drop_toxic(input_df, model)
    assert_rows(
        filtered_df.select("text", "score"),
        [(text, "mine") for text, is_toxic in cases if not is_toxic],
    )
    plan = capture_plan(score_toxicity(input_df, model).filter("predicted = 0"), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    model = train_toxicity_model(
        docs_df, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert_rows(
        score_toxicity(docs_df, model).select("score", "predicted"), [(score, 0)] * 2
    )


def test_held_out_accuracy(spark, generated_tables):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(generated_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, generated_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) <= 0.02 and np.mean(toxic_preds) >= 0.7
