"""Tests for the nearest-neighbour graph index against brute-force search."""

import math

import numpy as np
import pytest

from carbon_ledger.llm import queries, vamana
from carbon_ledger.llm.neighbours import (
    GraphSettings,
    build_index,
    exact_search,
    compute_recall,
    search_index,
)
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], k: int = 5) -> list[tuple]:
    ids, vectors = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        neighbours += [
            (ids[query_idx].item(), rank, ids[idx].item(), scores[idx].item())
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def test_recall_with_a_third_of_vectors_in_one_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 48))
    vectors[::6] = vectors[1]
    vectors[3::6] = vectors[1] + 0.05 * rng.normal(size=(1500, 48))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    index_df = build_index(vectors_df, GraphSettings(shard_rows=3000))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert_rows(
        index_df.selectExpr("count(DISTINCT shard)", "sum(size(vec_ids))"), [(3, 9000)]
    )

    approx_df = search_index(index_df, queries_df, block_rows=100)
    exact_df = exact_search(index_df, queries_df)
    assert_rows(exact_df, brute_force_neighbours(rows))
    assert compute_recall(approx_df, exact_df) >= 0.95
    assert_rows(
        approx_df.filter("query_id = 150").orderBy("rank").select("vec_id"),
        [(0,), (1,), (6,), (12,), (18,)],
        True,
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    valid_rows = [
        *[(0, [1.0, 0.0])] * 2,
        (3, [1e300, 0.0]),
        (2, [4e-300, 0.0]),
        (4, [-1.0, 0.0]),
        (4, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (None, [1.0, 0.0]),
        (1000, [1.0, 0.0, 0.0]),
        *((50 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, [*valid_rows, *unmatched_rows], VECTORS_SCHEMA)
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0")
    )
    assert_rows(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.6)])


@pytest.mark.parametrize("alpha, neighbours", [(1.0, [1, 4]), (1.2, [1, 4, 3])])
def test_relaxed_pruning_keeps_long_range_edge_and_drops_occluded_one(
    alpha, neighbours
):
    angles = np.array([0, 0.1, 0.12, 1.0, -0.5], np.float32)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    (selected,) = vamana.robust_prune(
        points, np.array([0]), np.array([[3, vamana.NO_NODE, 2, 1, 4]]), 4, alpha
    )
    assert selected[selected != vamana.NO_NODE].tolist() == neighbours


def test_recall_on_generated_embeddings(spark, generated_tables):
    expected = brute_force_neighbours(
        [
            (row["vec_id"], row["embedding"])
            for row in read_table_rows(generated_tables, "embeddings")
        ]
    )
    actual_scores = {
        (row[0], row[2]): row[3]
        for row in collect_rows(queries.nearest_embeddings(spark, generated_tables))
    }
    hits = [
        actual_scores.get((query_id, vec_id)) == pytest.approx(score, rel=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert len(actual_scores) == len(expected) and np.mean(hits) >= 0.9
