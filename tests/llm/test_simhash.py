"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from carbon_ledger.llm import queries
from carbon_ledger.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.brute_force import find_connected_components
from tests.support.compare import assert_rows, collect_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    expected = []
    for component in find_connected_components(
        [*find_hamming_pairs(fingerprints, 3), *((fp, fp) for fp in fingerprints)]
    ):
        canonical_id = min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )
        expected += [
            (doc_id, f"{fp:016x}", canonical_id)
            for doc_id, fp in doc_fingerprints
            if fp in component
        ]
    return expected


@pytest.mark.parametrize("distance, bucket_rows", [(0, 1), (3, 8), (3, 2048), (5, 32)])
def test_edges_preserve_connected_components_with_chains_and_skewed_buckets(
    spark, distance, bucket_rows
):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(distance, distance + 1))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(600)
    ]
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    edges_df = find_near_duplicate_edges(
        create_literal_df(
            session, [(fp,) for fp in signed_fingerprints], "fingerprint long"
        ),
        distance,
        bucket_rows,
    )
    assert sorted(find_connected_components(collect_rows(edges_df)), key=min) == sorted(
        find_connected_components(find_hamming_pairs(signed_fingerprints, distance)),
        key=min,
    )


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark, either_plan):
    rng = Random(1)
    base_text = generate_text(rng, 600)
    long_text = generate_text(rng, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Two\x0bwords",
        "É",
        "é",
        "a\xa0b c",
        "a b c a b c",
        long_text,
        f"{long_text} end",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *[base_text] * 40,
                *(f"{base_text} {generate_text(rng, 8)}" for _ in range(60)),
            ],
            start=-5,
        )
    )
    rows += [
        rows[3],
        (3, "an id used twice"),
        (None, base_text),
        *[(None, "no id at all")] * 2,
        (None, "nor has this one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_near_duplicates(rows)
    assert_rows(cluster_near_duplicates(docs, bucket_rows=16), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        (doc_id, fp) for doc_id, fp, canonical_id in expected if doc_id == canonical_id
    }
    assert_rows(
        [
            (row.doc_id, f"{reference_simhash(row.text):016x}")
            for row in deduplicated_df.collect()
        ],
        canonical_rows,
    )


def test_matches_brute_force_on_generated_corpus(spark, generated_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(generated_tables, "documents")
    ]
    assert_rows(
        queries.near_duplicates(spark, generated_tables),
        brute_force_near_duplicates(rows),
    )
