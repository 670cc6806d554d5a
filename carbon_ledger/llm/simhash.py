"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

If two fingerprints are within Hamming distance d and are split into d + k blocks, at least k blocks match. Fingerprints
are therefore bucketed by each combination of k blocks, and distances are verified within each bucket. Fingerprints are
deduplicated first, and oversized buckets are split recursively on their remaining bits using the same rule, so no match
is missed and no task receives an unbounded group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from operator import getitem

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    lit,
    struct,
)

from carbon_ledger.llm.arrays import enumerate_groups, is_run_start
from carbon_ledger.llm.frames import ROW_KEY, row_key
from carbon_ledger.llm.texts import NOT_SPACE, Words, map_text
from carbon_ledger.plans.components import connected_components
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

_SEED = 42

# At distance 3, this gives 20 bucket keys of about 32 bits per fingerprint, so buckets stay small for billions of texts.
_MATCHING_BLOCKS = 3


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, counting duplicates. A text with fewer than `shingle_words` words forms a single shingle. Null
    texts and texts without words hash to 0.
    """
    return map_text(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2048
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Duplicate rows share a cluster, and empty input produces empty output. Only `doc_id` and `text` are used.

    Returns:
        One row per input row, with only `doc_id`, `fingerprint` (16 hex digits) and `component_id` (the cluster's
        minimum ID, or null if all its IDs are null). Texts without words are clustered like any others.
    """
    clusters_df = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    return clusters_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2048
) -> DataFrame:
    """Keep exactly one unmodified row with the minimum ID from each cluster found by `cluster_near_duplicates`."""
    min_id_rows_df = _assign_components(
        docs, shingle_words, max_distance, bucket_rows
    ).filter("doc_id <=> component_id")
    canonical_keys_df = min_id_rows_df.groupBy("component").agg(
        *(F.min(name).alias(name) for name in ROW_KEY)
    )
    distinct_df = docs.select(
        struct("*").alias("doc"), *row_key("text")
    ).dropDuplicates(ROW_KEY)
    return distinct_df.join(canonical_keys_df, ROW_KEY, "left_semi").select("doc.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_rows: int = 2048
) -> DataFrame:
    """Return a sparse edge list (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Args:
        fingerprints_df: DataFrame with distinct values in its `fingerprint` column.
        max_distance: Maximum Hamming distance between near-duplicates.
        bucket_rows: Row count above which a bucket is split. Affects performance only.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_rows must be at least 2 ** max_distance."
        )

    @arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            _build_block_masks(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks).take(encoded.indices)

    bucket_key, masks, small_bucket_dfs = (
        ["mask", "bits"],
        lit(np.array(_build_block_masks(0, max_distance, _MATCHING_BLOCKS))),
        [],
    )
    while True:
        bucketed_df = fingerprints_df.select(
            "fingerprint", explode(masks).alias("mask")
        )
        # Deduplicate because splitting two oversized buckets can produce the same sub-bucket.
        bucketed_df = (
            materialize(bucketed_df.distinct()) if small_bucket_dfs else bucketed_df
        )
        bucketed_df = bucketed_df.withColumn("bits", expr("fingerprint & mask"))
        oversized_df = materialize(
            bucketed_df.groupBy(*bucket_key).count().filter(col("count") > bucket_rows)
        )
        if oversized_df.isEmpty():
            break
        key_counts_df = oversized_df.withColumnRenamed("count", "left_rows")
        small_bucket_dfs.append(
            balanced_join(
                bucketed_df,
                oversized_df,
                bucket_key,
                "left_anti",
                left_id=["fingerprint"],
                sizes=key_counts_df,
            )
        )
        fingerprints_df = balanced_join(
            bucketed_df,
            oversized_df,
            bucket_key,
            "left_semi",
            left_id=["fingerprint"],
            sizes=key_counts_df,
        )
        masks = refine_masks_udf("mask")

    # The edges depend on row order within a bucket, so the order must be deterministic across task retries.
    sorted_df = (
        union_by_name(*small_bucket_dfs, bucketed_df)
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key, "fingerprint")
    )
    return sorted_df.mapInArrow(
        partial(_verify_buckets, max_distance=max_distance), "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's key, fingerprint, `component` (the fingerprint that labels its cluster) and `component_id`."""

    def build_assignments() -> DataFrame:
        fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
        fingerprints_df = materialize(
            docs.select(col("doc_id").cast("long"), *row_key("text"), fingerprint_col)
        )
        nodes_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first"), count("*").alias("rows")
            )
        )
        edges_df = find_near_duplicate_edges(
            nodes_df.select("fingerprint"), max_distance, bucket_rows
        )
        labels_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )

        # Most documents are singletons and can be left out of the tables that are joined back.
        component_col = coalesce("component", "fingerprint")
        duplicates_df = nodes_df.join(labels_df, "fingerprint", "left").filter(
            "rows > 1 OR component IS NOT NULL"
        )
        duplicates_df = materialize(
            duplicates_df.select(
                "fingerprint", "first", component_col.alias("component")
            )
        )
        component_ids_df = materialize(
            duplicates_df.groupBy("component").agg(F.min("first").alias("component_id"))
        )
        clusters_df = materialize(
            balanced_join(
                duplicates_df.drop("first"),
                component_ids_df,
                ["component"],
                left_id=["fingerprint"],
            )
        )
        joined_df = balanced_join(
            fingerprints_df, clusters_df, ["fingerprint"], "left", left_id=ROW_KEY
        )
        return joined_df.withColumns(
            {
                "component": component_col,
                "component_id": coalesce("component_id", "doc_id"),
            }
        )

    return materialize_with_cleanup(docs.sparkSession, build_assignments)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts), NOT_SPACE)
    normalized, word_offsets = words.spaced()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_idx, shingle_idx = enumerate_groups(shingle_counts)
    first_word_idx = words.bounds[text_idx] + shingle_idx

    slices = map(
        slice,
        memoryview(word_offsets[first_word_idx]),
        memoryview(word_offsets[first_word_idx + shingle_lengths[text_idx]] - 1),
    )
    shingles = map(getitem, repeat(normalized.tobytes()), slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(first_word_idx),
    )

    # Building a histogram for each hash byte takes an eighth of the work of counting individual bits.
    byte_to_bits = (
        np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(np.int64)
    )


def _build_block_masks(
    base_mask: int, max_distance: int, matching_blocks: int
) -> list[int]:
    """Build signed masks such that any near-duplicate pair that matches under `base_mask` matches under at least one."""
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    num_blocks = max_distance + matching_blocks
    blocks = [sum(free_bits[block_idx::num_blocks]) for block_idx in range(num_blocks)]
    return [
        ((base_mask | sum(selected)) + 2**63) % 2**64 - 2**63
        for selected in combinations(blocks, matching_blocks)
    ]


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted rows by bucket. Each batch's last bucket is carried over, as it may continue in the next."""
    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [rows, [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")]]
        )
        bucket_ids = np.cumsum(is_run_start(rows[0]) | is_run_start(rows[1]))
        yield _build_spanning_edges(
            *_find_close_pairs(bucket_ids, rows[2], max_distance)
        )
        rows = rows[:, bucket_ids == bucket_ids[-1]]


def _find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, "right")
        - np.arange(len(bucket_ids))
        - 1
    )
    row_idx = np.arange(len(bucket_ids))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(1, remaining_in_bucket.max() + 1):
        row_idx = row_idx[remaining_in_bucket[row_idx] >= offset]
        match_idx = row_idx[
            np.bitwise_count(
                (fingerprints[row_idx] ^ fingerprints[row_idx + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(
            np.stack([fingerprints[match_idx], fingerprints[match_idx + offset]])
        )
    return np.hstack(pairs)


def _build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge per non-root node, pointing to the minimum node of its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
