"""Approximate nearest neighbour search by cosine similarity, using a sharded index of small proximity graphs.

Vectors are hash-partitioned by row, so shards are balanced regardless of the data distribution. Each shard is searched
with every query block, and each task emits only the top-k rows per query and shard.

A vector is excluded if it is null, empty or all zeros, contains a null or non-finite value, or has a null id. Only
vectors of the same dimension are compared. Rows are deduplicated by id and vector; if an id has several distinct
vectors, the nearest one is used. Other columns are ignored, and the result is empty if either input is empty.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from carbon_ledger.llm.arrays import enumerate_groups, build_list_array
from carbon_ledger.llm.vamana import NO_NODE, beam_search, build_graph
from carbon_ledger.plans.ranking import get_top_rows
from carbon_ledger.plans.scratch import materialize

# Takes a shard's unit vectors, its edges and unit query vectors; returns each query's candidate nodes to score exactly.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SCORING_BATCH_SIZE = 128
_MAX_TASKS = 2**16


@dataclass(frozen=True)
class GraphSettings:
    """Index build parameters.

    Attributes:
        shard_rows: Average number of vectors per shard. Each shard is built and searched within a single task.
        degree: Maximum number of neighbours per node after pruning.
        build_width: Beam width of the searches that generate candidate neighbours.
        alpha: Pruning relaxation factor; 1 gives the fewest long-range edges.
    """

    shard_rows: int = 8192
    degree: int = 32
    build_width: int = 64
    alpha: float = 1.2


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build an index over all valid (`vec_id`, `embedding`) rows.

    Returns:
        A DataFrame that can be saved and searched later, with one row per distinct vector in each shard: `shard`,
        `dimension`, `node`, the ascending `vec_ids` that share this `embedding`, and the node ids of its `neighbours`.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        embeddings = _to_matrix(rows["embedding"])
        _, first_idx, inverse_idx = np.unique(
            embeddings, axis=0, return_index=True, return_inverse=True
        )
        # Number the nodes in hash order, which is effectively random.
        first_idx, row_to_node = np.unique(first_idx[inverse_idx], return_inverse=True)
        edges = build_graph(
            _l2_normalize(embeddings[first_idx]),
            settings.degree,
            settings.build_width,
            settings.alpha,
        )
        node_ids, vec_ids = np.unique([row_to_node, rows["vec_id"].to_numpy()], axis=1)
        nodes = rows.take(first_idx)
        columns = {name: nodes[name] for name in ("shard", "dimension", "embedding")}
        columns["node"] = np.arange(len(edges), dtype=np.int32)
        columns["vec_ids"] = build_list_array(vec_ids, node_ids, len(edges))
        columns["neighbours"] = build_list_array(
            edges.ravel(), columns["node"].repeat(edges.shape[1]), len(edges)
        )
        return pa.table(columns)

    rows = materialize(_prepare_vectors(vectors))
    num_shards = _compute_num_partitions(rows, settings.shard_rows)
    rows = rows.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    schema = "shard int, dimension int, embedding array<double>, node int, vec_ids array<long>, neighbours array<int>"
    return materialize(
        _partition_round_robin(rows, "shard", num_shards).applyInArrow(
            build_shard, schema
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    width: int = 96,
    block_rows: int = 2**15
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query, excluding the query's own id.

    Args:
        index: The index returned by `build_index`.
        queries: Query vectors, with `vec_id` and `embedding` columns.
        k: Number of results per query, unless there are fewer candidates.
        width: Beam width of the search. A wider beam improves recall.
        block_rows: Number of queries that one task runs against one shard.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision cosine similarity of the original
        vectors. Ties are broken by ascending `vec_id`.
    """
    return _search(
        index, queries, k, block_rows, partial(beam_search, width=max(width, k + 1))
    )


def exact_search(
    index: DataFrame, queries: DataFrame, k: int = 5, *, block_rows: int = 2**15
) -> DataFrame:
    """Find the exact `k` nearest neighbours by brute force, in the same output format as `search_index`."""

    def generate_exact_candidates(
        unit_vectors: np.ndarray, _: np.ndarray, unit_queries: np.ndarray
    ) -> np.ndarray:
        similarities = unit_queries @ unit_vectors.T
        # Keep candidates within single-precision error of the cutoff, so that exact scoring can resolve them.
        cutoff = (
            np.sort(similarities, axis=1)[:, -min(k + 1, len(unit_vectors)), None]
            - 1e-4
        )
        return np.where(similarities >= cutoff, np.arange(len(unit_vectors)), NO_NODE)

    return _search(index, queries, k, block_rows, generate_exact_candidates)


def compute_recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the `exact` neighbours present in `results`, or 1 if `exact` is empty."""
    joined = exact.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.select(
        coalesce(try_divide(count("hit"), count("*")), lit(1.0))
    ).first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.distinct().withColumns(
        {"dimension": size("embedding"), "draw": xxhash64("vec_id", "embedding")}
    )


def _compute_num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(df.count() / rows_per_partition), 1)


def _partition_round_robin(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group `df` by the integer `partition_col` and dimension, assigning partitions to tasks round-robin.

    Spark would otherwise coalesce the partitions because they are small in bytes, even though each takes seconds.
    """
    num_tasks = min(num_partitions, _MAX_TASKS)
    with_task_id = df.withColumn("task", (col(partition_col) % num_tasks).cast("int"))
    return with_task_id.repartitionById(num_tasks, "task").groupBy(
        "task", partition_col, "dimension"
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    candidate_fn: CandidateGenerator,
) -> DataFrame:
    queries = materialize(_prepare_vectors(queries))
    num_shards = (index.select(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _compute_num_partitions(queries, block_rows)
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    queries = queries.withColumn("block", pmod("draw", lit(num_blocks)).cast("int"))
    cell_id = col("shard").cast("long") * num_blocks + col("block")
    nodes, queries = (
        _partition_round_robin(
            df.withColumn("cell", cell_id), "cell", num_shards * num_blocks
        )
        for df in (nodes, queries)
    )
    schema = "query_id long, vec_id long, score double"
    results = nodes.cogroup(queries).applyInArrow(
        lambda shard, block: _search_shard_block(shard, block, k, candidate_fn), schema
    )
    results = results.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return get_top_rows(results, [-col("score"), "vec_id"], k, ["query_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_shard_block(
    nodes: pa.Table, queries: pa.Table, k: int, candidate_fn: CandidateGenerator
) -> pa.Table:
    """Return the top `k` ids in one shard for each query in one block."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(nodes):
        return results[0]
    nodes = nodes.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(nodes["embedding"]))
    id_lists = nodes["vec_ids"].combine_chunks()
    unit_vectors = _l2_normalize(vectors)
    edges = _to_matrix(nodes["neighbours"])
    ids = id_lists.values.to_numpy()
    id_offsets = id_lists.offsets.to_numpy()

    for batch in queries.combine_chunks().to_batches(_SCORING_BATCH_SIZE):
        query_vectors = _rescale_vectors(_to_matrix(batch["embedding"]))
        candidates = candidate_fn(unit_vectors, edges, _l2_normalize(query_vectors))
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node_idx = candidates[query_idx, candidate_idx]
        scores = (query_vectors[query_idx] * vectors[node_idx]).sum(axis=1) / (
            _l2_norms(query_vectors)[query_idx] * _l2_norms(vectors[node_idx])
        )

        # Identical vectors tie, so only a node's k smallest ids can qualify. Take one extra in case of a self-match.
        pair_idx, id_idx = enumerate_groups(
            np.minimum(np.diff(id_offsets)[node_idx], k + 1)
        )
        query_ids = batch["vec_id"].to_numpy()[query_idx[pair_idx]]
        vec_ids = ids[id_offsets[node_idx[pair_idx]] + id_idx]
        pairs = pd.DataFrame(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores[pair_idx]}
        )
        pairs = pairs[query_ids != vec_ids].sort_values(
            ["score", "vec_id"], ascending=[False, True]
        )
        top_k = (
            pairs.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
        results.append(pa.Table.from_pandas(top_k, preserve_index=False))
    return pa.concat_tables(results)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow in sums without changing cosine similarities."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)
