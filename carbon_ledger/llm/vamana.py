"""Vamana proximity graph for one shard of unit vectors (Subramanya et al., "DiskANN", 2019).

A greedy search finds candidate neighbours for each new point. Robust pruning keeps the nearest candidates, skipping
any that are `alpha` times closer to an already selected neighbour, which diversifies edge directions. Points are
inserted in batches of increasing size, and searches are vectorized across each batch.
"""

import numpy as np

from carbon_ledger.llm.arrays import enumerate_groups

NO_NODE = -1

# Use multiple entry points so that a search cannot get stuck in a tight cluster around one of them.
_ENTRY_POINTS = 16
_BATCH_SIZE = 512

# Each beam entry packs the distance, node ID and expanded flag into an int64, so a single sort orders all three.
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build each point's adjacency list: up to `degree` pruned neighbours padded with `NO_NODE`, then the next point.

    The points should be in random order. The final edge keeps every point reachable regardless of pruning.
    """
    edges = np.full((len(points), degree), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted, min(2 * num_inserted, num_inserted + _BATCH_SIZE, len(points))
        )
        _, visited = _beam_search(
            points[:num_inserted], edges, points[new_nodes], width
        )
        edges[new_nodes] = robust_prune(points, new_nodes, visited, degree, alpha)
        _add_reverse_edges(points, edges, new_nodes, alpha)
        num_inserted += len(new_nodes)
    return np.column_stack([edges, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's `width` approximate nearest neighbours, sorted by distance and padded with `NO_NODE`."""
    batches = (
        queries[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.vstack(
        [_beam_search(points, edges, batch, width)[0] for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` of each node's distinct `candidates`, in a strict pass and then one relaxed by `alpha`."""
    distances = np.where(
        candidates == NO_NODE,
        np.inf,
        _cosine_distances(points[candidates], points[nodes]),
    )
    order = distances.argsort(axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    pairwise_distances = np.maximum(1 - vectors @ vectors.transpose(0, 2, 1), 0)

    is_selected = np.zeros(candidates.shape, bool)
    counts = np.zeros(len(nodes), np.int64)
    # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
    for factor in (1, alpha**2):
        distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
        for column in range(candidates.shape[1]):
            is_eligible = (
                factor * distance_to_selected[:, column] > distances[:, column]
            )
            is_new = is_eligible & (counts < degree) & ~is_selected[:, column]
            is_selected[:, column] |= is_new
            counts += is_new
            rows = np.flatnonzero(is_selected[:, column])
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, column]
            )
    return _to_padded_rows(candidates[is_selected], counts, degree)


def _beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the nearest unexpanded node in each query's beam until none remain. Return beams and expanded nodes."""
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    # The extra trailing column is indexed by the `NO_NODE` sentinel.
    is_seen = np.zeros((len(queries), len(points) + 1), bool)
    is_seen[:, NO_NODE] = True
    active, visited = np.arange(len(queries)), []
    nodes = np.tile(np.arange(min(_ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(active):
        entries = (
            _cosine_distances(points[nodes], queries[active])
            .view(np.int32)
            .astype(np.int64)
            << 32
            | nodes << 1
        )
        entries[is_seen[active[:, None], nodes]] = _EMPTY_SLOT
        is_seen[active[:, None], nodes] = True
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]), axis=1)[
            :, :width
        ]

        is_unexpanded = merged & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active] = _unpack_node_ids(beams[active, nearest])
        nodes = edges[visited[-1][active]]
    return _unpack_node_ids(beams), np.column_stack(visited)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add edges back to `new_nodes` from their neighbours, then re-prune nodes that exceed the maximum degree."""
    degree = edges.shape[1]
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    sources = new_nodes[rows]
    targets = edges[new_nodes[rows], columns]
    nodes, num_new = np.unique(targets, return_counts=True)
    merged = np.hstack(
        [
            edges[nodes],
            _to_padded_rows(
                sources[targets.argsort(kind="stable")], num_new, num_new.max()
            ),
        ]
    )
    counts = np.count_nonzero(merged != NO_NODE, axis=1)
    candidates = _to_padded_rows(merged[merged != NO_NODE], counts, merged.shape[1])
    edges[nodes] = candidates[:, :degree]

    # Pruning compares a node's candidates pairwise, so use smaller batches for nodes with many candidates.
    to_prune = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > degree)]
    while len(to_prune):
        max_candidates = counts[to_prune[0]]
        batch, to_prune = np.split(
            to_prune, [max(_BATCH_SIZE * (2 * degree) ** 2 // max_candidates**2, 1)]
        )
        edges[nodes[batch]] = robust_prune(
            points, nodes[batch], candidates[batch, :max_candidates], degree, alpha
        )


def _cosine_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.abs(1 - (vectors @ queries[:, :, None])[:, :, 0])


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_SLOT, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _to_padded_rows(nodes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Split `nodes` into rows with lengths given by `counts`, padded to `width` with `NO_NODE`."""
    rows = np.full((len(counts), width), NO_NODE, np.int32)
    rows[enumerate_groups(counts)] = nodes
    return rows
