"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash. This removes a constant fraction of the
nodes in expectation for any graph, so even a chain needs only a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with bigint node columns `a` and `b`.

    Returns:
        `node` and `component` for each node with an edge to another node. A component is labelled by one of its nodes.
    """
    edges = _normalize_edges(edges)
    node_mappings = []
    while not edges.isEmpty():
        node_mapping = materialize(
            _choose_merge_targets(edges, seed=len(node_mappings))
        )
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", node_mapping), "b", node_mapping)
        )
        node_mappings.append(node_mapping)

    labels = node_mappings.pop() if node_mappings else edges.toDF("node", "component")
    for node_mapping in reversed(node_mappings):
        labels = materialize(_relabel_nodes(node_mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS target",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64(target, {seed})) AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labels = labels.select(col("node").alias(column), col("component").alias("label"))
    joined = balanced_join(df, labels, [column], "left", left_id=df.columns)
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)
