"""Allocation pools: groups of projects whose allocations are independent of all projects outside the group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from carbon_ledger.functions.numbers import total
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.components import connected_components
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import KEY


def assign_allocation_pools(allocation: Allocation) -> DataFrame:
    """Assign each project to a pool, with the pool's project count, key count and billed kg.

    A pool is a connected component of the bipartite graph linking projects to matched keys where they have a positive
    share. Its ID is its smallest project ID. Lines without a project add no edges.
    """
    matched_keys = allocation.keys.filter("matched").withColumnRenamed(
        "first_bill_row", "node"
    )
    positive_usage = allocation.join_usage(
        matched_keys.select(*KEY, "node", "positive_lines")
    ).filter("input_share > 0")
    project_edges = materialize(
        positive_usage.filter("project_id != ''").select(
            "usage_row", "project_id", "node", "positive_lines"
        )
    )

    # Contract each project into its most widely used key. This yields a key-only graph centred on a few hub nodes.
    most_used_key = max_by("node", col("positive_lines")).alias("anchor")
    project_anchors = materialize(
        project_edges.groupBy("project_id").agg(most_used_key)
    )
    edges_with_anchor = balanced_join(
        project_edges, project_anchors, ["project_id"], left_id=["usage_row"]
    )
    key_edges = materialize(
        edges_with_anchor.selectExpr("node AS a", "anchor AS b").distinct()
    )

    linked_keys = matched_keys.select("node", "billed_kg").join(
        key_edges.selectExpr("a AS node").distinct(), "node"
    )
    key_components = linked_keys.join(connected_components(key_edges), "node", "left")
    key_pools = materialize(
        key_components.selectExpr(
            "node AS anchor", "coalesce(component, node) AS pool", "billed_kg"
        )
    )
    project_pools = balanced_join(
        project_anchors, key_pools.drop("billed_kg"), ["anchor"], left_id=["project_id"]
    )

    pool_members = union_by_name(project_pools.select("pool", "project_id"), key_pools)
    pool_totals = pool_members.groupBy("pool").agg(
        F.min("project_id").alias("pool_id"),
        count("project_id").alias("pool_projects"),
        count("anchor").alias("pool_keys"),
        total("billed_kg").alias("pool_billed_kg"),
    )
    return balanced_join(
        project_pools, materialize(pool_totals), ["pool"], left_id=["project_id"]
    ).drop("pool", "anchor")
