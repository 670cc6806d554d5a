"""Frequent itemset mining for pairs and triples of SKUs that projects use together.

The search is level-wise (Apriori): only frequent items can form a frequent pair, and only frequent pairs that share
their rarest item can form a frequent triple. Candidate itemsets are counted as they are generated, never materialized.

Large baskets are hashed into blocks, and each pair of blocks is expanded independently, so no task collects or
cross-joins all items of a project, regardless of how many large projects there are.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_distinct, explode, expr

from carbon_ledger.functions.text import composite_key
from carbon_ledger.plans import limits
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scope import GLOBAL_SCOPE, union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import KEY


def find_frequent_sku_bundles(usage: DataFrame, min_projects: int = 20) -> DataFrame:
    """Find all sets of two or three keys where at least `min_projects` projects have a positive share on every key.

    Returns:
        `item_1` to `item_3` in ascending order (`item_3` is '' for a pair), the exact count of `projects`, and
        `lift`, the ratio of that count to the count expected if the items were independent.
    """
    positive_usage = usage.filter("input_share > 0 AND project_id != ''").withColumn(
        "item", composite_key(*KEY)
    )
    candidates = _find_candidate_items(positive_usage, min_projects)
    indexed_usage = balanced_join(
        positive_usage, candidates, ["item"], left_id=["usage_row"]
    )
    basket_items = materialize(indexed_usage.select("project_id", "id").distinct())
    items = materialize(
        candidates.join(
            basket_items.groupBy("id").agg(count("*").alias("support")), "id"
        )
    )

    def find_frequent_itemsets(
        occurrences: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        support_counts = occurrences.groupBy(*id_columns).agg(
            count("*").alias("projects")
        )
        return _join_item_details(
            materialize(support_counts.filter(col("projects") >= min_projects)),
            id_columns,
            items,
        )

    project_pairs = _extend_itemsets(basket_items, [], "a", "b")
    pairs = materialize(find_frequent_itemsets(project_pairs, ["a", "b"]))
    frequent_project_pairs = materialize(
        balanced_join(
            project_pairs, pairs.select("a", "b"), ["a", "b"], left_id=["project_id"]
        )
    )
    triples = find_frequent_itemsets(
        _extend_itemsets(
            frequent_project_pairs.withColumnRenamed("b", "id"), ["a"], "b", "c"
        ),
        ["a", "b", "c"],
    )

    bundles = GLOBAL_SCOPE.attach(
        union_by_name(pairs, triples),
        GLOBAL_SCOPE.aggregate(positive_usage, everyone=count_distinct("project_id")),
    )
    return bundles.selectExpr(
        *(f"coalesce(get(items, {i}), '') AS item_{i + 1}" for i in range(3)),
        "projects",
        "projects * pow(everyone, size(items) - 1) / support_product AS lift",
    )


def _find_candidate_items(usage: DataFrame, min_projects: int) -> DataFrame:
    """Return each `item` with enough rows to be frequent, with an `id` assigned in ascending order of frequency."""
    item_counts = usage.groupBy("item").count().filter(col("count") >= min_projects)
    return materialize(
        rank_rows(item_counts, ["count", "item"]).selectExpr("item", "rank AS id")
    )


def _extend_itemsets(
    basket_items: DataFrame,
    prefix: Sequence[str],
    min_id_column: str,
    max_id_column: str,
) -> DataFrame:
    """Extend each project's `prefix` with every pair of its items (`id`) known to be frequent with that prefix."""
    spark = basket_items.sparkSession
    basket_key = ["project_id", *prefix]
    basket_sizes = basket_items.groupBy(*basket_key).agg(count("*").alias("left_rows"))
    num_blocks = ceil(col("left_rows") / math.sqrt(limits.get_max_task_rows(spark)))
    large_baskets = materialize(
        basket_sizes.withColumn("blocks", num_blocks).filter("blocks > 1")
    )
    with_block_counts = balanced_join(
        basket_items,
        large_baskets,
        basket_key,
        "left",
        left_id=["id"],
        sizes=large_baskets,
    ).fillna(1, ["blocks"])

    # Replicate each item to every block pair that includes its block, including the self-pair.
    replicated = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    replicated = replicated.selectExpr(
        *basket_key,
        "id",
        "own",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
    )
    block_pairs = replicated.repartition(
        limits.get_parallelism(spark), *basket_key, "low", "high"
    ).groupBy(*basket_key, "low", "high")
    block_items = block_pairs.agg(
        *(
            expr(f"collect_list(if(own = {side}, id, NULL)) AS {side}_ids")
            for side in ("low", "high")
        )
    )
    pairs = block_items.withColumn("x", explode("low_ids")).withColumn(
        "y", explode("high_ids")
    )
    unique_pairs = pairs.filter("low < high OR x < y")
    return unique_pairs.selectExpr(
        *basket_key,
        f"least(x, y) AS {min_id_column}",
        f"greatest(x, y) AS {max_id_column}",
    )


def _join_item_details(
    itemsets: DataFrame, id_columns: Sequence[str], items: DataFrame
) -> DataFrame:
    """Look up the name and support of each item in each itemset."""
    for id_column in id_columns:
        item_details = items.selectExpr(
            f"id AS {id_column}",
            f"item AS item_{id_column}",
            f"support AS support_{id_column}",
        )
        itemsets = balanced_join(
            itemsets, item_details, [id_column], left_id=id_columns
        )

    def format_columns(template: str, separator: str) -> str:
        return separator.join(template.format(id_column) for id_column in id_columns)

    return itemsets.selectExpr(
        *id_columns,
        f"sort_array(array({format_columns('item_{}', ', ')})) AS items",
        "projects",
        f"{format_columns('double(support_{})', ' * ')} AS support_product",
    )
