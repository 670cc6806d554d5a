"""Test that optimized plans match their plain Spark equivalents and split skewed keys and groups across tasks."""

import itertools
import re
import statistics
import time
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    spark_partition_id,
)

from carbon_ledger.plans import joins, limits, scratch, similarity
from carbon_ledger.plans.components import connected_components
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.joins import balanced_join, size_in_bytes
from carbon_ledger.plans.ranking import median_from_ranks, rank_rows, get_top_rows
from carbon_ledger.queries.deliveries import workbook_validation
from carbon_ledger.queries.quality import source_audit
from carbon_ledger.sources.tables import create_literal_df
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.plans import (
    get_formatted_plan,
    recording_plans,
    stored_plans,
    count_rows_per_task,
)


@pytest.fixture
def uncoalesced(spark, divided_plans):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def create_skewed_df(spark, row_count: int, id_column: str) -> DataFrame:
    """Create a DataFrame with half its rows on one hot key, a few on a null key and the rest evenly distributed."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 31 != 0 THEN string(id % 101) END AS key"
    return spark.range(row_count).selectExpr(key_expr, f"id AS {id_column}")


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(spark, either_plan, how):
    left = create_skewed_df(spark, 1000, "line")
    right = create_skewed_df(spark, 40, "value").groupBy("key").count()
    assert_rows(
        balanced_join(left, right, ["key"], how, left_id=["line"]),
        collect_rows(left.join(right, "key", how)),
    )


@pytest.mark.parametrize("left_rows, right_rows", [(3000, 2), (2, 3000), (120, 120)])
def test_balanced_join_distributes_hot_key_across_tasks(
    spark, uncoalesced, left_rows, right_rows
):
    left = create_skewed_df(spark, left_rows, "a")
    right = create_skewed_df(spark, right_rows, "b")
    count_exprs = [count("a").alias("left_rows"), count("b").alias("right_rows")]
    key_counts_df = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("key")
        .agg(*count_exprs)
    )
    joined_df = balanced_join(
        left, right, ["key"], left_id=["a"], right_id=["b"], sizes=key_counts_df
    )
    assert_rows(joined_df, collect_rows(left.join(right, "key")))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("left_rows, right_rows", [(20_000, 400), (1, 300_000)])
def test_broadcast_join_shuffles_only_hot_key(spark, capsys, left_rows, right_rows):
    def create_join_input(hot_rows: int, id_column: str) -> DataFrame:
        df = spark.range(0, hot_rows + 60_000, numPartitions=4)
        return df.selectExpr(
            f"greatest(id - {hot_rows}, -1) AS key", f"id AS {id_column}"
        )

    key_counts_df = create_literal_df(
        spark,
        [(-1, left_rows, right_rows)],
        "key bigint, left_rows bigint, right_rows bigint",
    )
    left = create_join_input(left_rows, "a")
    right = create_join_input(right_rows, "b")
    joined_df = balanced_join(
        left, right, ["key"], left_id=["a"], right_id=["b"], sizes=key_counts_df
    )
    rows_per_task = count_rows_per_task(joined_df)
    assert sum(rows_per_task) == left_rows * right_rows + 60_000 and max(
        rows_per_task
    ) < 2 * statistics.mean(rows_per_task)
    non_skewed_plan = get_query_plan(joined_df, capsys).partition("SortMergeJoin")[0]
    assert "BroadcastHashJoin" in non_skewed_plan and " Exchange" not in non_skewed_plan


def test_join_skips_size_measurement_for_very_large_table(spark, monkeypatch):
    monkeypatch.setattr(
        joins, "size_in_bytes", lambda _: pytest.fail("The table was measured.")
    )
    joined_df = balanced_join(
        spark.range(10), spark.range(10**13), ["id"], "left", left_id=["id"]
    )
    assert "SortMergeJoin" in get_formatted_plan(joined_df)


def test_audit_scans_bill_once_and_workbook_validation_shuffles_once(
    spark, generated_tables, capsys
):
    with recording_plans(), stored_plans() as plans:
        plans.append(get_formatted_plan(source_audit(spark, generated_tables)))
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", "".join(plans))
    assert sorted(scanned_tables) == [
        "bill_skus",
        "project_sku_usage",
        "project_sku_usage",
    ]
    assert (
        get_query_plan(workbook_validation(spark, generated_tables), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_table_is_broadcast_only_within_threshold(spark, divided_plans, capsys):
    left = create_skewed_df(spark, 100, "line")
    right = create_skewed_df(spark, 10, "value").withColumn(
        "list", array_repeat("key", 50)
    )
    size = size_in_bytes(right)
    assert size > 10 * 50
    for threshold, is_broadcast in ((size, True), (size - 1, False)):
        spark.conf.set(limits.BROADCAST_BYTES_CONF, str(threshold))
        plan = get_query_plan(
            balanced_join(left, right, ["key"], left_id=["line"]), capsys
        )
        assert ("SortMergeJoin" not in plan) == is_broadcast


def test_outer_join_rejects_salting_right_side(spark):
    with pytest.raises(ValueError, match="inner join"):
        balanced_join(
            spark.range(1),
            spark.range(1),
            ["id"],
            "left",
            left_id=["id"],
            right_id=["id"],
        )


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_rank_rows_matches_window_functions_without_skew(spark, uncoalesced, group_by):
    tied_value_expr = "if(id % 5 = 0, id % 17 - 8, 0) / 4 AS value"
    df = (
        create_skewed_df(spark, 3000, "id")
        .fillna("")
        .selectExpr("*", tied_value_expr, "nullif(id % 97, 3) AS mark")
    )
    ranked_df = rank_rows(
        df, [-col("value"), "id"], group_by, sums=["value"], minima=["mark"]
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(desc("value"), "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = {
        "rank": count("*").over(preceding_window) + 1,
        "group_rows": count("*").over(group_window),
        "value_before": coalesce(F.sum("value").over(preceding_window), lit(0)),
        "value_total": F.sum("value").over(group_window),
        "mark_before": F.min("mark").over(preceding_window),
    }
    assert_rows(
        ranked_df.select("id", *expected),
        collect_rows(df.select("id", *expected.values())),
    )
    assert largest_task_share(ranked_df) < 0.25


def test_ranking_with_ten_thousand_partitions_is_planned_quickly(
    spark, divided_plans, capsys
):
    ranked_df = rank_rows(spark.range(160_000), ["id"])
    start_time = time.monotonic()
    assert ", 10000)" in get_query_plan(ranked_df, capsys)
    assert time.monotonic() - start_time < 30


def test_median_of_odd_and_even_sized_groups(spark):
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 4.0, 9.0],
        "odd": [-1.0, 0.0, 0.0, 7.0, 8.0],
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    ranked_df = rank_rows(
        create_literal_df(spark, rows, "name string, id int, value double"),
        ["value", "id"],
        ["name"],
    )
    medians_df = ranked_df.groupBy("name").agg(median_from_ranks("value"))
    assert_rows(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_top_rows_applies_limit_before_shuffle(spark, capsys):
    df = create_skewed_df(spark, 100, "id")
    assert "row_number(), 3, Partial" in get_query_plan(
        get_top_rows(df, ["id"], 3, ["key"]), capsys
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        get_top_rows(df, ["key"], 3), capsys
    )


def test_connected_components_of_chain_star_and_isolated_edges(spark, either_plan):
    chain = Random(1).sample(range(1000), 120)
    edges = [
        *itertools.pairwise(chain),
        *((-1, -leaf) for leaf in range(2, 40)),
        (2000, 2001),
        (2001, 2000),
    ]
    labels_df = connected_components(
        create_literal_df(spark, [*edges, (5000, 5000)], "a bigint, b bigint")
    )
    components = [
        set(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(components, key=min) == sorted(
        brute_force.find_connected_components(edges), key=min
    )


def test_fuzzy_matches_equal_brute_force_when_all_buckets_are_oversized(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(similarity, "_COMPARISONS_PER_ENTRY", 1)
    rng = Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "🌱"])
                + text[position + rng.randrange(2) :]
            )
        return text

    codes = ["".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(50)]
    targets = {
        ("x", text) for code in codes for text in (code, f"disk [{code}] eu")
    } | {("other block", codes[0])}
    probes = {("x", add_typos(text)) for _, text in sorted(targets)}
    pairs = ((p, t) for p, t in itertools.product(probes, targets) if p[0] == t[0])
    distances = (
        (*probe, text, brute_force.edit_distance(probe[1], text))
        for probe, (_, text) in pairs
    )
    input_dfs = (
        create_literal_df(spark, list(records), "block string, text string")
        for records in (probes, targets)
    )
    matches_df = similarity.find_fuzzy_matches(*input_dfs)
    assert_rows(matches_df, [row for row in distances if row[3] <= 2])


def test_materialize_uses_shared_directory_and_cleans_up_temporary_tables(spark):
    def get_first_input_file(df: DataFrame) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    persistent_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.short_lived_scratch():
        (temp_file,) = run_concurrently(
            spark, lambda: get_first_input_file(scratch.materialize(spark.range(3)))
        )
        assert temp_file.exists()
    assert persistent_file.exists() and not temp_file.exists()
    shared_dir = spark.conf.get(scratch.CHECKPOINT_DIR_CONF, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    assert persistent_file.is_relative_to(shared_dir.removeprefix("file:"))


def test_materialize_with_cleanup_keeps_only_final_table(spark):
    scratch_dir = Path(
        scratch.new_scratch_path(spark, "probe").removeprefix("file:")
    ).parent
    existing_paths = set(scratch_dir.iterdir())
    df = spark.range(9).selectExpr("id % 2 AS odd")
    result_df = scratch.materialize_with_cleanup(
        spark, lambda: scratch.materialize(df).groupBy("odd").count()
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert_rows(result_df, [(0, 5), (1, 4)])


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.new_scratch_path(cluster_session, "table")


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
