"""Test that results stay correct and most rows avoid a shuffle when join keys exceed the broadcast threshold."""

from collections.abc import Iterator
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carbon_ledger import RawTables, allocate
from carbon_ledger.jobs.corrections import RevisedTable
from carbon_ledger.plans import joins, limits
from carbon_ledger.queries.catalog import discover_queries
from carbon_ledger.schema import USAGE
from carbon_ledger.sources.batches import UpsertTable
from carbon_ledger.sources.tables import create_literal_df
from tests.support import plans, tables
from tests.support.compare import assert_matches_definition, assert_rows, collect_rows
from tests.support.tables import billed, hour, used

QUERIES = discover_queries()

LINE_COUNT = 200_000
BUSY_KEYS, QUIET_KEYS = 100, 800


@pytest.fixture
def cramped(spark) -> SparkSession:
    """Return a session that can broadcast the hot keys of `crowded_tables`, but not all keys or all corrections."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES_CONF, "24000")
    session.conf.set(limits.TASK_ROWS_CONF, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    random = Random(1).random
    timestamps = (hour(1), hour(2))
    skus = [f"sku {i}" for i in range(BUSY_KEYS + QUIET_KEYS)]
    usage = [
        used(skus[line % BUSY_KEYS], f"p{line // 1000}", random())
        for line in range(LINE_COUNT)
    ]
    usage += [used(sku, "p0", random()) for sku in skus[BUSY_KEYS:]]
    changes = [
        (i, "upsert" if i % 3 else "delete", sku) for i, sku in enumerate(skus[90:490])
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("crowded"),
        bill=[billed(sku, random()) for sku in (*skus[1:], skus[2], "unused")],
        usage=usage,
        bill_revisions=[
            (i, operation, *billed(sku, 2.0), *timestamps)
            for i, operation, sku in changes[::8]
        ],
        usage_revisions=[
            (i, operation, *used(sku, "p0", 0.5), *timestamps)
            for i, operation, sku in changes
        ],
        lever_rules=[("any", "literal", "sku", 0.1), ("odd", "regex", "[13579]$", 0.3)],
    )


@contextmanager
def lines_staying_in_place(spark: SparkSession) -> Iterator[None]:
    """Assert that the block shuffles fewer than `8 * LINE_COUNT` bytes, the size of one random double per row."""
    existing_files = plans.get_shuffle_file_sizes(spark)
    yield
    assert (
        sum(
            size
            for path, size in plans.get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )
        < 8 * LINE_COUNT
    )


def assert_correct_with_limited_shuffle(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    with lines_staying_in_place(spark):
        assert_matches_definition(
            QUERIES[query_name](spark, data_dir), query_name, data_dir
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_partial_broadcast_join_matches_plain_join(cramped, how):
    left = cramped.range(9000).selectExpr(
        "id", "string(nullif(if(id % 2 = 0, id % 50, id div 3), 4)) AS key"
    )
    right = (
        cramped.range(2000)
        .filter("id % 7 != 0")
        .selectExpr("string(nullif(id, 4)) AS key", "id AS `a.value`")
    )
    key_counts_df = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("key")
        .agg(count("id").alias("left_rows"))
    )
    joined_df = joins.surrogate_key_join(
        left, right, ["key"], how, left_id=["id"], sizes=key_counts_df
    )
    expected_df = left.join(right, "key", how)
    assert joined_df.columns == expected_df.columns
    assert all(
        strategy in plans.get_formatted_plan(joined_df)
        for strategy in ("BroadcastHashJoin", "SortMergeJoin")
    )
    assert_rows(joined_df, collect_rows(expected_df))


def test_surrogate_key_join_handles_hash_collisions(cramped, monkeypatch):
    cramped.conf.set(limits.BROADCAST_BYTES_CONF, "50")
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint") % 1
    )
    key_counts_df = create_literal_df(
        cramped, [("a", 1), ("b", 1)], "key string, left_rows bigint"
    )
    right = create_literal_df(
        cramped, [("a", 10), ("b", 20)], "key string, value bigint"
    )
    joined_df = joins.surrogate_key_join(
        key_counts_df.select("key"),
        right,
        ["key"],
        left_id=["key"],
        sizes=key_counts_df,
    )
    assert_rows(joined_df, [("a", 10), ("b", 20)])


def test_restatement_avoids_full_shuffle(cramped, crowded_tables):
    assert_correct_with_limited_shuffle(
        cramped, "allocation_restatement", crowded_tables
    )


def test_merging_corrections_avoids_full_shuffle(cramped, crowded_tables):
    assert_correct_with_limited_shuffle(cramped, "usage_revision_merge", crowded_tables)


def test_anti_join_keeps_prefilter_false_positives(cramped):
    cramped.conf.set(limits.BROADCAST_BYTES_CONF, "1000")
    lines_df = cramped.range(6000).selectExpr(
        "string(nullif(id % 3000, 9)) AS key", "id"
    )
    keys_df = cramped.range(0, 3000, 3).selectExpr("string(nullif(id, 9)) AS key")
    assert_rows(
        joins.anti_join(lines_df, keys_df, left_id=["id"]),
        collect_rows(lines_df.join(keys_df, "key", "left_anti")),
    )


def test_streaming_corrections_avoid_full_shuffle(cramped, crowded_tables):
    assert_correct_with_limited_shuffle(
        cramped, "stream_restated_portfolio", crowded_tables
    )


def test_streaming_bill_allocation_avoids_full_shuffle(cramped, crowded_tables):
    assert_correct_with_limited_shuffle(
        cramped, "stream_bill_allocation", crowded_tables
    )


def test_overhead_detection_avoids_full_shuffle(cramped):
    bill_df = cramped.range(LINE_COUNT).selectExpr(
        "id AS bill_row",
        "'a' AS provider",
        f"string(if(id < 2000, id, id % {BUSY_KEYS})) AS sku",
        "'shared' AS product_category",
        "'compute' AS usage_category",
        "xxhash64(id) / 1e19 AS emissions_kg",
    )
    usage_df = tables.create_raw_usage_df(
        cramped, [used(str(i), "p1", 1.0) for i in range(1999)]
    )
    with lines_staying_in_place(cramped):
        assert [
            line.bill_row for line in allocate(bill_df, usage_df).overhead().collect()
        ] == [1999]


def test_aggregation_task_count_scales_with_row_count(cramped, crowded_tables):
    cramped.conf.set(limits.BROADCAST_BYTES_CONF, "0")
    cramped.conf.set(limits.SHUFFLE_PARTITIONS_CONF, "2")
    rows_per_task = plans.count_rows_per_task(
        allocate(*RawTables(cramped, crowded_tables).sources()).measured_lines()
    )
    assert (
        sum(rows_per_task) == LINE_COUNT + QUIET_KEYS
        and max(rows_per_task) < LINE_COUNT / 5
    )


def test_revised_table_uses_less_storage_than_plain_parquet(spark, tmp_path):
    usage_df = spark.range(0, LINE_COUNT, 1, 1).selectExpr(
        "id AS usage_row",
        "'a' AS provider",
        "concat('Standard volume GB-Month, class ', id div 4) AS sku",
        "string(id div 3) AS project_id",
        "'north' AS region_name",
        "0.5D AS input_share",
    )
    usage_df.write.parquet(str(tmp_path / "plain"))
    stored_df = RevisedTable(usage_df, USAGE, str(tmp_path / "stored")).source.all()
    assert stored_df.count() == LINE_COUNT and usage_df.exceptAll(stored_df).isEmpty()
    plain_bytes, stored_bytes = (
        sum(f.stat().st_size for f in tmp_path.glob(f"{subdir}/**/*.parquet"))
        for subdir in ("plain", "stored")
    )
    assert stored_bytes < 0.75 * plain_bytes


def test_reading_table_after_large_upserts_avoids_full_shuffle(cramped, tmp_path):
    table = UpsertTable(
        cramped, str(tmp_path / "table"), "key string, value bigint", ["key"]
    )
    table.upsert(
        cramped.range(LINE_COUNT).selectExpr("md5(string(id)) AS key", "1 AS value")
    )
    table.upsert(
        cramped.range(-10, 1000).selectExpr("md5(string(id)) AS key", "2 AS value")
    )
    table.upsert(
        cramped.range(900, 1100).selectExpr("md5(string(id)) AS key", "3 AS value")
    )
    with lines_staying_in_place(cramped):
        counts_df = table.current().groupBy("value").count()
        assert dict(counts_df.collect()) == {1: LINE_COUNT - 1100, 2: 910, 3: 200}
