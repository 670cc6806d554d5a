"""Test how persisted tables handle late-arriving, replayed and partially written batches."""

from pathlib import Path

from carbon_ledger import RawTables
from carbon_ledger.jobs.corrections import RevisedTable
from carbon_ledger.jobs.restatement import ProjectTotals
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources import batches
from carbon_ledger.sources.batches import AppendOnlyTable, UpsertTable, arrival_batches
from carbon_ledger.sources.buckets import BucketedLines, Buckets
from carbon_ledger.sources.tables import create_literal_df
from carbon_ledger.streaming.base import ReplaySource
from carbon_ledger.streaming.corrections import FollowUpStream, RestatedPortfolioStream
from carbon_ledger.streaming.lines import UsageCoverageStream
from tests.support.compare import assert_matches_definition, assert_rows
from tests.support.tables import (
    billed,
    hour,
    create_raw_bill_df,
    create_raw_usage_df,
    used,
)


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.append(0, spark.range(1))
    table.append(0, spark.range(5))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(7, 9).write.options(**no_success_marker).parquet(
        str(tmp_path / "batch=1")
    )
    assert_rows(table.read(), [(0, 0)])
    table.append(1, spark.range(7, 8))
    assert_rows(table.read(), [(0, 0), (7, 1)])


def test_upsert_keeps_highest_version_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    schema = "name string, version int"
    table = UpsertTable(spark, str(tmp_path), schema, ["name"], ["version"])
    for row in [("a", 5), ("b", 1), ("a", 2), ("b", 3), ("c", 1), ("b", 2)]:
        table.upsert(create_literal_df(spark, [row], schema))
    assert_rows(table.current(), [("a", 5), ("b", 3), ("c", 1)])
    assert {path.split("/")[-2] for path in table.current().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_unversioned_upsert_is_last_write_wins_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 3)
    schema, expected = "value int, name string", {}
    table = UpsertTable(spark, str(tmp_path), schema, ["name"])
    for value, name in [(5, "a"), (1, "b"), (2, "a"), (3, "c"), (0, "b")]:
        table.upsert(create_literal_df(spark, [(value, name)], schema))
        expected[name] = value, name
        assert_rows(table.current(), expected.values())


def test_writer_removes_only_its_own_superseded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    schema = "name string, value int"

    def run_upserts(values: range) -> UpsertTable:
        table = UpsertTable(spark, str(tmp_path), schema, ["name"])
        previous_reads = {}
        for value in values:
            table.upsert(
                create_literal_df(
                    spark, [("first" if value == 1 else "other", value)], schema
                )
            )
            previous_reads[value] = table.current()
            if value - 2 in previous_reads:
                assert_rows(
                    previous_reads[value - 2], [("first", 1), ("other", value - 2)]
                )
        return table

    run_upserts(range(2))
    (tmp_path / "batch=2").mkdir()
    table = run_upserts(range(2, 9))
    assert {folder.name for folder in tmp_path.iterdir()} == {
        f"batch={batch_id}" for batch_id in (0, 1, 2, 6, 7, 8)
    }
    assert_rows(table.current(), [("first", 1), ("other", 8)])
    assert_rows(table.initial(), [("other", 0)])


def test_lookup_prunes_buckets_by_key(spark, divided_plans, tmp_path):
    lines_df = spark.range(4000).selectExpr(
        "id", "'a' AS provider", "if(id % 3 = 0, 'hot', string(id % 100)) AS sku"
    )
    BucketedLines.store(lines_df, str(tmp_path), source=lines_df)
    table = BucketedLines.store(
        lines_df.limit(1), str(tmp_path), source=lines_df.limit(1)
    )
    assert (table.buckets.count, table.all().count()) == (10, 4000)
    lookup_df = lines_df.filter("sku = '7'")
    pruned_df = table.near(lookup_df)
    assert_rows(pruned_df.filter("sku = '7'"), lookup_df.collect())
    assert (
        pruned_df.selectExpr(
            "count(DISTINCT regexp_extract(_metadata.file_path, 'bucket=([0-9]+)'))"
        ).first()[0]
        == 1
    )
    assert table.near(lines_df.limit(0)).isEmpty()


def corrupt_files(files: list[Path]) -> None:
    assert files
    for path in files:
        path.write_bytes(b"made up for the test, so that reading this file fails")


def test_single_key_batch_reads_only_its_bucket(spark, divided_plans, tmp_path):
    skus = [f"sku {i}" for i in range(1500)]
    bill_df = create_raw_bill_df(spark, [billed(sku, 1.0) for sku in skus])
    usage_df = create_raw_usage_df(spark, [used(sku, "p1", 1.0) for sku in skus])
    portfolio = RestatedPortfolioStream(
        spark, str(tmp_path / "portfolio"), bill_df, usage_df
    )
    coverage = UsageCoverageStream(spark, str(tmp_path / "coverage"), bill_df)
    (key_bucket,) = bill_df.filter("sku = 'sku 7'").select(Buckets(4).bucket()).first()
    corrupt_files(
        [
            path
            for path in tmp_path.glob("**/bucket=*/*.parquet")
            if path.parent.name != f"bucket={key_bucket}"
        ]
    )

    correction_df = create_literal_df(
        spark,
        [(1, "upsert", *billed("sku 7", 5.0), hour(0), hour(0))],
        BILL.revision_schema,
    )
    portfolio.apply(
        portfolio.plan(
            correction_df, create_literal_df(spark, [], USAGE.revision_schema)
        ),
        0,
    )
    assert_rows(portfolio.result(), [("a", 1500, 1504, 1504, 0)])
    coverage.play_back(
        ReplaySource(usage_df.filter("sku = 'sku 7'"), USAGE.row_id), batches=1
    )
    (batch_dir,) = tmp_path.glob("coverage/**/batch=1")
    assert_rows(
        spark.read.parquet(str(batch_dir)).select("sku", "active_projects"),
        [("sku 7", 1)],
    )


def test_follow_up_stream_skips_batches_outside_time_range(spark, tmp_path):
    job = FollowUpStream(spark, str(tmp_path))
    schema = "feed string, revision_id bigint, provider string, sku string, revised_at timestamp"
    for batch_id in (0, 1):
        rows = [
            (feed, batch_id, "a", "disk", hour(1000 * batch_id))
            for feed in ("bill", "usage")
        ]
        job.apply(
            create_literal_df(spark, rows, schema).selectExpr(
                "*", "unix_micros(revised_at) AS moment"
            ),
            batch_id,
        )
        corrupt_files(list(tmp_path.glob(f"revisions/batch={batch_id}/*.parquet")))
    assert_rows(job.result().select("revision_id", "follow_ups"), [(0, 1), (1, 1)])


def test_arrival_batches_are_consecutive_and_complete(spark):
    ids_by_batch = [
        sorted(row.id for row in df.collect())
        for df in arrival_batches(spark.range(90), "id", 3)
    ]
    assert sum(ids_by_batch, []) == list(range(90))
    assert all(25 <= len(ids) <= 35 for ids in ids_by_batch)


def test_out_of_order_revision_does_not_revert_update_or_delete(spark, tmp_path):
    def make_revision(
        revision_id: int,
        change_type: str,
        sku: str,
        kg: float | None,
        revised_hour: int,
    ) -> tuple:
        return revision_id, change_type, *billed(sku, kg), hour(revised_hour), hour(100)

    newer = [
        make_revision(1, "upsert", "updated", 2.0, 9),
        make_revision(2, "delete", " deleted", None, 9),
    ]
    older = [
        make_revision(8, "upsert", "updated", 3.0, 5),
        make_revision(9, "upsert", "deleted", 4.0, 5),
    ]
    source_df = create_raw_bill_df(
        spark,
        [billed(sku, 1.0) for sku in ("updated", "updated", "deleted", "kept", "kept")],
    )
    for batch in (newer, older, older, newer):
        table = RevisedTable(source_df, BILL, str(tmp_path))
        table.merge(create_literal_df(spark, batch, BILL.revision_schema))
        lines_df = table.lines().select("origin", "origin_id", "sku", "emissions_kg")
        assert_rows(
            lines_df,
            [
                ("revision", 1, "updated", 2.0),
                ("source", 4, "kept", 1.0),
                ("source", 5, "kept", 1.0),
            ],
        )


def test_incremental_restatement_with_replay_matches_full_recompute(
    spark, odd_tables, tmp_path
):
    tables = RawTables(spark, odd_tables)
    for predicate in (
        "revision_id % 9 != 0",
        "revision_id % 9 = 0",
        "revision_id % 9 = 0",
    ):
        totals = ProjectTotals(*tables.sources(), str(tmp_path))
        totals.apply(
            tables.bill_revisions().filter(predicate),
            tables.usage_revisions().filter(predicate),
        )
    assert_matches_definition(totals.changes(), "allocation_restatement", odd_tables)
