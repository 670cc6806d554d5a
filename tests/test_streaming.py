"""Test that streaming results are unaffected by out-of-order rows or a micro-batch failing after its write."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from carbon_ledger import RawTables
from carbon_ledger.streaming.base import StreamJob, deduplicate_stream, read_feed
from carbon_ledger.streaming.corrections import (
    FollowUpStream,
    RestatedPortfolioStream,
    RevisionActivityStream,
)
from carbon_ledger.streaming.lines import BillAllocationStream, UsageCoverageStream
from carbon_ledger.streaming.workbooks import WorkbookIntakeStream
from tests.support import brute_force
from tests.support.compare import assert_matches_definition, assert_rows

REVISION_TABLES = [RawTables.bill_revisions, RawTables.usage_revisions]

# Maps each SQL definition name to its job class, static inputs and streaming inputs.
JOBS = {
    "stream_bill_allocation": (
        BillAllocationStream,
        [RawTables.usage],
        [RawTables.bill],
    ),
    "stream_usage_coverage": (UsageCoverageStream, [RawTables.bill], [RawTables.usage]),
    "stream_restated_portfolio": (
        RestatedPortfolioStream,
        [RawTables.bill, RawTables.usage],
        REVISION_TABLES,
    ),
    "stream_revision_activity": (RevisionActivityStream, [], REVISION_TABLES),
    "stream_usage_follow_up": (FollowUpStream, [], REVISION_TABLES),
}


def run_with_crash_recovery(
    job_factory: Callable[[], StreamJob], source_dfs: list[DataFrame], base_dir: Path
) -> StreamJob:
    """Stream `source_dfs` in three unordered micro-batches, crashing before the second commits and replaying it."""
    streams = []
    for i, df in enumerate(source_dfs):
        path = str(base_dir / f"feed{i}")
        df.repartition(3).write.parquet(path)
        streams.append(read_feed(df.sparkSession, path, df.schema, files_per_batch=1))

    failing_job = job_factory()
    original_apply = failing_job.apply

    def apply_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    failing_job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.start(*streams).awaitTermination()

    resumed_job = job_factory()
    query = resumed_job.start(*streams)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    return resumed_job


def test_deduplicates_within_batch_and_across_restarts(spark, tmp_path):
    source_path, batches = str(tmp_path / "feed"), []
    for df in (
        spark.range(900).selectExpr("id % 3 AS id"),
        spark.range(2, 5),
        spark.range(5),
    ):
        df.write.parquet(source_path, "append")
        writer = deduplicate_stream(
            read_feed(spark, source_path, "id bigint")
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row.id for row in batch_df.collect())
            )
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
    assert batches == [[0, 1, 2], [3, 4], []]


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash(spark, odd_tables, tmp_path, name):
    job_class, static_readers, stream_readers = JOBS[name]
    tables = RawTables(spark, odd_tables)
    static_dfs = [read(tables) for read in static_readers]
    resumed_job = run_with_crash_recovery(
        lambda: job_class(spark, str(tmp_path / "job"), *static_dfs),
        [f(tables) for f in stream_readers],
        tmp_path,
    )
    assert_matches_definition(resumed_job.result(), name, odd_tables)
    if isinstance(resumed_job, BillAllocationStream):
        entry_count = resumed_job.result().groupBy().sum("entries").first()[0]
        assert (
            resumed_job.facts.read().count() + resumed_job.overhead.read().count()
            == entry_count
        )


def test_workbook_intake_recovers_from_crash(spark, odd_tables, tmp_path):
    files_df = RawTables(spark, odd_tables).workbook_files()
    resumed_job = run_with_crash_recovery(
        lambda: WorkbookIntakeStream(spark, str(tmp_path / "job")), [files_df], tmp_path
    )
    workbooks = brute_force.read_workbooks(odd_tables)
    assert_rows(
        resumed_job.result(), brute_force.compute_monthly_project_totals(workbooks)
    )
    rejected = [
        (wb.path, wb.status, wb.missing, wb.bad_cells)
        for wb in workbooks
        if wb.status != "ok"
    ]
    assert_rows(resumed_job.rejected_files(), rejected)
