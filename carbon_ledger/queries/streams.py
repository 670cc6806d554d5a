"""Streaming queries that replay the stored tables through each job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.schema import BILL, USAGE
from carbon_ledger.sources.tables import RawTables
from carbon_ledger.streaming.base import ReplaySource
from carbon_ledger.streaming.corrections import (
    FollowUpStream,
    RestatedPortfolioStream,
    RevisionActivityStream,
)
from carbon_ledger.streaming.lines import BillAllocationStream, UsageCoverageStream
from carbon_ledger.streaming.workbooks import WorkbookIntakeStream


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay workbooks in delivery order and return monthly project totals."""
    job = WorkbookIntakeStream(spark, new_scratch_path(spark, "stream"))
    return job.play_back(
        ReplaySource(RawTables(spark, data_dir).workbook_files(), "delivered_at")
    )


def stream_bill_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bill lines and return the allocated and overhead totals."""
    bill_df, usage_df = RawTables(spark, data_dir).sources()
    return BillAllocationStream(
        spark, new_scratch_path(spark, "stream"), usage_df
    ).play_back(ReplaySource(bill_df, BILL.row_id))


def stream_usage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay usage lines and return the coverage of each billed key."""
    bill_df, usage_df = RawTables(spark, data_dir).sources()
    return UsageCoverageStream(
        spark, new_scratch_path(spark, "stream"), bill_df
    ).play_back(ReplaySource(usage_df, USAGE.row_id))


def stream_restated_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both correction feeds and return the restated totals per provider."""
    job = RestatedPortfolioStream(
        spark, new_scratch_path(spark, "stream"), *RawTables(spark, data_dir).sources()
    )
    return job.play_back(*_load_revision_histories(spark, data_dir))


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and lateness of corrections per feed, provider and day."""
    return RevisionActivityStream(spark, new_scratch_path(spark, "stream")).play_back(
        *_load_revision_histories(spark, data_dir)
    )


def stream_usage_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage corrections that follow each bill correction within three days."""
    return FollowUpStream(spark, new_scratch_path(spark, "stream")).play_back(
        *_load_revision_histories(spark, data_dir)
    )


def _load_revision_histories(
    spark: SparkSession, data_dir: str
) -> tuple[ReplaySource, ReplaySource]:
    tables = RawTables(spark, data_dir)
    return ReplaySource(tables.bill_revisions(), "received_at"), ReplaySource(
        tables.usage_revisions(), "received_at"
    )
