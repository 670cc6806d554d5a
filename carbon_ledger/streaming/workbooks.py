"""Streaming job that ingests workbooks as they are delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carbon_ledger.operators.accounts import (
    ACCOUNT_MONTH,
    DELIVERY_ORDER,
    get_latest_workbooks,
)
from carbon_ledger.operators.deliveries import allocate_workbooks
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.schema import PROJECT_REGION
from carbon_ledger.sources.batches import AppendOnlyTable, UpsertTable
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.workbooks import Workbooks
from carbon_ledger.streaming.base import StreamJob


class WorkbookIntakeStream(StreamJob):
    """Allocates each workbook independently and maintains project totals per account and month.

    A workbook's totals are written first. Then one row per account and month, pointing to the latest workbook, is
    upserted. Each month therefore updates atomically, and an older workbook that arrives late has no effect.
    """

    _TOTALS = (
        "file_path string, project_id string, region_name string, allocated_kg double"
    )
    _MONTHS = "billing_account string, billing_month date, file_path string, delivered_at timestamp, intake bigint"
    _REJECTED = "file_path string, status string, missing string, bad_cells bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = AppendOnlyTable(spark, f"{folder}/project_totals", self._TOTALS)
        self._months = UpsertTable(
            spark,
            f"{folder}/months",
            self._MONTHS,
            ACCOUNT_MONTH,
            (*DELIVERY_ORDER, "intake"),
        )
        self._rejected = UpsertTable(
            spark, f"{folder}/rejected_files", self._REJECTED, ["file_path"]
        )

    def plan(self, files_df: DataFrame) -> DataFrame:
        return files_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        workbooks = Workbooks(self.stored(Workbooks.check(batch_df).files))
        run_concurrently(
            self.spark,
            lambda: self._take_in(workbooks, batch_id),
            lambda: self._rejected.upsert(
                workbooks.validation().filter(col("status") != STATUS_OK)
            ),
        )

    def result(self) -> DataFrame:
        months_df = self._months.current()
        current_df = (
            self._totals.read()
            .withColumnRenamed("batch", "intake")
            .join(months_df, ["file_path", "intake"])
        )
        return current_df.select(
            *ACCOUNT_MONTH, *PROJECT_REGION, "file_path", "allocated_kg"
        )

    def rejected_files(self) -> DataFrame:
        """Return all files that have failed validation so far, with the reason."""
        return self._rejected.current()

    def _take_in(self, workbooks: Workbooks, batch_id: int) -> None:
        self._totals.append(
            batch_id, allocate_workbooks(workbooks).allocated_by(*PROJECT_REGION)
        )
        self._months.upsert(
            get_latest_workbooks(workbooks).withColumn("intake", lit(batch_id))
        )
