"""Stream-static jobs, in which one input (bill or usage) is streamed and the other is a static table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from carbon_ledger.functions.numbers import total
from carbon_ledger.operators.allocation import (
    WEIGHT_COLUMN,
    to_fact_rows,
    compute_key_weights,
)
from carbon_ledger.operators.cleaning import clean_lines, clean_usage
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.joins import balanced_join, tiered_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, KEY, SHARED_OVERHEAD, USAGE
from carbon_ledger.sources.batches import AppendOnlyTable, UpsertTable
from carbon_ledger.sources.buckets import BucketedLines, Buckets
from carbon_ledger.streaming.base import StreamJob, compute_running_totals


class BillAllocationStream(StreamJob):
    """Allocates bill lines as they arrive, appending to the `facts` and `overhead` tables.

    The result contains `entries` and `total_kg` per allocation method, region and usage category. Overhead rows use an
    empty string as the region.
    """

    _GROUP = ("allocation_method", "region_name", "usage_category")
    _FACTS = (
        "bill_row bigint, usage_row bigint, provider string, sku string, product_category string, "
        f"usage_category string, project_id string, region_name string, input_share double, {WEIGHT_COLUMN} double, "
        "allocated_emissions_kgco2 double, allocation_method string"
    )
    _WEIGHTS = (
        f"provider string, sku string, {WEIGHT_COLUMN} double, usage_lines bigint"
    )
    _TOTALS = "allocation_method string, region_name string, usage_category string, entries bigint, total_kg double"

    def __init__(self, spark: SparkSession, folder: str, raw_usage: DataFrame):
        """Persist the cleaned usage and its key weights, unless a previous run already wrote them to `folder`."""
        super().__init__(spark, folder)
        self.facts = AppendOnlyTable(spark, f"{folder}/facts", self._FACTS)
        self.overhead = AppendOnlyTable(
            spark, f"{folder}/overhead", f"{BILL.schema}, allocation_method string"
        )
        self._totals = AppendOnlyTable(spark, f"{folder}/batch_totals", self._TOTALS)

        usage_df = clean_usage(raw_usage).select(USAGE.row_id, *USAGE.columns)
        self._weights, self._receivers = run_concurrently(
            spark,
            partial(
                BucketedLines.store,
                compute_key_weights(usage_df).filter(col(WEIGHT_COLUMN) > 0),
                f"{folder}/weights",
                usage_df,
            ),
            partial(
                BucketedLines.store,
                usage_df.filter("input_share > 0"),
                f"{folder}/usage",
                usage_df,
            ),
        )

    def plan(self, bill_df: DataFrame) -> DataFrame:
        return clean_lines(bill_df, BILL)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bill_df = self.stored(batch_df)
        line_counts_df = bill_df.groupBy(*KEY).agg(count("*").alias("bill_lines"))
        matched_keys_df = materialize(
            self._weights.near(bill_df).join(line_counts_df, list(KEY))
        )
        facts_df, overhead_df = run_concurrently(
            self.spark,
            lambda: self.facts.append(
                batch_id, self._allocated(bill_df, matched_keys_df)
            ),
            lambda: self.overhead.append(
                batch_id, self._unmatched(bill_df, matched_keys_df)
            ),
        )
        entries_df = union_by_name(
            facts_df.selectExpr(
                *self._GROUP, "1 AS entries", "allocated_emissions_kgco2 AS total_kg"
            ),
            overhead_df.selectExpr(
                "*", "'' AS region_name", "1 AS entries", "emissions_kg AS total_kg"
            ),
        )
        self._totals.append(batch_id, self._summed(entries_df))

    def result(self) -> DataFrame:
        return self._summed(self._totals.read())

    def _allocated(self, bill_df: DataFrame, matched_keys_df: DataFrame) -> DataFrame:
        weighted_df = materialize(
            balanced_join(
                bill_df,
                matched_keys_df.select(*KEY, WEIGHT_COLUMN),
                KEY,
                left_id=["bill_row"],
            )
        )
        sizes_df = matched_keys_df.selectExpr(
            *KEY, "usage_lines AS left_rows", "bill_lines AS right_rows"
        )
        usage_df = self._receivers.near(matched_keys_df)
        return to_fact_rows(
            tiered_join(
                usage_df,
                weighted_df,
                KEY,
                left_id=["usage_row"],
                right_id=["bill_row"],
                sizes=sizes_df,
            )
        )

    def _unmatched(self, bill_df: DataFrame, matched_keys_df: DataFrame) -> DataFrame:
        unmatched_df = balanced_join(
            bill_df,
            matched_keys_df.select(*KEY),
            KEY,
            "left_anti",
            left_id=["bill_row"],
        )
        return unmatched_df.withColumn("allocation_method", lit(SHARED_OVERHEAD))

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GROUP).agg(
            F.sum("entries").alias("entries"), total("total_kg").alias("total_kg")
        )


class UsageCoverageStream(StreamJob):
    """Maintains each billed key's weight, usage line count, active project count and match flag as usage arrives.

    The state holds running totals per key, and one entry per key and active project, so that the exact distinct count
    of a hot key's projects is distributed across all state partitions.
    """

    output_mode = "update"

    # `last_batch` prevents a replayed batch from double-counting its new projects.
    _COVERAGE = (
        "provider string, sku string, billed_kg double, total_share double, usage_lines bigint, "
        "active_projects bigint, last_batch bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, raw_bill: DataFrame):
        """Initialize the coverage table with every key in `raw_bill`, unless it already exists in `folder`."""
        super().__init__(spark, folder)
        buckets = Buckets.of_folder(f"{folder}/coverage", raw_bill)
        self._coverage = UpsertTable(
            spark,
            buckets.subfolder(f"{folder}/coverage"),
            self._COVERAGE,
            KEY,
            (),
            buckets,
        )
        if not self._coverage.exists():
            billed_df = (
                clean_lines(raw_bill, BILL)
                .groupBy(*KEY)
                .agg(total("emissions_kg").alias("billed_kg"))
            )
            default_exprs = (
                "0 AS total_share",
                "0 AS usage_lines",
                "0 AS active_projects",
                "-1 AS last_batch",
            )
            self._coverage.upsert(billed_df.selectExpr("*", *default_exprs))

    def plan(self, usage_df: DataFrame) -> DataFrame:
        cleaned_df = clean_lines(usage_df, USAGE)
        key_shares_df = cleaned_df.select(*KEY, "input_share", lit(1).alias("line"))
        active_projects_df = cleaned_df.filter("input_share > 0").select(
            *KEY, "project_id"
        )
        agg_exprs = [
            total("input_share").alias("total_share"),
            count("line").alias("usage_lines"),
        ]
        return compute_running_totals(
            union_by_name(key_shares_df, active_projects_df),
            [*KEY, "project_id"],
            *agg_exprs,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy(*KEY).agg(
            F.sum("total_share").alias("total_share"),
            F.sum("usage_lines").alias("usage_lines"),
            expr("count_if(is_new AND project_id IS NOT NULL) AS new_projects"),
        )
        updates_df = self.stored(updates_df)
        stale_df = (
            self._coverage.current(updates_df)
            .filter(col("last_batch") < batch_id)
            .drop("total_share", "usage_lines")
        )
        update_exprs = {
            "active_projects": col("active_projects") + col("new_projects"),
            "last_batch": lit(batch_id),
        }
        self._coverage.upsert(
            stale_df.join(updates_df, list(KEY)).withColumns(update_exprs)
        )

    def result(self) -> DataFrame:
        return (
            self._coverage.current()
            .drop("last_batch")
            .withColumn("matched", col("total_share") > 0)
        )
