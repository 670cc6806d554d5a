"""Streaming jobs that consume the two correction feeds. Each takes the bill feed first and the usage feed second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from carbon_ledger.functions.numbers import total
from carbon_ledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_date,
)
from carbon_ledger.jobs.restatement import RevisedSources
from carbon_ledger.operators.cleaning import clean_lines
from carbon_ledger.operators.revisions import (
    FOLLOW_UP_HOURS,
    IS_DELETE,
    find_usage_follow_ups,
)
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, KEY, USAGE
from carbon_ledger.sources.batches import AppendOnlyTable, UpsertTable
from carbon_ledger.sources.tables import create_literal_df
from carbon_ledger.streaming.base import StreamJob, deduplicate_stream

LATE_AFTER_HOURS = 24


class RestatedPortfolioStream(StreamJob):
    """Maintains each provider's billed, matched and overhead kg as bill and usage corrections arrive.

    Totals are stored per key bucket, so a micro-batch re-aggregates only the affected buckets.
    """

    _MEASURES = ("bill_lines", "billed_kg", "matched_kg", "overhead_kg")
    _TOTALS = "key_bucket int, provider string, bill_lines bigint, billed_kg double, matched_kg double, overhead_kg double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_bill: DataFrame,
        raw_usage: DataFrame,
    ):
        """Persist the sources and their initial totals, unless a previous run already wrote them to `folder`."""
        super().__init__(spark, folder)
        self._sources = RevisedSources(raw_bill, raw_usage, folder)
        # Version 0 holds the initial totals, and version n + 1 holds the totals after batch n.
        self._versions = AppendOnlyTable(
            spark, f"{folder}/provider_totals", self._TOTALS
        )
        self._versions.append(0, self._subtotals(self._sources.keys.current()))

    def plan(self, bill_revisions: DataFrame, usage_revisions: DataFrame) -> DataFrame:
        return _union_feeds(bill_revisions, usage_revisions)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._sources.keys
        affected_df = self._sources.apply(
            *_split_feeds(self.stored(batch_df))
        ).touched_keys
        previous_df = self._versions.latest().withColumn("bucket", col("key_bucket"))
        unchanged_df = previous_df.filter(~keys.buckets.holding(affected_df))
        self._versions.append(
            batch_id + 1,
            union_by_name(
                unchanged_df, self._subtotals(keys.current(near=affected_df))
            ),
        )

    def result(self) -> DataFrame:
        return (
            self._versions.latest()
            .groupBy("provider")
            .agg(*(F.sum(name).alias(name) for name in self._MEASURES))
        )

    def _subtotals(self, keys_df: DataFrame) -> DataFrame:
        billed_df = keys_df.filter("bill_lines > 0").withColumn(
            "key_bucket", self._sources.keys.buckets.bucket()
        )
        return billed_df.groupBy("key_bucket", "provider").agg(
            F.sum("bill_lines").alias("bill_lines"),
            total("billed_kg").alias("billed_kg"),
            total("billed_kg", where=col("matched")).alias("matched_kg"),
            total("billed_kg", where=~col("matched")).alias("overhead_kg"),
        )


class RevisionActivityStream(StreamJob):
    """Counts corrections, deletes and late arrivals by feed, provider and effective date (UTC)."""

    output_mode = "update"

    _DAY = ("feed", "provider", "revised_day")
    _COUNTS = (
        "feed string, provider string, revised_day date, revisions bigint, deletes bigint, late_revisions bigint, "
        "max_delay_seconds bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Version n holds the counts after batch n. The table is small because it stores only daily aggregates.
        self._versions = AppendOnlyTable(spark, f"{folder}/daily_counts", self._COUNTS)

    def plan(self, bill_revisions: DataFrame, usage_revisions: DataFrame) -> DataFrame:
        revisions_df = _union_feeds(bill_revisions, usage_revisions).select(
            "feed",
            "revision_id",
            "provider",
            to_utc_date("revised_at").alias("revised_day"),
            expr("unix_micros(received_at) - unix_micros(revised_at) AS delay"),
            expr(IS_DELETE).alias("is_delete"),
        )
        return deduplicate_stream(revisions_df).select(
            *self._DAY,
            lit(1).alias("revisions"),
            col("is_delete").cast("int").alias("deletes"),
            (col("delay") > LATE_AFTER_HOURS * MICROS_PER_HOUR)
            .cast("int")
            .alias("late_revisions"),
            floor(col("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = union_by_name(
            self.stored(self._merged(batch_df)), self._versions.latest()
        )
        self._versions.append(batch_id, self._merged(daily_counts_df))

    def result(self) -> DataFrame:
        return self._versions.latest()

    def _merged(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("revisions", "deletes", "late_revisions")
        )
        return counts_df.groupBy(*self._DAY).agg(
            *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
        )


class FollowUpStream(StreamJob):
    """Matches each bill correction to subsequent usage corrections on the same key, keeping those with no match.

    A micro-batch recomputes only the bill corrections that share one of its keys and fall within the follow-up window.
    The `periods` table records each batch's event-time range, so batches outside the window are pruned before listing.
    """

    output_mode = "update"

    _REVISIONS = "feed string, revision_id bigint, provider string, sku string, revised_at timestamp, moment bigint"
    _PERIODS = "arrival bigint, earliest bigint, latest bigint"
    _FOLLOW_UPS = (
        "revision_id bigint, provider string, sku string, revised_at timestamp, follow_ups bigint, "
        "first_follow_up_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._revisions = AppendOnlyTable(spark, f"{folder}/revisions", self._REVISIONS)
        self._periods = UpsertTable(
            spark, f"{folder}/periods", self._PERIODS, ["arrival"]
        )
        self._follow_ups = UpsertTable(
            spark, f"{folder}/follow_ups", self._FOLLOW_UPS, ["revision_id"]
        )

    def plan(self, bill_revisions: DataFrame, usage_revisions: DataFrame) -> DataFrame:
        upserts_df = _union_feeds(bill_revisions, usage_revisions).filter(
            f"NOT {IS_DELETE}"
        )
        # Parquet keeps statistics for the numeric `moment` column, so time-range filters can skip files.
        events_df = upserts_df.selectExpr(
            "feed",
            "revision_id",
            *KEY,
            "revised_at",
            "unix_micros(revised_at) AS moment",
        )
        return deduplicate_stream(events_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_revisions_df = self._revisions.append(batch_id, self.stored(batch_df))
        min_micros, max_micros = new_revisions_df.agg(
            F.min("moment"), F.max("moment")
        ).first()
        if min_micros is None:
            return
        self._periods.upsert(
            create_literal_df(
                self.spark, [(batch_id, min_micros, max_micros)], self._PERIODS
            )
        )
        start = min_micros - FOLLOW_UP_HOURS * MICROS_PER_HOUR
        end = max_micros + FOLLOW_UP_HOURS * MICROS_PER_HOUR
        overlapping_df = self._periods.current().filter(
            (col("earliest") <= end) & (col("latest") >= start)
        )
        candidates_df = self._revisions.read(
            [period.arrival for period in overlapping_df.collect()]
        )
        candidates_df = candidates_df.filter(col("moment").between(start, end))
        keys_df = materialize(new_revisions_df.select(*KEY).distinct())
        bill_df, usage_df = _split_feeds(
            balanced_join(
                candidates_df, keys_df, KEY, "left_semi", left_id=["revision_id"]
            )
        )
        self._follow_ups.upsert(
            find_usage_follow_ups(bill_df.filter(col("moment") <= max_micros), usage_df)
        )

    def result(self) -> DataFrame:
        return self._follow_ups.current()


def _union_feeds(bill_revisions: DataFrame, usage_revisions: DataFrame) -> DataFrame:
    """Clean and union both feeds, adding a `feed` column that identifies the source."""
    feeds = ((bill_revisions, BILL), (usage_revisions, USAGE))
    return union_by_name(
        *(
            clean_lines(df, layout).withColumn("feed", lit(layout.name))
            for df, layout in feeds
        )
    )


def _split_feeds(revisions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return revisions_df.filter(col("feed") == BILL.name), revisions_df.filter(
        col("feed") == USAGE.name
    )
