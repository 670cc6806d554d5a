"""Revisions to bill and usage data.

A revision targets all lines with the same business key (`SourceLayout.address`) and either deletes them or replaces
them with one line. The latest revision per key by effective time wins, regardless of arrival order or duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    unix_micros,
    when,
)

from carbon_ledger.functions.numbers import total
from carbon_ledger.functions.times import MICROS_PER_HOUR, to_utc_date
from carbon_ledger.plans.joins import anti_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scope import GLOBAL_SCOPE, union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import FULL_GRAIN, KEY, MICRO_KG_THRESHOLD, SourceLayout

# Sort columns that order revisions from earliest to latest effective.
EFFECTIVE_ORDER = ("revised_at", "revision_id")

IS_DELETE = "change_type = 'delete'"

FOLLOW_UP_HOURS = 72


def apply_winning_revisions(
    source: DataFrame, latest_revisions: DataFrame, layout: SourceLayout
) -> DataFrame:
    """Apply upserts and deletes to the cleaned `source`, adding the lineage columns `origin` and `origin_id`.

    `latest_revisions` holds the latest revision per business key, including deletes. Both inputs are read several times.
    """
    unchanged = anti_join(
        source, latest_revisions.select(*layout.address), left_id=[layout.row_id]
    )
    upserts = latest_revisions.filter(f"NOT {IS_DELETE}")
    return union_by_name(
        unchanged.selectExpr(
            "'source' AS origin", f"{layout.row_id} AS origin_id", *layout.columns
        ),
        upserts.selectExpr(
            "'revision' AS origin", "revision_id AS origin_id", *layout.columns
        ),
    )


def classify_change() -> Column:
    """Classify a row as 'new', 'dropped', 'changed' or 'same' from `before_kg` and `after_kg` (null if absent)."""
    return (
        when(col("before_kg").isNull(), "new")
        .when(col("after_kg").isNull(), "dropped")
        .when(F.abs(col("after_kg") - col("before_kg")) > MICRO_KG_THRESHOLD, "changed")
        .otherwise("same")
    )


def bill_history(bill: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the cleaned bill: every version of each full-grain key and its validity period.

    A key's first version is the sum of its source lines, with a null `valid_from`. Each revision closes the previous
    version and, unless it is a delete, opens a new one. For revisions with the same timestamp, the highest ID wins.
    """
    deduplicated_revisions = revisions.groupBy(
        *FULL_GRAIN, col("revised_at").alias("valid_from")
    ).agg(
        F.max("revision_id").alias("revision_id"),
        max_by("emissions_kg", "revision_id").alias("emissions_kg"),
        expr(f"max_by(if({IS_DELETE}, 0, 1), revision_id) AS opens"),
    )
    initial_versions = bill.groupBy(*FULL_GRAIN).agg(
        F.sum("emissions_kg").alias("emissions_kg"), lit(1).alias("opens")
    )

    # In descending time order, the minimum timestamp over the preceding rows is that of the next event.
    newest_first = [col("valid_from").isNull(), -unix_micros("valid_from")]
    events = rank_rows(
        union_by_name(deduplicated_revisions, initial_versions),
        newest_first,
        FULL_GRAIN,
        sums=["opens"],
        minima=["valid_from"],
    )
    return events.filter("opens = 1").selectExpr(
        *FULL_GRAIN,
        "opens_total - opens_before AS version_no",
        "revision_id",
        "emissions_kg",
        "valid_from",
        "valid_from_before AS valid_to",
    )


def restated_bill_timeline(history: DataFrame) -> DataFrame:
    """Return each provider's end-of-day `billed_kg` for every UTC day on which `bill_history` changed for any provider.

    Days are effective dates, so they include late-arriving revisions. A provider's balance is forward-filled over days
    without changes, so each day sums to the full bill. `change_kg` is the net change from the day's revisions, and
    `versions_opened` and `versions_closed` count the affected versions.
    """
    deltas = union_by_name(
        history.selectExpr(
            "provider", "valid_from AS moment", "emissions_kg AS kg", "true AS opens"
        ),
        history.filter("valid_to IS NOT NULL").selectExpr(
            "provider", "valid_to AS moment", "-emissions_kg AS kg"
        ),
    )
    # Source lines have a null day, so they sort first and form the opening balance.
    daily_changes = deltas.groupBy("provider", to_utc_date("moment").alias("day")).agg(
        count("opens").alias("versions_opened"),
        count_if(col("opens").isNull()).alias("versions_closed"),
        total("kg").alias("change_kg"),
    )
    daily_changes = materialize(daily_changes)
    # The date spine fits in a single array because it grows by at most 366 days per year.
    date_spine = GLOBAL_SCOPE.attach(
        daily_changes.select("provider").distinct(),
        GLOBAL_SCOPE.aggregate(daily_changes, days=collect_set("day")),
    )
    timeline = union_by_name(
        daily_changes, date_spine.select("provider", explode("days").alias("day"))
    ).fillna(0)
    timeline = timeline.groupBy("provider", "day").agg(
        *(F.sum(name).alias(name) for name in daily_changes.columns[2:])
    )
    cumulative_window = Window.partitionBy("provider").orderBy(asc_nulls_first("day"))
    return timeline.withColumn(
        "billed_kg", F.sum("change_kg").over(cumulative_window)
    ).filter("day IS NOT NULL")


def find_usage_follow_ups(
    bill_revisions: DataFrame, usage_revisions: DataFrame, hours: int = FOLLOW_UP_HOURS
) -> DataFrame:
    """For each bill revision, count the usage revisions on its key within the next `hours` and find the earliest.

    Both inputs must be deduplicated. A range join would produce every pair of nearby revisions for a hot key. Instead,
    each window's boundaries are sorted together with the usage revisions, and their running counts are subtracted.
    """
    event_time_sql = "unix_micros(revised_at)"
    usage_events = usage_revisions.selectExpr(
        *KEY,
        "revision_id",
        f"{event_time_sql} AS moment",
        "0 AS edge",
        "1 AS seen",
        "revised_at AS seen_at",
    )
    window_boundaries = bill_revisions.selectExpr(
        *KEY,
        "revision_id",
        "revised_at",
        f"stack(2, {event_time_sql} + {hours * MICROS_PER_HOUR}L, -1, {event_time_sql}, 1) AS (moment, edge)",
    )
    newest_first = [-col("moment"), "edge", "revision_id"]
    events = rank_rows(
        union_by_name(usage_events, window_boundaries),
        newest_first,
        KEY,
        sums=["seen"],
        minima=["seen_at"],
    )
    follow_up_count = F.sum(col("edge") * col("seen_before"))
    first_follow_up_at = when(follow_up_count > 0, F.min("seen_at_before"))
    windows = events.filter("edge != 0").groupBy("revision_id", *KEY, "revised_at")
    return windows.agg(
        follow_up_count.alias("follow_ups"),
        first_follow_up_at.alias("first_follow_up_at"),
    )
