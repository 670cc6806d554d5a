"""Month-over-month analysis of billing accounts, based on their delivered workbooks.

The *current* workbook for an account and month is the latest accepted one. Files with no account or no month are
excluded. Data is reduced to one row per month before windowing by account, so window partitions stay small regardless
of how many files an account delivers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    year,
)

from carbon_ledger.functions.numbers import null_to_zero, safe_ratio, total
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.operators.deliveries import allocate_workbooks
from carbon_ledger.operators.portfolio import sum_billed_kg
from carbon_ledger.operators.revisions import classify_change
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import get_top_rows
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import BILL, KEY, SHARED_OVERHEAD
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.workbooks import Workbooks

ACCOUNT_MONTH = ("billing_account", "billing_month")

# Within an account and month, a workbook that sorts later on these columns supersedes the earlier ones.
DELIVERY_ORDER = ("delivered_at", "file_path")


def get_latest_workbooks(workbooks: Workbooks, count: int = 1) -> DataFrame:
    """Return the latest `count` accepted workbooks per account and month. The current workbook has `rank` 1."""
    accepted = workbooks.accepted("delivered_at", *ACCOUNT_MONTH).dropna(
        subset=list(ACCOUNT_MONTH)
    )
    return get_top_rows(
        accepted, [desc(column) for column in DELIVERY_ORDER], count, ACCOUNT_MONTH
    )


def account_monthly_trend(workbooks: Workbooks) -> DataFrame:
    """Return each account's monthly kg, coverage and intensity, compared with its previous and first months."""
    allocation = allocate_workbooks(workbooks)
    scope = allocation.scope
    metrics = scope.record(
        sum_billed_kg(allocation.bill, scope),
        scope.aggregate(
            allocation.key_totals().filter("matched"), matched_kg=F.sum("billed_kg")
        ),
        scope.aggregate(allocation.usage, projects=count_distinct("project_id")),
    )
    monthly_metrics = get_latest_workbooks(workbooks).join(metrics, "file_path")
    return monthly_metrics.select(
        *ACCOUNT_MONTH,
        "file_path",
        "billed_kg",
        "matched_kg",
        "projects",
        safe_ratio("billed_kg", "projects").alias("kg_per_project"),
        _previous_month_value("billed_kg").alias("previous_month_kg"),
        (col("billed_kg") <= first("billed_kg").over(_account_month_window())).alias(
            "on_flat_target"
        ),
    )


def monthly_change_drivers(workbooks: Workbooks) -> DataFrame:
    """Break down the change in each account's bill between consecutive calendar months that both have a workbook.

    `change_kg` is the sum of four components: new, dropped, increased and decreased keys. `top_provider` and `top_sku`
    identify the key with the largest absolute change, and `top_change_kg` is its signed change. All three are null if
    both bills are empty.
    """
    pairs = get_latest_workbooks(workbooks).select(
        *ACCOUNT_MONTH,
        "file_path",
        _previous_month_value("file_path").alias("earlier_path"),
    )
    pairs = pairs.filter("earlier_path IS NOT NULL")
    amounts = workbooks.lines(BILL).select(
        "file_path", *KEY, null_to_zero(BILL.measure).alias("kg")
    )
    deltas = _compare_workbook_amounts(pairs, amounts).withColumn(
        "change", null_to_zero("after_kg") - null_to_zero("before_kg")
    )

    change = col("change")
    is_new = col("before_kg").isNull()
    is_dropped = col("after_kg").isNull()
    drivers = deltas.groupBy(*ACCOUNT_MONTH).agg(
        total(change).alias("change_kg"),
        total(change, where=is_new).alias("new_kg"),
        total(change, where=is_dropped).alias("dropped_kg"),
        total(change, where=col("after_kg") > col("before_kg")).alias("grown_kg"),
        total(change, where=col("after_kg") < col("before_kg")).alias("shrunk_kg"),
        F.min(struct((-F.abs(change)).alias("smallness"), *KEY, change)).alias("top"),
    )
    top_key_columns = (
        "top.provider AS top_provider",
        "top.sku AS top_sku",
        "top.change AS top_change_kg",
    )
    monthly_drivers = pairs.select(*ACCOUNT_MONTH).join(
        drivers, list(ACCOUNT_MONTH), "left"
    )
    return monthly_drivers.fillna(0.0).selectExpr("*", *top_key_columns).drop("top")


def workbook_correction_impact(workbooks: Workbooks) -> DataFrame:
    """Return the projects whose kg differs between a month's current workbook and the previous one (`earlier_path`).

    Each row has `before_kg`, `after_kg` and a `status` from `classify_change`. Unchanged projects are excluded.
    """
    versions = get_latest_workbooks(workbooks, count=2).groupBy(*ACCOUNT_MONTH)
    pairs = versions.agg(
        min_by("file_path", "rank").alias("file_path"),
        max_by("file_path", "rank").alias("earlier_path"),
    )
    pairs = materialize(pairs.filter("file_path != earlier_path"))
    paired_workbooks = workbooks.only(
        pairs.select(explode(array("file_path", "earlier_path")).alias("file_path"))
    )
    allocated = allocate_workbooks(paired_workbooks).allocated_by("project_id")
    projects = _compare_workbook_amounts(
        pairs, allocated.selectExpr("file_path", "project_id", "allocated_kg AS kg")
    )
    return projects.withColumn("status", classify_change()).filter("status != 'same'")


def delivery_gaps(workbooks: Workbooks, through: date | None = None) -> DataFrame:
    """Find the months with no current workbook, starting from the first month for which an account sent any file.

    Args:
        workbooks: All delivered files.
        through: Any date in the last month that is due. Defaults to the latest billing month across all accounts.

    Returns:
        One row per account and `missing_month`. `rejected_files` is positive if the month must be resubmitted and 0 if
        nothing was delivered. `is_trailing` flags months after the account's last file, which may indicate a late
        delivery or a closed account.
    """
    files_by_month = workbooks.files.dropna(subset=list(ACCOUNT_MONTH)).groupBy(
        *ACCOUNT_MONTH
    )
    is_covered = bool_or(col("status") == STATUS_OK).alias("is_covered")
    deliveries = materialize(
        files_by_month.agg(F.count("*").alias("files"), is_covered)
    )
    cutoff_date = (
        lit(through) if through else deliveries.select(F.max("billing_month")).scalar()
    )
    spans = deliveries.withColumns(
        {
            "due": cutoff_date,
            "next_month": lead("billing_month").over(_account_month_window()),
        }
    )
    span_end = "greatest(coalesce(add_months(next_month, -1), due), billing_month)"
    calendar = spans.selectExpr(
        "*", f"explode(sequence(billing_month, {span_end}, INTERVAL 1 MONTH)) AS month"
    )
    return calendar.filter(
        "month <= due AND (month > billing_month OR NOT is_covered)"
    ).selectExpr(
        "billing_account",
        "month AS missing_month",
        "if(month = billing_month, files, 0) AS rejected_files",
        "month > billing_month AND next_month IS NULL AS is_trailing",
    )


def annual_footprints(allocation: Allocation, monthly_files: DataFrame) -> DataFrame:
    """Aggregate each account's project and shared overhead kg by calendar year, without extrapolating missing months.

    Args:
        allocation: An allocation in which each workbook is allocated independently.
        monthly_files: The `file_path` to use for each account and month.

    Returns:
        One row per account, `billing_year`, `kind` and `project_id` with `emissions_kg`, the number of contributing
        `months` and `share_of_bill`. Overhead rows have an empty `project_id` and count all months.
    """
    scope = allocation.scope
    totals = scope.record(
        scope.aggregate(
            allocation.keys, kg=F.sum("overhead_kg"), billed_kg=F.sum("billed_kg")
        )
    )
    projects = allocation.allocated_by("project_id")
    monthly = union_by_name(
        projects.selectExpr(
            "file_path", "'project' AS kind", "project_id", "allocated_kg AS kg"
        ),
        totals.withColumns({"kind": lit(SHARED_OVERHEAD), "project_id": lit("")}),
    )
    year_key = ["billing_account", "billing_year"]
    file_years = monthly_files.select(
        "file_path", "billing_account", year("billing_month").alias("billing_year")
    )
    yearly = monthly.join(file_years, "file_path").groupBy(
        *year_key, "kind", "project_id"
    )
    yearly = yearly.agg(total("kg").alias("emissions_kg"), F.count("*").alias("months"))
    bills = materialize(
        totals.join(file_years, "file_path")
        .groupBy(*year_key)
        .agg(total("billed_kg").alias("billed_kg"))
    )
    footprints = balanced_join(yearly, bills, year_key, left_id=["project_id"])
    return footprints.select(
        *yearly.columns, safe_ratio("emissions_kg", "billed_kg").alias("share_of_bill")
    )


def _account_month_window() -> WindowSpec:
    return Window.partitionBy("billing_account").orderBy("billing_month")


def _previous_month_value(column: str) -> Column:
    """Return the account's value of `column` for the previous calendar month, or null if that month is missing."""
    window = _account_month_window()
    is_consecutive = add_months(lag("billing_month").over(window), 1) == col(
        "billing_month"
    )
    return when(is_consecutive, lag(column).over(window))


def _compare_workbook_amounts(pairs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Compare item amounts between pairs of workbooks.

    Args:
        pairs: One row per pair of workbooks to compare, identified by `earlier_path` and `file_path`.
        amounts: The `kg` per `file_path` and item. All remaining columns form the item key.

    Returns:
        One row per pair and item with `before_kg` and `after_kg`, each null if the item is missing from that workbook.
    """
    sides = pairs.withColumn("side", explode(array("earlier_path", "file_path")))
    items = sides.join(amounts.withColumnRenamed("file_path", "side"), "side")
    return items.groupBy(*pairs.columns, *amounts.drop("file_path", "kg").columns).agg(
        expr("sum(kg) FILTER (WHERE side = earlier_path) AS before_kg"),
        expr("sum(kg) FILTER (WHERE side = file_path) AS after_kg"),
    )
