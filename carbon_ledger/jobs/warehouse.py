"""Build and validate the warehouse: staging and intermediate views over the raw tables, fact tables and marts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbon_ledger.errors import FailedChecksError
from carbon_ledger.functions.text import composite_key_sql
from carbon_ledger.operators import marts
from carbon_ledger.operators.allocation import WEIGHT_COLUMN, Allocation
from carbon_ledger.operators.checks import (
    accepted_values,
    non_negative,
    not_null,
    run_checks,
    unique,
)
from carbon_ledger.operators.cleaning import (
    build_cleaning_sql,
    normalize_headers,
    with_row_id,
    require_sources,
)
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.schema import BILL, SHARED_OVERHEAD, USAGE, SourceLayout
from carbon_ledger.sources.tables import create_database

STAGED_BILL = "stg_bill_skus"
STAGED_USAGE = "stg_project_sku_usage"
WEIGHTS = "int_project_sku_weights"
COVERAGE = "int_bill_match_coverage"
REGION_SHARES = "int_region_input_share"
ALLOCATIONS = "fct_project_emissions_exact"
OVERHEAD = "fct_unallocated_bill_overhead"
PORTFOLIO = "mart_portfolio_summary"
REGIONS = "mart_region_proxy_intensity"
GROWTH = "mart_growth_targets"

VIEWS = (STAGED_BILL, STAGED_USAGE, WEIGHTS, COVERAGE, REGION_SHARES)
TABLES = (ALLOCATIONS, OVERHEAD, PORTFOLIO, REGIONS, GROWTH)

# The builder for each relation, in dependency order.
RELATIONS: Mapping[str, Callable[[Allocation], DataFrame]] = {
    STAGED_BILL: lambda allocation: allocation.bill,
    STAGED_USAGE: lambda allocation: allocation.usage,
    WEIGHTS: lambda allocation: marts.compute_sku_weights(allocation.keys),
    COVERAGE: marts.bill_coverage,
    REGION_SHARES: marts.region_input_share,
    ALLOCATIONS: Allocation.facts,
    OVERHEAD: marts.overhead_facts,
    PORTFOLIO: lambda allocation: marts.portfolio_mart(allocation.keys),
    REGIONS: marts.region_intensity_mart,
    GROWTH: lambda allocation: marts.growth_mart(allocation.bill, allocation.usage),
}

CHECKS = (
    *not_null(STAGED_BILL, "bill_key_full_grain", "emissions_kg"),
    unique(STAGED_BILL, "bill_key_full_grain"),
    *not_null(STAGED_USAGE, "project_id", "region_name", "input_share"),
    *not_null(WEIGHTS, "provider", "sku", WEIGHT_COLUMN),
    *not_null(COVERAGE, "bill_key_full_grain", "emissions_kg", "exact_match_available"),
    unique(COVERAGE, "bill_key_full_grain"),
    *not_null(REGION_SHARES, "region_name", "total_input_share", "matched_input_share"),
    unique(REGION_SHARES, "region_name"),
    non_negative(ALLOCATIONS, "allocated_emissions_kgco2"),
    accepted_values(OVERHEAD, "allocation_method", [SHARED_OVERHEAD]),
)

_CONTROL_COLUMNS = {
    STAGED_BILL: "emissions_kg",
    COVERAGE: "emissions_kg",
    OVERHEAD: "emissions_kg",
    ALLOCATIONS: "allocated_emissions_kgco2",
    REGIONS: "exact_allocated_emissions_kgco2",
}

# Views must be plain SQL, so they cannot measure their inputs as `balanced_join` does. The extra join condition in the
# coverage view forces a separate shuffle of the weights, which adaptive query execution needs to split a skewed key.
_INTERMEDIATE_SQL = {
    WEIGHTS: f"""
        SELECT provider, sku, sum(input_share) AS {WEIGHT_COLUMN}
        FROM {{database}}.{STAGED_USAGE}
        GROUP BY provider, sku
    """,
    COVERAGE: f"""
        SELECT b.*, w.{WEIGHT_COLUMN}, (w.{WEIGHT_COLUMN} > 0) IS TRUE AS exact_match_available
        FROM {{database}}.{STAGED_BILL} b
        LEFT JOIN {{database}}.{WEIGHTS} w
          ON xxhash64(b.provider, b.sku) = xxhash64(w.provider, w.sku) AND b.provider = w.provider AND b.sku = w.sku
    """,
    REGION_SHARES: f"""
        SELECT region_name,
               sum(share) AS total_input_share,
               coalesce(sum(share) FILTER (WHERE matched AND region_name IS NOT NULL), 0) AS matched_input_share
        FROM (
            SELECT provider, sku, region_name, sum(input_share) AS share FROM {{database}}.{STAGED_USAGE} GROUP BY ALL
        )
        LEFT JOIN (SELECT DISTINCT provider, sku, exact_match_available AS matched FROM {{database}}.{COVERAGE})
        USING (provider, sku)
        GROUP BY region_name
    """,
}


@short_lived_scratch()
def build_warehouse(
    spark: SparkSession,
    bill_table: str,
    usage_table: str,
    database: str,
    location: str | None = None,
) -> None:
    """Create or replace `VIEWS` and `TABLES` in `database`, including any left by an interrupted build.

    A raw table without row ids is assigned them once and saved as `numbered_<table>`, so they are stable across reads.

    Args:
        spark: The Spark session.
        bill_table: Catalog name of the raw bill table.
        usage_table: Catalog name of the raw usage table.
        database: The target database, created if it does not exist.
        location: The storage location for a new database. By default the catalog chooses one.
    """
    require_sources(spark.table(bill_table), spark.table(usage_table))
    create_database(spark, database, location)
    database_uri = spark.catalog.getDatabase(database).locationUri

    def save_table(name: str, df: DataFrame) -> str:
        df.write.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=f"{database_uri}/{name}"
        )
        return f"{database}.{name}"

    def build_staging_sql(table_name: str, layout: SourceLayout) -> str:
        if layout.row_id not in (raw_df := spark.table(table_name)).columns:
            table_name = save_table(
                f"numbered_{layout.table}",
                with_row_id(normalize_headers(raw_df, layout), layout),
            )
        cleaning_exprs = build_cleaning_sql(
            spark.table(table_name), layout, keep_nulls=True
        )
        columns_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in cleaning_exprs.items()
        )
        keys_sql = ", ".join(
            f"{composite_key_sql(*columns)} AS {name}"
            for name, columns in layout.text_keys.items()
        )
        return f"SELECT *, {keys_sql} FROM (SELECT {layout.row_id}, {columns_sql} FROM {table_name})"

    view_queries = {
        STAGED_BILL: build_staging_sql(bill_table, BILL),
        STAGED_USAGE: build_staging_sql(usage_table, USAGE),
        **{
            name: query.format(database=database)
            for name, query in _INTERMEDIATE_SQL.items()
        },
    }
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

    allocation = Allocation(
        spark.table(f"{database}.{STAGED_BILL}"),
        spark.table(f"{database}.{STAGED_USAGE}"),
    )
    run_concurrently(
        spark,
        *(partial(save_table, name, RELATIONS[name](allocation)) for name in TABLES),
    )


def describe_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Return each published relation's type (`materialized`), `row_count` and, where applicable, `total_kg`."""

    def describe_relation(name: str) -> DataFrame:
        materialization = (
            "view"
            if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
            else "table"
        )
        return spark.table(f"{database}.{name}").selectExpr(
            f"'{name}' AS relation_name",
            f"'{materialization}' AS materialized",
            "count(*) AS row_count",
            f"sum({_CONTROL_COLUMNS.get(name, 'double(NULL)')}) AS total_kg",
        )

    return union_by_name(*map(describe_relation, RELATIONS))


def check_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Run all `CHECKS` on a published warehouse. A failed check does not stop the others."""
    return run_checks(
        {name: spark.table(f"{database}.{name}") for name in RELATIONS}, CHECKS
    )


def run_pre_publish_checks(allocation: Allocation) -> DataFrame:
    """Run all `CHECKS` on the relations built from a staged allocation, without publishing them."""
    # Allocation shares and weights are positive, so only credits can fail the single check on the allocation facts.
    credits = Allocation(
        allocation.bill.filter("emissions_kg < 0"),
        allocation.usage,
        stored_keys=allocation.keys,
    )
    builders = {
        check.relation: partial(RELATIONS[check.relation], allocation)
        for check in CHECKS
    }
    builders |= {
        ALLOCATIONS: credits.facts,
        REGION_SHARES: lambda: materialize(RELATIONS[REGION_SHARES](allocation)),
    }
    relations = run_concurrently(allocation.bill.sparkSession, *builders.values())
    return run_checks(dict(zip(builders, relations, strict=True)), CHECKS)


def raise_on_failed_checks(check_results: DataFrame) -> None:
    """Raise a single `FailedChecksError` listing all failed checks in `check_results`, if there are any."""
    failed = check_results.filter("NOT passed").take(len(CHECKS))
    if failed:
        messages = (
            f"{row.relation_name}.{row.column_name} {row.check_name}: {row.failures}"
            for row in sorted(failed)
        )
        raise FailedChecksError(
            "\n".join([f"{len(failed)} of {len(CHECKS)} data tests failed.", *messages])
        )
