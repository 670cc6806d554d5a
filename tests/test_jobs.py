"""Tests for the outputs of the allocation, statement, quarantine and warehouse jobs."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from carbon_ledger import RawTables, run_allocation
from carbon_ledger.errors import FailedChecksError
from carbon_ledger.jobs import warehouse
from carbon_ledger.jobs.quarantine import quarantine_sources
from carbon_ledger.jobs.statements import STATEMENTS_FILE, issue_statements
from carbon_ledger.operators import checks
from carbon_ledger.operators.allocation import stage_and_allocate
from carbon_ledger.plans.scratch import new_scratch_path
from carbon_ledger.schema import BILL, CATEGORY_COLUMNS, LAYOUTS
from carbon_ledger.sources.tables import create_database, create_literal_df
from tests.support.compare import assert_matches_definition, assert_rows, collect_rows
from tests.support.plans import count_rows_per_task
from tests.support.samples import UNRECONCILED_BILL, UNRECONCILED_USAGE
from tests.support.tables import billed, create_raw_bill_df, create_raw_usage_df, used


def test_unreconciled_allocation_writes_no_output(spark, tmp_path, caplog):
    summary_df = run_allocation(
        create_raw_bill_df(spark, UNRECONCILED_BILL),
        create_raw_usage_df(spark, UNRECONCILED_USAGE),
        str(tmp_path),
    )
    assert_rows(summary_df, [(1, 1, 0, 2, 1, 100.0, 200.0, 0.0, False)])
    assert not list(tmp_path.iterdir())
    assert "nothing was stored" in caplog.text


def test_statement_lists_top_five_skus_and_remainder(spark, tmp_path):
    bill = [billed(f"sku {kg}", float(kg)) for kg in range(1, 101)]
    usage = [used(line[1], "p1", 1.0) for line in bill]
    issue_statements(
        create_raw_bill_df(spark, bill),
        create_raw_usage_df(spark, usage),
        str(tmp_path),
    )
    (record,) = spark.read.json(str(tmp_path / STATEMENTS_FILE)).collect()
    assert (record.project_id, record.total_kg) == ("p1", 5050)
    top_skus = [(f"sku {kg}", 1, kg) for kg in range(100, 95, -1)]
    assert [(line.sku, line.sku_count, line.allocated_kg) for line in record.lines] == [
        *top_skus,
        (None, 95, 4560),
    ]


def test_quarantine_separates_invalid_rows_and_preserves_raw_values(spark, tmp_path):
    bill = [billed(" disk", -1.0), billed("disk\t", 2.0), billed(" sound ", 3.0)]
    usage = [used(" disk ", "", 0.0), used(None, "p1", math.nan)]
    quarantine_sources(
        create_raw_bill_df(spark, bill),
        create_raw_usage_df(spark, usage),
        str(tmp_path),
    )
    outputs = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    invalid_rows = [
        (1, *bill[0], ["repeated_grain", "negative_amount"]),
        (2, *bill[1], ["repeated_grain"]),
    ]
    assert_rows(outputs["bill_quarantine"], invalid_rows)
    assert_rows(outputs["bill_passed"], [(3, *bill[2])])
    assert_rows(outputs["usage_passed"], [(1, *usage[0])])
    quarantined_df = outputs["usage_quarantine"].selectExpr(
        "isnan(input_share)", "reasons"
    )
    assert_rows(quarantined_df, [(True, ["null_key", "null_share"])])


def build_test_warehouse(spark, data_dir: str, database: str, base_dir: Path) -> None:
    raw_database = f"{database}_{Path(data_dir).name}"
    create_database(spark, raw_database, str(base_dir / raw_database))
    raw_table_names = [
        RawTables(spark, data_dir).register(layout.table, raw_database)
        for layout in LAYOUTS
    ]
    warehouse.build_warehouse(
        spark, *raw_table_names, database, str(base_dir / database)
    )


def test_warehouse_rebuild_overwrites_all_relations(
    spark, worked_example, odd_tables, tmp_path
):
    build_test_warehouse(spark, worked_example, "carbon", tmp_path)
    warehouse.raise_on_failed_checks(warehouse.check_warehouse(spark, "carbon"))

    # An interrupted build can leave orphaned table files with no catalog entry.
    spark.sql(f"DROP TABLE carbon.{warehouse.ALLOCATIONS}")
    assert (tmp_path / "carbon" / warehouse.ALLOCATIONS).exists()
    build_test_warehouse(spark, odd_tables, "carbon", tmp_path)

    staged = stage_and_allocate(*RawTables(spark, odd_tables).sources())
    for name, relation in warehouse.RELATIONS.items():
        published_df = spark.table(f"carbon.{name}")
        expected_df = relation(staged)
        assert published_df.dtypes == expected_df.dtypes
        assert_rows(published_df, collect_rows(expected_df))
    results_df = warehouse.check_warehouse(spark, "carbon")
    assert_matches_definition(results_df, "warehouse_checks", odd_tables)
    with pytest.raises(
        FailedChecksError, match="stg_bill_skus.bill_key_full_grain unique"
    ):
        warehouse.raise_on_failed_checks(results_df)


def test_warehouse_builds_from_tables_with_spreadsheet_headers_and_no_row_ids(
    spark, worked_example, tmp_path
):
    create_database(spark, "sheets", str(tmp_path))
    for raw_df, layout in zip(
        RawTables(spark, worked_example).sources(), LAYOUTS, strict=True
    ):
        raw_df.drop(layout.row_id).toDF(*layout.headers.values()).write.saveAsTable(
            f"sheets.{layout.name}"
        )
    warehouse.build_warehouse(spark, "sheets.bill", "sheets.usage", "sheets")
    assert_matches_definition(
        warehouse.describe_warehouse(spark, "sheets"), "warehouse_build", worked_example
    )


def test_staging_views_cast_string_amounts_and_numeric_ids_like_operators(
    spark, tmp_path
):
    def build_with_amounts(amounts: list[str | None]) -> None:
        string_schema = ", ".join(f"{column} string" for column in BILL.columns)
        bill_df = create_literal_df(
            spark, [billed("disk", amount) for amount in amounts], string_schema
        )
        bill_df.write.saveAsTable("typed.bill", mode="overwrite")
        warehouse.build_warehouse(spark, "typed.bill", "typed.usage", "typed")

    create_database(spark, "typed", str(tmp_path))
    numeric_ids = {"project_id": lit(43).cast("bigint"), "region_name": lit(7.0)}
    create_raw_usage_df(spark, [used("disk", "", 1.0)]).withColumns(
        numeric_ids
    ).write.saveAsTable("typed.usage")
    build_with_amounts([" 1e1 ", "NA", None])
    assert_rows(
        spark.table(f"typed.{warehouse.STAGED_BILL}").select("emissions_kg"),
        [(10.0,), (None,), (None,)],
    )
    assert_rows(
        spark.table(f"typed.{warehouse.STAGED_USAGE}").select(
            "project_id", "region_name"
        ),
        [("43", "7")],
    )
    assert (
        "monotonically"
        not in spark.sql(f"SHOW CREATE TABLE typed.{warehouse.STAGED_BILL}").first()[0]
    )
    with pytest.raises(Exception, match="emissions_kg is not a number: 3d"):
        build_with_amounts(["3d"])


def test_coverage_view_allows_aqe_to_split_skewed_bill_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    create_database(session, "hot", str(tmp_path))
    bill_exprs = (
        "'a' AS provider",
        "if(id % 4 > 0, 'hot', string(id)) AS sku",
        "1D AS emissions_kg",
    )
    category_exprs = (f"string(id) AS {name}" for name in CATEGORY_COLUMNS)
    session.range(0, 8000, 1, 8).selectExpr(
        "id AS bill_row", *bill_exprs, *category_exprs
    ).write.saveAsTable("hot.bill")
    create_raw_usage_df(session, [used("hot", "p1", 1.0)]).write.saveAsTable(
        "hot.usage"
    )
    warehouse.build_warehouse(session, "hot.bill", "hot.usage", "hot")
    assert max(count_rows_per_task(session.table(f"hot.{warehouse.COVERAGE}"))) < 3000


def test_each_check_type_detects_violations(spark):
    rows = [("a", -1.0), ("b", 0.0), ("b", None), (None, -2.0), (None, 1.0)]
    df = create_literal_df(spark, rows, "kind string, kg double")
    unique_check = checks.unique("t", "kind")
    accepted_values_check = checks.accepted_values("t", "kind", ["a"])
    quality_checks = [
        *checks.not_null("t", "kg"),
        unique_check,
        accepted_values_check,
        checks.non_negative("t", "kg"),
    ]
    results_df = checks.run_checks({"t": df}, quality_checks).select(
        "check_name", "failures"
    )
    assert_rows(
        results_df,
        [("not_null", 1), ("unique", 1), ("accepted_values", 1), ("non_negative", 2)],
    )
    assert_rows(unique_check.failures(df), [("b", 2)])
    expression_check = checks.expression_is_true(
        "t", "kg", "credits_are_b", "kg >= 0 OR kind = 'b'"
    )
    assert_rows(expression_check.failures(df), [("a", -1.0)])
