"""Test that every query with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from carbon_ledger.queries.catalog import discover_queries
from carbon_ledger.queries.definitions import list_definition_names
from tests.support.compare import assert_matches_definition
from tests.support.plans import get_formatted_plan, recording_plans, stored_plans

QUERIES = discover_queries()

# Physical operators Spark falls back to for non-equi joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def recorder() -> Iterator[None]:
    with recording_plans():
        yield


@pytest.fixture(scope="module")
def comparisons(
    request, spark, divided_session, recorder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def run_comparison(session: SparkSession, name: str, data_dir: str) -> list[str]:
        with stored_plans() as plans:
            result_df = QUERIES[name](session, data_dir)
        assert_matches_definition(result_df, name, data_dir)
        return [*plans, get_formatted_plan(result_df)]

    pool, futures = ThreadPoolExecutor(5), {}
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            name, dataset = test.callspec.params["name"], test.callspec.params["data"]
            session = divided_session if dataset == "odd_tables" else spark
            futures[name, dataset] = pool.submit(
                run_comparison, session, name, request.getfixturevalue(dataset)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_definition_names()]
)
def test_queries_without_sql_definition_return_no_rows_for_empty_tables(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []
