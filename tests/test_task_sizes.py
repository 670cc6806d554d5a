"""Test that task count, not task size, grows with the number of projects, regardless of input file size."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import SparkSession

from carbon_ledger import allocate
from carbon_ledger.jobs.analysis import Analysis
from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.operators.projects import compute_project_proxy_intensity
from carbon_ledger.plans import limits
from carbon_ledger.plans.tasks import tasks_for
from tests.support import plans

PROJECTS, KEYS, FILES = 200_000, 100, 40


@pytest.fixture
def few_tasks(spark) -> SparkSession:
    """Return a low-parallelism session that by default processes most of a table's rows in a single task."""
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS_CONF, "4000")
    session.conf.set(limits.SHUFFLE_PARTITIONS_CONF, "2")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture(scope="module")
def usage_files(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("projects") / "usage")
    spark.range(0, PROJECTS, 1, FILES).selectExpr(
        "id AS usage_row",
        "'a' AS provider",
        f"concat('sku ', id % {KEYS}) AS sku",
        "hex(xxhash64(id)) AS project_id",
        "'north' AS region_name",
        "1D AS input_share",
    ).write.parquet(path)
    return path


@pytest.fixture
def allocation(few_tasks, usage_files) -> Allocation:
    """Return an allocation that assigns 1 kg to each project."""
    bill_df = few_tasks.range(KEYS).selectExpr(
        "id AS bill_row",
        "'a' AS provider",
        "concat('sku ', id) AS sku",
        "'shared' AS product_category",
        "'compute' AS usage_category",
        f"double({PROJECTS // KEYS}) AS emissions_kg",
    )
    return allocate(bill_df, few_tasks.read.parquet(usage_files))


@contextmanager
def tasks_staying_small(spark: SparkSession) -> Iterator[None]:
    """Assert that each task in the block writes fewer shuffle bytes than all random project IDs take (8 bytes each)."""
    existing_files = plans.get_shuffle_file_sizes(spark)
    yield
    sizes = [
        size
        for path, size in plans.get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    ]
    assert max(sizes, default=0) < 8 * PROJECTS


def test_project_intensity_limits_shuffle_size_per_task(few_tasks, allocation):
    with tasks_staying_small(few_tasks):
        intensity_df = compute_project_proxy_intensity(allocation.projects)
    assert intensity_df.groupBy(
        "allocated_kg", "index_vs_region"
    ).count().collect() == [(1.0, 1.0, PROJECTS)]


def test_restores_config_after_overlapping_contexts_and_exception(few_tasks):
    original_conf = few_tasks.conf.getAll
    with pytest.raises(KeyError), ExitStack() as outer_stack:
        outer_stack.enter_context(tasks_for(few_tasks, 240_000))
        with tasks_for(few_tasks, 120_000):
            assert few_tasks.conf.get("spark.sql.files.minPartitionNum") == "20"
            outer_stack.close()
            assert few_tasks.conf.get("spark.sql.files.minPartitionNum") == "10"
            raise KeyError
    assert few_tasks.conf.getAll == original_conf


def test_project_counts_limit_shuffle_size_per_task(few_tasks, allocation):
    analysis = Analysis(allocation)
    with tasks_staying_small(few_tasks):
        metrics_df = analysis.figures
    assert {
        value
        for name, value in metrics_df.first().asDict().items()
        if "projects" in name
    } == {PROJECTS}
