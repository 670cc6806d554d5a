"""Incrementally update stored key totals and project totals as corrections arrive.

Totals are recomputed only for the keys and projects that a batch affects, and always from the lines, never by applying
deltas. Updates are therefore idempotent: a batch can be replayed or retried after an interruption, and rounding errors
do not accumulate.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from carbon_ledger.jobs.corrections import RevisedTable
from carbon_ledger.operators.allocation import Allocation, key_totals
from carbon_ledger.operators.cleaning import clean_lines
from carbon_ledger.operators.revisions import classify_change
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import (
    materialize,
    materialize_all,
    short_lived_scratch,
)
from carbon_ledger.schema import BILL, KEY, USAGE
from carbon_ledger.sources.batches import UpsertTable

_KEY_TOTALS_SCHEMA = (
    "provider string, sku string, bill_lines bigint, billed_kg double, usage_lines bigint, weight double, "
    "matched boolean"
)

# A project with no remaining allocations keeps its row, with a null `allocated_kg`.
_PROJECT_TOTALS_SCHEMA = "project_id string, allocated_kg double"


@dataclass(frozen=True)
class RevisionResult:
    """The result of a correction batch: the affected keys, a superset of their lines, and the full usage table."""

    touched_keys: DataFrame
    touched_bill: DataFrame
    touched_usage: DataFrame
    usage: RevisedTable


class RevisedSources:
    """The bill and usage with corrections applied, stored in `folder` with the current per-key totals, `keys`."""

    def __init__(self, raw_bill: DataFrame, raw_usage: DataFrame, folder: str):
        self._spark = raw_bill.sparkSession
        self._bill, self._usage = run_concurrently(
            self._spark,
            partial(RevisedTable, raw_bill, BILL, f"{folder}/bill"),
            partial(RevisedTable, raw_usage, USAGE, f"{folder}/usage"),
        )
        buckets = max(
            self._bill.source.buckets,
            self._usage.source.buckets,
            key=lambda buckets: buckets.count,
        )
        self.keys = UpsertTable(
            self._spark,
            f"{folder}/key_totals",
            _KEY_TOTALS_SCHEMA,
            KEY,
            buckets=buckets,
        )
        if not self.keys.exists():
            self.keys.upsert(
                key_totals(self._bill.source.all(), self._usage.source.all())
            )

    def original(self) -> Allocation:
        """Return the allocation before any corrections."""
        return Allocation(
            self._bill.source.all(),
            self._usage.source.all(),
            stored_keys=self.keys.initial(),
        )

    def apply(
        self, bill_revisions: DataFrame, usage_revisions: DataFrame
    ) -> RevisionResult:
        """Merge a batch from each revision feed and recompute the totals of the affected keys."""
        revisions = union_by_name(
            clean_lines(bill_revisions, BILL), clean_lines(usage_revisions, USAGE)
        )
        *_, affected_keys = run_concurrently(
            self._spark,
            partial(self._bill.merge, bill_revisions),
            partial(self._usage.merge, usage_revisions),
            partial(materialize, revisions.select(*KEY).distinct()),
        )
        bill_lines, usage_lines = run_concurrently(
            self._spark,
            partial(self._bill.lines_of, affected_keys),
            partial(self._usage.lines_of, affected_keys),
        )
        defaults = {"bill_lines": 0, "usage_lines": 0, "matched": False}
        self.keys.upsert(
            affected_keys.join(
                key_totals(bill_lines, usage_lines), list(KEY), "left"
            ).fillna(defaults)
        )
        return RevisionResult(affected_keys, bill_lines, usage_lines, self._usage)


class ProjectTotals:
    """The allocated kg per project, stored in `folder` and restated after corrections.

    The totals are initialized from the raw bill and usage, unless `folder` already has them from an earlier run.
    """

    def __init__(self, raw_bill: DataFrame, raw_usage: DataFrame, folder: str):
        self._sources = RevisedSources(raw_bill, raw_usage, folder)
        self._totals = UpsertTable(
            raw_bill.sparkSession,
            f"{folder}/project_totals",
            _PROJECT_TOTALS_SCHEMA,
            ["project_id"],
        )
        if not self._totals.exists():
            self._totals.upsert(self._sources.original().allocated_by("project_id"))

    @short_lived_scratch()
    def apply(self, bill_revisions: DataFrame, usage_revisions: DataFrame) -> None:
        """Upsert and soft-delete totals. A revised share changes its key's weight, affecting all projects on it."""
        result = self._sources.apply(bill_revisions, usage_revisions)
        affected_usage = union_by_name(
            result.touched_usage, clean_lines(usage_revisions, USAGE)
        )
        projects, keys = materialize_all(
            affected_usage.select("project_id").distinct(), self._sources.keys.current()
        )
        # Project totals depend on the bill only through its aggregates in the key totals.
        restated = Allocation(
            result.touched_bill, result.usage.lines_of(projects), stored_keys=keys
        )
        self._totals.upsert(
            projects.join(restated.allocated_by("project_id"), "project_id", "left")
        )

    def current(self) -> DataFrame:
        """Return the `allocated_kg` of every project that currently has an allocation."""
        return self._totals.current().filter("allocated_kg IS NOT NULL")

    def changes(self) -> DataFrame:
        """Return each project's initial and current kg, with a `status` from `classify_change`."""
        before = self._totals.initial().withColumnRenamed("allocated_kg", "before_kg")
        after = self.current().withColumnRenamed("allocated_kg", "after_kg")
        return before.join(after, "project_id", "full").withColumn(
            "status", classify_change()
        )
