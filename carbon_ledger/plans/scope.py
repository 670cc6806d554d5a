"""Scoping that lets the same operators run a single analysis or thousands of independent ones."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in `columns` with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


@dataclass(frozen=True)
class Scope:
    """A set of units that are analysed independently.

    Attributes:
        members: One row per unit, such as the `file_path` of each workbook. Its columns are added to every grouping key
            and join key, so all units are analysed in the same Spark jobs. If None, all rows form a single unit.
    """

    members: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        """The key columns that identify a unit."""
        return [] if self.members is None else self.members.columns

    def by(self, *columns: str) -> list[str]:
        """Return the keys for grouping by `columns` within each unit."""
        return [*self.columns, *columns]

    def aggregate(self, df: DataFrame, **aggregations: Column) -> DataFrame:
        """Compute the named aggregations, returning one row per unit."""
        return df.groupBy(*self.columns).agg(*alias_columns(aggregations))

    def record(self, *dfs: DataFrame) -> DataFrame:
        """Merge DataFrames with at most one row per unit into exactly one per unit, filling numeric nulls with 0."""
        union_df = (
            union_by_name(*dfs)
            if self.members is None
            else union_by_name(*dfs, self.members)
        )
        aggregations = {
            name: F.max(name) for name in union_df.columns if name not in self.columns
        }
        return self.aggregate(union_df, **aggregations).fillna(0)

    def attach(self, df: DataFrame, record_df: DataFrame) -> DataFrame:
        """Add the columns of `record_df`, which has at most one row per unit, to every row of `df`."""
        if self.members is not None:
            return balanced_join(
                df, materialize(record_df), self.columns, "left", left_id=df.columns
            )
        return df.withColumn("_record", record_df.select(struct("*")).scalar()).select(
            *df.columns, "_record.*"
        )

    def rows(self, record_df: DataFrame, *rows: Mapping[str, Column]) -> DataFrame:
        """Explode each unit's single row in `record_df` into the given `rows`, preserving their order."""
        return record_df.select(
            *self.columns, inline(array(*(struct(*alias_columns(row)) for row in rows)))
        )


GLOBAL_SCOPE = Scope()
