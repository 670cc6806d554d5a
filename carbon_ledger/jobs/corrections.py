"""Apply corrections to a bill or usage table using merge-on-read.

Source rows are immutable. Corrections are stored alongside them and applied at read time, so merges are idempotent
and their cost is proportional to the batch size.
"""

from pyspark.sql import DataFrame

from carbon_ledger.operators.cleaning import clean_lines, clean_source
from carbon_ledger.operators.revisions import (
    EFFECTIVE_ORDER,
    bill_history,
    apply_winning_revisions,
)
from carbon_ledger.plans.joins import prefilter_by_keys
from carbon_ledger.plans.scratch import materialize, short_lived_scratch
from carbon_ledger.schema import BILL, KEY, SourceLayout
from carbon_ledger.sources.batches import UpsertTable, arrival_batches
from carbon_ledger.sources.buckets import BucketedLines
from carbon_ledger.sources.tables import write_table


class RevisedTable:
    """A merge-on-read bill or usage table in `folder`, initialized from `raw_df` if it does not already exist."""

    def __init__(self, raw_df: DataFrame, layout: SourceLayout, folder: str):
        cleaned_df = clean_source(raw_df, layout).select(layout.row_id, *layout.columns)
        self.source = BucketedLines.store(cleaned_df, f"{folder}/source", source=raw_df)
        self._layout = layout
        table_args = (
            layout.revision_schema,
            layout.address,
            EFFECTIVE_ORDER,
            self.source.buckets,
        )
        self._winners = UpsertTable(
            raw_df.sparkSession, f"{folder}/revisions", *table_args
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a batch of raw revisions. Deletes are kept as tombstones so late, older revisions cannot undo them."""
        self._winners.upsert(clean_lines(revisions, self._layout))

    def lines(self) -> DataFrame:
        """Return all current rows with their `origin` and `origin_id`."""
        return apply_winning_revisions(
            self.source.all(), materialize(self._winners.current()), self._layout
        )

    def lines_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the join keys or projects in the materialized `keys_df`, in the source layout.

        Lookups by join key read only the matching buckets. If `keys_df` is very large, the result may include rows for
        other keys: filtering them out after aggregation is much cheaper than shuffling every row to exclude them here.
        """
        layout = self._layout
        if keys_df.columns == list(KEY):
            source = self.source.near(keys_df)
            latest = self._winners.current(near=keys_df)
        else:
            source = self.source.all()
            latest = self._winners.current()
        source, latest = prefilter_by_keys(keys_df, source, latest)
        return apply_winning_revisions(
            source, materialize(latest), layout
        ).withColumnRenamed("origin_id", layout.row_id)


def merge_revisions(
    raw_df: DataFrame,
    revisions: DataFrame,
    layout: SourceLayout,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Write a bill or usage table to `folder`, merge `revisions` in arrival order and return the current rows."""
    table = RevisedTable(raw_df, layout, folder)
    for batch in arrival_batches(revisions, "received_at", num_batches):
        table.merge(batch)
    return table.lines()


@short_lived_scratch()
def write_bill_history(
    raw_bill: DataFrame, revisions: DataFrame, output_dir: str
) -> DataFrame:
    """Write every version of each bill line to the `bill_history` table and return it."""
    history = bill_history(clean_lines(raw_bill, BILL), clean_lines(revisions, BILL))
    return write_table(history, output_dir, "bill_history")
