"""Skew-aware equi-joins that minimise shuffling of the larger side."""

import math
from collections.abc import Sequence
from functools import lru_cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from carbon_ledger.plans import limits
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.plans.sieve import Sieve

# Any key outside the top 10,000 accounts for under 1/10,000 of the work and is joined without salting.
_MAX_HOT_KEYS = 10_000

# Enough salts per task to distribute a key evenly. More would only increase replication of the other side.
_SALTS_PER_TASK = 32

# Target number of salt pairs per task for a hot key, and their minimum size as a fraction of the task row limit.
_SALT_PAIRS_PER_TASK = 4
_MIN_SALT_PAIR_FRACTION = 1 / 16

# Skip measuring a table whose files exceed the broadcast limit by this factor. Few filters are that selective.
_SIZE_ESTIMATE_CUTOFF_FACTOR = 64

# Expected number of sampled rows for a key at the task row limit, used when estimating key sizes.
_SAMPLES_PER_TASK = 100

# Keys are broadcast in whole tiers of similar frequency. A key's hash is broadcast even if it has no right rows.
_TIERS_PER_DOUBLING = 4
_KEY_HASH_BYTES = 24

# Each sort-merge task handles this multiple of the rows of the largest unsalted key, which keeps tasks balanced.
_KEYS_PER_SORT_FACTOR = 3


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `left.join(right, on, how)`, distributing each hot key across multiple tasks.

    `right` is measured first unless its files are far too large, so it should be cheap to read twice. If it fits the
    limit, it is broadcast, and only keys whose join output exceeds the task row limit are shuffled.
    Shuffled hot keys are salted: each row gets one salt for its own side and is replicated for every salt of the
    other side. Salts are derived from row values, so task retries are deterministic.

    Args:
        left: The larger side.
        right: The smaller side.
        on: Join key columns.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        left_id: Columns that distinguish left rows with the same join key.
        right_id: The equivalent for `right`, for inner joins in which a key can have many right rows.
        sizes: Per-key row counts: the `on` columns, `left_rows` and, with `right_id`, `right_rows`. Estimated if omitted.
    """
    return _join(
        left, right, list(on), how, left_id, right_id, sizes, _fits_broadcast(right)
    )


def tiered_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    sizes: DataFrame,
) -> DataFrame:
    """Run a `balanced_join` that avoids shuffling all of `left` when `right` exceeds the broadcast limit.

    Right rows for the most frequent left keys are still broadcast, up to the limit, and only the remaining keys are
    shuffled. Both sides are read several times, so they should be materialized.
    """
    join = partial(_join, on=list(on), how=how, left_id=left_id, right_id=right_id)
    if _fits_broadcast(right):
        return join(left, right, sizes=sizes, is_small=True)

    broadcast_tiers = _select_broadcast_tiers(right, sizes, on)
    if not broadcast_tiers:
        return join(
            left, right, sizes=sizes, is_small=False, sorts=_estimate_sort_tasks(sizes)
        )

    is_broadcast_tier = _frequency_tier().isin(broadcast_tiers)
    broadcast_hashes = broadcast(
        sizes.filter(is_broadcast_tier).select(xxhash64(*on).alias("_busy_hash"))
    )
    hash_matches = xxhash64(*on) == col("_busy_hash")
    frequent_left, frequent_right = (
        side.join(broadcast_hashes, hash_matches, "left_semi") for side in (left, right)
    )
    remaining_left, remaining_right = (
        side.join(broadcast_hashes, hash_matches, "left_anti") for side in (left, right)
    )
    if how in ("inner", "left_semi"):
        remaining_left, _ = Sieve.of(remaining_right, on).split(remaining_left)
    broadcast_joined = join(
        frequent_left,
        frequent_right,
        sizes=sizes.filter(is_broadcast_tier),
        is_small=True,
    )
    remaining_sizes = sizes.filter(~is_broadcast_tier)
    return broadcast_joined.unionByName(
        join(
            remaining_left,
            remaining_right,
            sizes=remaining_sizes,
            is_small=False,
            sorts=_estimate_sort_tasks(remaining_sizes),
        )
    )


def surrogate_key_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    sizes: DataFrame,
) -> DataFrame:
    """Run a `tiered_join` on long string keys. `sizes` must have one row for every key on either side.

    If `right` is too large to broadcast, each key is replaced by a 64-bit hash, so many more keys fit the limit and the
    rest are shuffled without their strings. Falls back to the original keys on a hash collision.
    """
    join = partial(tiered_join, how=how, left_id=left_id, right_id=right_id)
    surrogate_key = when(reduce(and_, map(isnotnull, on)), xxhash64(*on))
    hashed_left, hashed_right, hashed_sizes = (
        frame.withColumn("_code", surrogate_key) for frame in (left, right, sizes)
    )
    collisions = (
        hashed_sizes.groupBy("_code").count().filter("count > 1 AND _code IS NOT NULL")
    )
    if _fits_broadcast(right) or not collisions.isEmpty():
        return join(left, right, on, sizes=sizes)
    joined = join(
        hashed_left, hashed_right.drop(*on), ["_code"], sizes=hashed_sizes
    ).drop("_code")
    return joined.select(
        *on, *(f"`{name}`" for name in joined.columns if name not in on)
    )


def anti_join(left: DataFrame, keys: DataFrame, *, left_id: Sequence[str]) -> DataFrame:
    """Anti join `left` with the materialized `keys`. Only rows that pass the `Sieve` prefilter can be shuffled."""
    exclude_keys = partial(
        balanced_join, right=keys, on=keys.columns, how="left_anti", left_id=left_id
    )
    if _fits_broadcast(keys):
        return exclude_keys(left)
    candidates, unmatched = Sieve.of(keys, keys.columns).split(left)
    return materialize(exclude_keys(materialize(candidates))).unionByName(unmatched)


def unique_anti_join(left: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join a `left` that has one row per key. There is no skew to detect, so `left` is evaluated lazily."""
    if _fits_broadcast(keys):
        return left.join(broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = Sieve.of(keys, keys.columns).split(left)
    # Use a left join because Spark would push an anti join below the prefilter and shuffle all rows.
    joined = candidates.join(keys.withColumn("_found", lit(True)), keys.columns, "left")
    return joined.filter("_found IS NULL").drop("_found").unionByName(unmatched)


def prefilter_by_keys(keys: DataFrame, *frames: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the rows matching the materialized `keys`, without a shuffle.

    If `keys` is too large to broadcast, all rows of some false-positive keys remain. These are the same in every frame.
    """
    if _fits_broadcast(keys):
        return [
            frame.join(broadcast(keys), keys.columns, "left_semi") for frame in frames
        ]
    key_filter = Sieve.of(keys, keys.columns)
    return [key_filter.split(frame)[0] for frame in frames]


def _join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    left_id: Sequence[str],
    right_id: Sequence[str],
    sizes: DataFrame | None,
    is_small: bool,
    sorts: int | None = None,
) -> DataFrame:
    """Implement `balanced_join`, where `is_small` indicates whether `right` can be broadcast.

    If it cannot, `sorts` sets the number of sort-merge tasks. By default Spark sizes partitions by compressed bytes,
    which leaves a task holding millions of narrow rows plus any aggregation state built from them.
    """
    if right_id and (how != "inner" or sizes is None):
        raise ValueError(
            "The right side can only be divided in an inner join with known sizes."
        )
    if is_small and (not right_id or _filter_skewed_keys(sizes).isEmpty()):
        return left.join(broadcast(right), on, how)

    sizes = _estimate_key_sizes(left, on) if sizes is None else sizes
    hot_keys = broadcast(
        _find_hot_keys(
            sizes if right_id else sizes.withColumn("right_rows", lit(1)), on
        )
    )
    left, right = (
        side.withColumn("_key_hash", xxhash64(*on)) for side in (left, right)
    )
    lookup_join_type = "inner" if is_small else "left"
    salted_left = _salt_rows(
        left.join(hot_keys, "_key_hash", lookup_join_type),
        left_id,
        "_left_slice",
        "_right_slice",
    )
    salted_right = _salt_rows(
        right.join(hot_keys, "_key_hash", lookup_join_type),
        right_id or on,
        "_right_slice",
        "_left_slice",
    )
    if not is_small:
        if sorts:
            salted_left, salted_right = (
                side.repartition(sorts, "_cell", *on)
                for side in (salted_left, salted_right)
            )
        # Put the salt pair ID first so the sort-merge join compares numbers instead of long, similar strings.
        return salted_left.join(salted_right, ["_cell", *on], how).drop("_cell")

    # Assign salt pairs to partitions round-robin. AQE would coalesce them because it only sees the small join input.
    num_partitions = limits.get_parallelism(left.sparkSession)
    salted_left, salted_right = (
        side.withColumn(
            "_task", pmod("_cell", lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, "_task")
        for side in (salted_left, salted_right)
    )
    hot_joined = salted_left.join(
        salted_right.hint("merge"), ["_task", "_cell", *on]
    ).drop("_task", "_cell")
    unsalted_left = left.join(hot_keys, "_key_hash", "left_anti").drop("_key_hash")
    return unsalted_left.join(broadcast(right.drop("_key_hash")), on).unionByName(
        hot_joined
    )


@lru_cache(maxsize=16)
def size_in_bytes(frame: DataFrame) -> int:
    """Measure the uncompressed in-memory size of `frame`. The result is cached for reuse across joins."""
    return frame.select(F.sum(_estimate_row_bytes(frame))).collect()[0][0] or 0


def _estimate_row_bytes(frame: DataFrame) -> Column:
    field_size_exprs = (
        _build_value_bytes_sql(f"`{field.name}`", field.dataType)
        for field in frame.schema
    )
    return expr(f"16L + {' + '.join(field_size_exprs)}")


def _build_value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0) + 16"
    if isinstance(data_type, ArrayType):
        element_bytes_sql = _build_value_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 0L, (bytes, element) -> bytes + {element_bytes_sql}), 0) + 24"
    if isinstance(data_type, StructType | MapType):
        raise TypeError(f"Cannot measure {value} of type {data_type.simpleString()}.")
    return "8"


def _fits_broadcast(frame: DataFrame) -> bool:
    max_bytes = limits.get_max_broadcast_bytes(frame.sparkSession)
    leaf_nodes = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return (
        source_bytes <= _SIZE_ESTIMATE_CUTOFF_FACTOR * max_bytes
        and size_in_bytes(frame) <= max_bytes
    )


def _frequency_tier() -> Column:
    return floor(_TIERS_PER_DOUBLING * log2(col("left_rows") + 1))


def _select_broadcast_tiers(
    right: DataFrame, sizes: DataFrame, on: Sequence[str]
) -> list[int]:
    """Select the highest tiers whose combined `right` rows fit the broadcast limit. At most 253 tiers are collected."""
    remaining_bytes = limits.get_max_broadcast_bytes(right.sparkSession)
    selected_tiers = []
    if remaining_bytes < _KEY_HASH_BYTES:
        return selected_tiers
    key_hash = xxhash64(*on).alias("key_hash")
    tier_sizes = (
        right.select(key_hash, _estimate_row_bytes(right).alias("size"))
        .unionByName(
            sizes.filter("left_rows > 0").select(
                key_hash, _frequency_tier().alias("tier")
            ),
            allowMissingColumns=True,
        )
        .groupBy("key_hash")
        .agg(
            F.max("tier").alias("tier"),
            greatest(F.sum("size"), lit(_KEY_HASH_BYTES)).alias("size"),
        )
        .filter("tier IS NOT NULL")
        .groupBy("tier")
        .sum("size")
    )
    for tier, tier_bytes in sorted(tier_sizes.collect(), reverse=True):
        if tier_bytes <= remaining_bytes:
            remaining_bytes -= tier_bytes
            selected_tiers.append(tier)
    return selected_tiers


def _estimate_sort_tasks(sizes: DataFrame) -> int:
    """Estimate the tasks needed for the left rows in `sizes` to keep the cluster busy and bound the rows per task."""
    spark = sizes.sparkSession
    total_rows = sizes.agg(F.sum("left_rows")).first()[0] or 1
    tasks_at_limit = total_rows / limits.get_max_task_rows(spark)
    return math.ceil(
        max(
            tasks_at_limit / _KEYS_PER_SORT_FACTOR,
            min(
                tasks_at_limit / _MIN_SALT_PAIR_FRACTION, limits.get_parallelism(spark)
            ),
        )
    )


def _filter_skewed_keys(sizes: DataFrame) -> DataFrame:
    """Filter `sizes` to the keys whose join output row count (`pairs`) exceeds the task row limit."""
    output_rows = greatest("left_rows", lit(1.0)) * greatest("right_rows", lit(1.0))
    return sizes.withColumn("pairs", output_rows).filter(
        col("pairs") > limits.get_max_task_rows(sizes.sparkSession)
    )


def _estimate_key_sizes(frame: DataFrame, on: list[str]) -> DataFrame:
    fraction = min(
        1.0, _SAMPLES_PER_TASK / limits.get_max_task_rows(frame.sparkSession)
    )
    return (
        frame.sample(fraction, seed=0)
        .groupBy(*on)
        .agg((count("*") / fraction).alias("left_rows"))
    )


def _find_hot_keys(sizes: DataFrame, on: list[str]) -> DataFrame:
    """Return the hashes of keys whose join output exceeds the task row limit, with the salt count for each side."""
    max_task_rows = limits.get_max_task_rows(sizes.sparkSession)
    parallelism = limits.get_parallelism(sizes.sparkSession)
    even_split_rows = col("pairs") / (_SALT_PAIRS_PER_TASK * parallelism)
    rows_per_salt_pair = least(
        greatest(even_split_rows, lit(_MIN_SALT_PAIR_FRACTION * max_task_rows)),
        lit(max_task_rows),
    )

    def compute_salt_count(own: str, other: str) -> Column:
        # Size each salt bucket against the entire other side. If both sides are large, equal buckets minimise replication.
        own_rows, other_rows = (
            greatest(f"{side}_rows", lit(1.0)) for side in (own, other)
        )
        rows_per_salt = greatest(
            rows_per_salt_pair / other_rows, sqrt(rows_per_salt_pair)
        )
        salt_count = least(
            ceil(own_rows / rows_per_salt), lit(_SALTS_PER_TASK * parallelism)
        )
        return F.max(salt_count).alias(f"_{own}_slices")

    return materialize(
        _filter_skewed_keys(sizes)
        .groupBy(xxhash64(*on).alias("_key_hash"))
        .agg(compute_salt_count("left", "right"), compute_salt_count("right", "left"))
        .orderBy((col("_left_slices") * col("_right_slices")).desc())
        .limit(_MAX_HOT_KEYS)
    )


def _salt_rows(
    frame: DataFrame, row_id: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt in `own` and replicate it for every salt in `other`. Non-hot keys have one salt per side.

    The columns from `_find_hot_keys` are replaced by `_cell`, a sequential salt pair ID offset by the key's hash.
    """
    with_salt_counts = frame.fillna(1, ["_left_slices", "_right_slices"])
    salted = with_salt_counts.withColumn(own, pmod(xxhash64(*row_id), col(f"{own}s")))
    replicated = salted.withColumn(other, expr(f"explode(sequence(0L, {other}s - 1))"))
    salt_pair_id = expr(
        "shiftright(_key_hash, 1) + _left_slice * _right_slices + _right_slice"
    )
    return replicated.withColumn("_cell", salt_pair_id).drop(
        "_key_hash", "_left_slices", "_right_slices", own, other
    )
