"""An exact similarity join for strings within an edit distance of two.

When a string is split into four segments, two edits leave at least two segments unchanged. Strings are therefore
bucketed by every pair of segments, and only strings that share a bucket can match. Descriptions that follow the same
template cause bucket skew, so an oversized bucket is split again in the same way, using the two remaining segments.
This keeps the number of comparisons linear in the number of strings without missing any match.
"""

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from carbon_ledger.plans import limits
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 4
_COMPARISONS_PER_ENTRY = 64


def find_fuzzy_matches(probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find pairs of `text` values that share a `block` and are within an edit distance of two.

    A probe costs about ten times as much as a target, so `probes_df` should be the smaller side.

    Returns:
        Distinct rows of `block`, `probe_text` and `target_text`, with their `edit_distance` in code points.
    """
    union_df = union_by_name(
        probes_df.withColumn("is_probe", lit(True)),
        targets_df.withColumn("is_probe", lit(False)),
    )
    texts_df = materialize(
        union_df.distinct().withColumn("id", monotonically_increasing_id())
    )
    candidates_df = _generate_candidate_pairs(
        _assign_initial_buckets(texts_df)
    ).distinct()
    probe_texts_df = texts_df.filter("is_probe").selectExpr(
        "id AS probe_id", "block", "text AS probe_text"
    )
    target_texts_df = texts_df.filter("NOT is_probe").selectExpr(
        "id AS target_id", "text AS target_text"
    )
    distance = levenshtein("probe_text", "target_text", MAX_EDITS)
    return (
        candidates_df.join(probe_texts_df, "probe_id")
        .join(target_texts_df, "target_id")
        .select("block", "probe_text", "target_text", distance.alias("edit_distance"))
        .filter("edit_distance >= 0")
    )


def _assign_initial_buckets(texts_df: DataFrame) -> DataFrame:
    """Bucket by block and target length (`width`), replicating each probe for every length it could match.

    `rest` holds the part of an entry's text that the bucket key has not yet matched.
    """
    length = F.length("text")
    max_length_diff = when(col("is_probe"), MAX_EDITS).otherwise(0)
    repartitioned_df = texts_df.repartition(
        limits.get_parallelism(texts_df.sparkSession), "id"
    )
    exploded_df = repartitioned_df.withColumn(
        "width",
        explode(
            sequence(
                greatest(length - max_length_diff, lit(0)), length + max_length_diff
            )
        ),
    )
    return exploded_df.selectExpr(
        "id", "is_probe", "xxhash64(block, width) AS bucket", "text AS rest", "width"
    )


def _generate_candidate_pairs(entries_df: DataFrame) -> DataFrame:
    """Generate candidate pairs, splitting buckets until none is oversized.

    Each iteration halves `rest`, so even long strings need few iterations.
    """
    candidate_dfs = []
    while True:
        entries_df = materialize(_split_buckets(entries_df))
        buckets = materialize(_compute_bucket_sizes(entries_df))
        candidate_dfs.append(_compare_within_buckets(entries_df, buckets))
        if buckets.filter("crowded").isEmpty():
            return union_by_name(*candidate_dfs)
        entries_df = _filter_by_buckets(entries_df, buckets, col("crowded"))


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per possible segmentation.

    Targets are split evenly. Probes are also split wherever insertions or deletions could have shifted the segment
    boundaries. The two segments assumed to be unchanged form the bucket key, and the other two become the new `rest`.
    """
    length_diff = F.length("rest") - col("width")
    segmentations = [
        _enumerate_segmentations(length_diff, MAX_EDITS)
        for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    ] + [_enumerate_segmentations(0, 0)]
    segmentations_schema = (
        "array<array<struct<shifts: array<int>, kept: array<int>, edited: array<int>>>>"
    )
    entry_segmentations = from_json(
        lit(json.dumps(segmentations)), segmentations_schema
    )[when(col("is_probe"), length_diff + MAX_EDITS).otherwise(len(segmentations) - 1)]
    boundaries = [
        f"(int(width * {segment} div {_NUM_SEGMENTS}) + shifts[{segment}])"
        for segment in range(_NUM_SEGMENTS + 1)
    ]
    spans = list(zip(boundaries, boundaries[1:]))
    segments_sql = ", ".join(
        f"substring(rest, {start} + 1, {end} - {start})" for start, end in spans
    )
    return (
        entries_df.select("*", inline(entry_segmentations))
        .filter(" AND ".join(f"{start} <= {end}" for start, end in spans))
        .selectExpr("*", f"array({segments_sql}) AS pieces")
        .selectExpr(
            "id",
            "is_probe",
            "xxhash64(bucket, kept, pieces[kept[0]], pieces[kept[1]]) AS bucket",
            "concat(pieces[edited[0]], pieces[edited[1]]) AS rest",
            "width - length(pieces[kept[0]]) - length(pieces[kept[1]]) AS width",
        )
    )


def _enumerate_segmentations(
    length_diff: int, max_edits: int
) -> list[dict[str, list[int]]]:
    """List each pair of edited segments with the boundary shifts that yield `length_diff` within `max_edits` edits."""
    segmentations = []
    for edited, deltas in product(
        combinations(range(_NUM_SEGMENTS), 2),
        product(range(-max_edits, max_edits + 1), repeat=2),
    ):
        if sum(deltas) == length_diff and sum(map(abs, deltas)) <= max_edits:
            delta_by_segment = dict(zip(edited, deltas, strict=True))
            shifts = accumulate(
                (delta_by_segment.get(segment, 0) for segment in range(_NUM_SEGMENTS)),
                initial=0,
            )
            unchanged = [
                segment for segment in range(_NUM_SEGMENTS) if segment not in edited
            ]
            segmentations.append(
                {"shifts": list(shifts), "kept": unchanged, "edited": list(edited)}
            )
    return segmentations


def _compute_bucket_sizes(entries_df: DataFrame) -> DataFrame:
    """Count the probes and targets in each bucket that contains both.

    Oversized buckets are flagged as `crowded`, to be split further instead of compared.
    """
    is_oversized_sql = f"double(left_rows) * right_rows > {_COMPARISONS_PER_ENTRY} * (left_rows + right_rows)"
    sizes_df = entries_df.groupBy("bucket").agg(
        expr("count_if(is_probe) AS left_rows"),
        expr("count_if(NOT is_probe) AS right_rows"),
        expr("min(width) AS width"),
    )
    return sizes_df.filter("left_rows > 0 AND right_rows > 0").selectExpr(
        "*", f"{is_oversized_sql} AND width >= {_NUM_SEGMENTS} crowded"
    )


def _filter_by_buckets(
    entries_df: DataFrame, buckets: DataFrame, condition: Column
) -> DataFrame:
    return balanced_join(
        entries_df,
        buckets.filter(condition).select("bucket"),
        ["bucket"],
        "left_semi",
        left_id=["id"],
    )


def _compare_within_buckets(entries_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the probe-target pairs that share a non-oversized bucket and whose `rest` is within `MAX_EDITS` edits."""
    comparable_df = materialize(
        _filter_by_buckets(entries_df, buckets, ~col("crowded"))
    )
    probes_df = comparable_df.filter("is_probe").selectExpr(
        "bucket", "id AS probe_id", "rest AS probe_rest"
    )
    targets_df = comparable_df.filter("NOT is_probe").selectExpr(
        "bucket", "id AS target_id", "rest AS target_rest"
    )
    pairs_df = balanced_join(
        probes_df,
        targets_df,
        ["bucket"],
        left_id=["probe_id"],
        right_id=["target_id"],
        sizes=buckets,
    )
    return pairs_df.filter(
        levenshtein("probe_rest", "target_rest", MAX_EDITS) >= 0
    ).select("probe_id", "target_id")
