"""Resample sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies in the mix. Among all rates that meet each source's
target word count, entropy balancing selects those closest to 1 in relative entropy. They have the form
`min(max_copies, exp(tilt * size))`, where each source's tilt minimises the convex dual. The dual's gradient is the
sampled word count minus the target, and Newton's method finds its root for all sources at once. Exponential tilting
affects long documents most, since that meets a word count target by changing the fewest documents. To preserve the
length distribution, each length bucket (`band`) of a source can be given its own constraint and tilt.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from carbon_ledger.llm.frames import ROW_KEY, attach, row_key
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONTENT_COLUMNS = ("source", "text")
_BAND_KEY = ["group", "band"]

# Newton's method stops within this relative tolerance of the target, or within half a word. Rounding absorbs the rest.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0. Alternatively, a sequence of weights
            assigned round-robin to the sources in code point order, with the null source last.
        volume: Target word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum copies per document. A source's shortfall is redistributed to the others by weight.
        seed: Random seed that determines which documents' rates are rounded up.
        keep_lengths: Preserve each power-of-two length bucket's share of its source's words, so that downsampling
            does not drop long documents first. The trade-off is that rounding a long document's rate moves a small
            source further from its target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 3
    seed: int = 0
    keep_lengths: bool = False

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "A recipe needs weights and a volume of at least 0, and must allow at least one copy."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies to sample for each document. The result is deterministic for any partitioning.

    A null `source` is treated as its own source. Duplicate rows (same id, source and text) are all counted and get the
    same number of copies. A source's word count deviates from its target by at most half the word count of its largest
    document, including that document's duplicates. Ties are broken by hash, and empty input gives empty output. Other
    columns pass through unless their names collide with an output column.

    Returns:
        `docs` with `size`, the word count split on ASCII whitespace (0 for null); `source_size` and `target`, the
        source's current and target word counts; `rate`; `copies`, the rate rounded up or down; and `taken`, the total
        word count of those copies. A document with no words gets one copy, unless its source's target is 0.
    """
    return attach(docs, _compute_copy_counts(docs, config), *_CONTENT_COLUMNS)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count, numbering the copies from 1 in the `copy` column."""
    copies = _compute_copy_counts(docs, config).select(
        *ROW_KEY, col("copies").alias("copy")
    )
    return (
        attach(docs, copies, *_CONTENT_COLUMNS)
        .filter("copy > 0")
        .withColumn("copy", expr("explode(sequence(1, copy))"))
    )


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    def build() -> DataFrame:
        # Null-safe join key for the source. It preserves the sort order of the sources, with null last.
        group_key = coalesce(
            concat(lit("0"), col("source").cast("string")), lit("1")
        ).alias("group")
        word_count = (
            coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size")
        )
        doc_sizes = docs.select(*row_key(*_CONTENT_COLUMNS), group_key, word_count)
        doc_sizes = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("words"))
        )
        doc_sizes = doc_sizes.withColumn(
            "band", length(F.bin("size")) if config.keep_lengths else lit(0)
        )
        # Equal-sized documents share a rate. A source of n words has under sqrt(2n) distinct sizes, which avoids skew.
        size_histogram = materialize(
            doc_sizes.groupBy(*_BAND_KEY, "size").agg(F.sum("words").alias("words"))
        )
        tilts = _fit_tilts(
            size_histogram, _compute_targets(size_histogram, config), config.max_copies
        )
        rates = balanced_join(doc_sizes, tilts, _BAND_KEY, left_id=ROW_KEY).withColumn(
            "rate", _sampling_rate(config.max_copies)
        )
        copies = _round_rates_to_copies(rates, config.seed).withColumn(
            "taken", col("copies") * col("size")
        )
        return copies.select(
            *ROW_KEY, "size", "source_size", "target", "rate", "copies", "taken"
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _compute_targets(size_histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each group's `source_size` and `target`: its weight times a shared scale factor, capped at its supply."""
    sources = size_histogram.groupBy("group").agg(F.sum("words").alias("source_size"))
    if isinstance(config.weights, Mapping):
        group_keys = [
            "1" if source is None else f"0{source}" for source in config.weights
        ]
        weights = map_from_arrays(
            lit(group_keys), lit([float(weight) for weight in config.weights.values()])
        )
        weight = coalesce(try_element_at(weights, "group"), lit(0.0))
    else:
        sources = rank_rows(sources, ["group"])
        weight_idx = ((col("rank") - 1) % len(config.weights)).cast("int")
        weight = get(lit([float(weight) for weight in config.weights]), weight_idx)
    sources = sources.select("group", "source_size", weight.alias("weight"))
    sources = sources.withColumn(
        "supply", expr(f"if(weight > 0, source_size * {config.max_copies}, 0)")
    )

    # Water-filling: sources saturate in order of supply / weight. Each source yields a candidate scale factor that
    # assumes only the preceding sources are saturated, and the correct factor is the maximum of these.
    saturation_point = coalesce(try_divide("supply", "weight"), lit(0.0))
    sources = materialize(
        rank_rows(
            sources,
            [saturation_point, "group"],
            sums=["source_size", "supply", "weight"],
        )
    )
    word_budget = config.volume * col("source_size_total") - col("supply_before")
    scale = sources.filter("weight > 0").select(
        F.max(try_divide(word_budget, expr("weight_total - weight_before")))
    )
    target = least(col("supply").cast("double"), col("weight") * scale.scalar())
    return sources.select("group", "source_size", target.alias("target"))


def _fit_tilts(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Fit the `tilt` for each source and length bucket. Each iteration is one aggregation over the size histogram."""
    bands = (
        size_histogram.groupBy(*_BAND_KEY)
        .agg(F.sum("words").alias("band_size"))
        .join(targets, "group")
    )
    band_share = coalesce(try_divide("band_size", "source_size"), lit(0.0))
    # A one-word document reaches the maximum rate at the upper bound, and the required mean rate at the lower bound.
    lower_bound = least(log(try_divide("target", "source_size")), lit(0.0))
    state = bands.withColumns(
        {"tilt": lit(0.0), "low": lower_bound, "high": lit(math.log(max_copies))}
    )
    tilt, low, high, taken = map(col, ("tilt", "low", "high", "taken"))
    target = band_share * col("target")

    expected_words = col("words") * _sampling_rate(max_copies)
    curvature = when(
        tilt * col("size") <= math.log(max_copies), expected_words * col("size")
    )
    has_converged = F.abs(taken - target) <= greatest(
        _TOLERANCE * target, band_share / 2
    )
    # Newton step in log space: it matches the standard step near the root, and converges much faster far from it
    # because the rates are exponential.
    step = tilt - try_divide(taken * log(try_divide(taken, target)), "curvature")
    safe_step = when(step.between(low, high) & (step != tilt), step).otherwise(
        (low + high) / 2
    )
    bracket = {
        "low": when(taken < target, tilt).otherwise(low),
        "high": when(taken > target, tilt).otherwise(high),
    }

    state_columns = state.columns
    for _ in range(_MAX_ITERATIONS):
        sums = size_histogram.join(state, _BAND_KEY).groupBy(*state_columns)
        sums = sums.agg(
            F.sum(expected_words).alias("taken"), F.sum(curvature).alias("curvature")
        ).withColumns(bracket)
        # Cast to single precision for determinism, since the low-order digits of the sums depend on row order.
        updated = sums.withColumn(
            "tilt", when(has_converged, tilt).otherwise(safe_step.cast("float"))
        )
        state = materialize(
            updated.select(*state_columns, has_converged.alias("is_solved"))
        )
        if state.filter("NOT is_solved").isEmpty():
            return state.select(*_BAND_KEY, "source_size", "target", "tilt")
    raise RuntimeError(
        f"The rates did not meet the targets within {_MAX_ITERATIONS} iterations."
    )


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's sampling rate. Targets of zero or the full supply are the limiting cases of infinite tilt."""
    return (
        when(col("target") <= 0, 0.0)
        .when(
            (col("target") >= max_copies * col("source_size")) & (col("size") > 0),
            float(max_copies),
        )
        .otherwise(least(exp(col("tilt") * col("size")), lit(float(max_copies))))
    )


def _round_rates_to_copies(rates: DataFrame, seed: int) -> DataFrame:
    """Add `copies` by rounding each rate with Pareto sampling (Rosén, 1997).

    A rate is rounded up with probability roughly equal to its fractional part. Documents are ranked by the odds ratio
    of a hash-based uniform draw to that fraction, then rounded up in order while this moves their source closer to its
    target.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    draw = (shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12) + 0.5) / 2.0**52
    ranking_columns = {
        "place": coalesce(
            try_divide(draw * (1 - fraction), (1 - draw) * fraction), lit(math.inf)
        ),
        "certain": base_copies * col("words"),
    }
    ranked = rank_rows(
        rates.withColumns(ranking_columns),
        ["place", *ROW_KEY],
        ["group"],
        sums=["certain", "words"],
    )
    should_round_up = expr("certain_total + words_before + words / 2 < target")
    return ranked.withColumn(
        "copies", base_copies + ((fraction > 0) & should_round_up).cast("long")
    )
