"""Train and score an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) using joins.

The model is a DataFrame of arbitrary size. Each n-gram's weight is the log ratio of its last word's interpolated
probability to the back-off probability, plus the n-gram's own log back-off weight as a context. The log-probability
of a text is then a per-token constant plus the sum of the weights of all its n-grams, so scoring needs only a join and
an aggregation, and token order never has to be reconstructed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from carbon_ledger.llm.arrays import sizes_to_offsets, sum_by_group, build_list_array
from carbon_ledger.llm.texts import (
    NOT_SPACE,
    Words,
    map_text,
    iter_text_chunks,
    valid_text,
)
from carbon_ledger.plans import limits
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

# Weights are fixed-point integers with this resolution in nats, so sums are independent of aggregation order.
_WEIGHT_RESOLUTION = 2.0**-22

# Model keys per slot in the frequent n-gram cache, until the cache reaches its size limit.
_KEYS_PER_SLOT = 3

# Token IDs reserved for start padding and the end-of-text marker.
_BEGIN, _END = 0, 1

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Spark's `xxhash64` seed, which is also the key of the empty n-gram, and the five XXH64 primes.
_SEED = 42
_EMPTY_KEY = np.full(1, _SEED, np.uint64)
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@dataclass(frozen=True)
class NgramModel:
    """A language model over n-grams of up to `order` words.

    Attributes:
        order: Maximum n-gram length.
        weights: Each n-gram's `key`, `weight` and frequency (`seen`). The empty n-gram holds the unknown-word weight.
    """

    order: int
    weights: DataFrame


def train_ngram_model(
    trusted: DataFrame, order: int = 2, min_count: int = 2
) -> NgramModel:
    """Train a model on the full `text` of every row in `trusted`.

    Words are split on ASCII whitespace, lowercased and identified by a 32-bit hash. Each text is a single sequence
    with an end marker. Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    an empty DataFrame assigns probability 1 to every word.

    Args:
        trusted: Training texts.
        order: Maximum n-gram length.
        min_count: Less frequent n-grams are pruned and their probability mass goes to the next lower order. With 2, a
            training document gains nothing from n-grams unique to it, so it scores much like an unseen document.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    return NgramModel(
        order,
        materialize_with_cleanup(
            trusted.sparkSession, partial(_estimate_weights, trusted, order, min_count)
        ),
    )


def compute_log_probabilities(
    texts: DataFrame, model: NgramModel, cache_slots: int = 2**21, shards: int = 3
) -> DataFrame:
    """Replace `text` with `n_tokens` (word count plus the end marker) and `log_probability` (in nats).

    Frequent n-grams would skew the join, so keys are hashed into cache slots, and each slot's most frequent n-gram is
    broadcast along with a Bloom filter of the slot's keys. The scan sums the cached weights and filters out most
    n-grams missing from the model. The remaining n-grams are joined to the weights table.

    Args:
        texts: DataFrame with a `text` column. Other columns are preserved.
        model: Trained n-gram model.
        cache_slots: Maximum number of cache slots, at 20 bytes each.
        shards: Number of model shards, joined sequentially so that only one shuffle is on disk at a time.
    """
    num_slots = min(model.weights.count() // _KEYS_PER_SLOT + 1, cache_slots)
    cache = texts.sparkSession.sparkContext.broadcast(
        _build_weight_cache(model.weights, num_slots)
    )
    order = model.order
    passthrough_cols = texts.drop("text").columns
    schema = "n_tokens long, weight long, keys array<long>"
    scan_col = map_text(
        "text", lambda chunk: _score_from_cache(chunk, order, *cache.value), schema
    )
    # Materialize the row IDs so they stay stable across later reads.
    row_id = monotonically_increasing_id().alias("row")
    scanned = materialize(
        texts.select(
            struct(*passthrough_cols).alias("own"), row_id, scan_col.alias("scan")
        )
    )
    cache.destroy()

    def join_shard(shard: int) -> DataFrame:
        join_inputs = (
            scanned.select("row", explode("scan.keys").alias("key")),
            model.weights,
        )
        shard_keys, shard_weights = (
            df.filter(pmod("key", lit(shards)) == shard) for df in join_inputs
        )
        return materialize(
            shard_keys.join(shard_weights, "key")
            .groupBy("row")
            .agg(F.sum("weight").alias("weight"))
        )

    row_weights = (
        union_by_name(*map(join_shard, range(shards)))
        .groupBy("row")
        .agg(F.sum("weight").alias("joined"))
    )
    oov_weight = (
        model.weights.filter(col("key") == _SEED)
        .select(coalesce(F.sum("weight"), lit(0)))
        .first()[0]
    )
    total_weight = (
        col("scan.n_tokens") * oov_weight
        + col("scan.weight")
        + coalesce("joined", lit(0))
    )
    log_probability = (total_weight * _WEIGHT_RESOLUTION).alias("log_probability")
    return scanned.join(row_weights, "row", "left").select(
        "own.*", "scan.n_tokens", log_probability
    )


def _estimate_weights(trusted: DataFrame, order: int, min_count: int) -> DataFrame:
    terms, lower_order = [], None
    for length, ngrams in enumerate(_count_ngrams(trusted, order), 1):
        word_cols, (num_ngrams, discount) = _word_columns(length), _estimate_discounts(
            ngrams
        )
        discounted_count = when(
            col("seen") >= min_count, col("count") - discount
        ).otherwise(0.0)
        keys = {
            "key": _key(word_cols),
            "context": _key(word_cols[:-1]),
            "suffix": _key(word_cols[1:]),
        }
        ngrams = ngrams.withColumns({**keys, "own": discounted_count})

        # A context's back-off weight is the fraction of its count mass removed by discounting and pruning (`spare`).
        agg_exprs = (
            "sum(count) AS total",
            "sum(count - own) AS spare",
            "sum(seen) AS uses",
        )
        contexts = ngrams.groupBy("context").agg(*map(expr, agg_exprs))
        contexts = materialize(
            contexts if lower_order is None else contexts.filter("spare < total")
        )
        retained = balanced_join(
            ngrams.filter("own > 0"),
            contexts.drop("uses"),
            ["context"],
            left_id=["key"],
        )
        back_off = expr("spare / total")

        if lower_order is None:
            # Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
            retained = retained.withColumn("lower", lit(1 / (num_ngrams + 1)))
            back_off = back_off / (num_ngrams + 1)
        else:
            retained = balanced_join(retained, lower_order, ["suffix"], left_id=["key"])
        interpolation_exprs = (
            "(own + spare * lower) / total AS probability",
            "log1p(own / (spare * lower)) AS nats",
        )
        retained = materialize(retained.selectExpr("key", "seen", *interpolation_exprs))
        lower_order = retained.selectExpr("key AS suffix", "probability AS lower")
        terms += [
            retained,
            contexts.select("context", "uses", log(back_off)).toDF(
                "key", "seen", "nats"
            ),
        ]
    weight = F.round(F.sum("nats") / _WEIGHT_RESOLUTION).cast("int")
    return (
        union_by_name(*terms)
        .groupBy("key")
        .agg(weight.alias("weight"), F.max("seen").alias("seen"))
    )


def _count_ngrams(trusted: DataFrame, order: int) -> list[DataFrame]:
    """Return one DataFrame per n-gram length, starting at 1, with the raw frequency (`seen`) and adjusted `count`.

    Below the highest order, `count` is the continuation count: the number of distinct words preceding the n-gram.
    """
    word_cols = _word_columns(order)
    shards = limits.get_parallelism(trusted.sparkSession)
    columns = [*word_cols, "count"]
    schema = ", ".join(["shard int", *(f"{name} array<int>" for name in columns)])
    texts = trusted.select(valid_text("text").alias("text"))
    packed = texts.mapInArrow(
        partial(_pack_ngram_counts, order=order, shards=shards), schema
    ).repartitionById(shards, "shard")
    highest_order = packed.select("shard", inline(arrays_zip(*columns))).groupBy(
        "shard", *word_cols
    )
    highest_order = highest_order.agg(F.sum("count").alias("count")).drop("shard")
    counts = [materialize(highest_order).withColumn("seen", col("count"))]
    for length in reversed(range(1, order)):
        lower_order = counts[0].groupBy(*_word_columns(length))
        counts.insert(
            0,
            materialize(
                lower_order.agg(
                    F.count("*").alias("count"), F.sum("seen").alias("seen")
                )
            ),
        )
    return counts


def _pack_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's top-order n-gram counts into one row of arrays per shard, more than halving shuffle size."""
    word_cols = _word_columns(order)
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        ids, _ = _encode_padded_ids(chunk, order)
        end_positions = np.flatnonzero(ids != _BEGIN)
        columns = [ids[end_positions - lag] for lag in reversed(range(order))]
        shard = (reduce(_extend_keys, columns, _EMPTY_KEY) % shards).astype(np.int32)
        counts = pa.table([shard, *columns], ["shard", *word_cols]).group_by(
            ["shard", *word_cols], use_threads=False
        )
        counts = counts.aggregate([([], "count_all")]).sort_by(
            [("shard", "ascending"), (word_cols[0], "ascending")]
        )
        shard_ids, group_indices = np.unique(counts["shard"], return_inverse=True)
        flat_arrays = (
            counts[name].to_numpy().astype(np.int32)
            for name in (*word_cols, "count_all")
        )
        list_arrays = [
            build_list_array(values, group_indices, len(shard_ids))
            for values in flat_arrays
        ]
        yield pa.record_batch([shard_ids, *list_arrays], ["shard", *word_cols, "count"])


def _estimate_discounts(ngrams: DataFrame) -> tuple[int, Column]:
    """Return the number of n-grams and a discount column estimated from the counts of counts for 1 through 4."""
    num_ngrams, *histogram = ngrams.selectExpr(
        "count(*)", *(f"count_if(count = {count})" for count in (1, 2, 3, 4))
    ).first()
    discounts = _DEFAULT_DISCOUNTS
    if all(histogram):
        scale = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimates = [
            count - (count + 1) * scale * histogram[count] / histogram[count - 1]
            for count in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return num_ngrams, element_at(
        lit(list(discounts)), least("count", lit(3)).cast("int")
    )


def _word_columns(length: int) -> list[str]:
    """Return an n-gram's word column names in text order, each named for its distance from the last word."""
    return [f"back_{distance}" for distance in reversed(range(length))]


def _key(word_cols: list[str]) -> Column:
    return xxhash64(*word_cols) if word_cols else lit(_SEED).cast("long")


def _extend_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hash each four-byte token ID with XXH64, seeded with its prefix's key. This is the NumPy equivalent of `_key`."""
    keys = (keys + _XXH64_PRIMES[4] + np.uint64(4)) ^ ids.view(
        np.uint32
    ) * _XXH64_PRIMES[0]
    keys = (keys << 23 | keys >> 41) * _XXH64_PRIMES[1] + _XXH64_PRIMES[2]
    keys = (keys ^ keys >> 33) * _XXH64_PRIMES[1]
    keys = (keys ^ keys >> 29) * _XXH64_PRIMES[2]
    return keys ^ keys >> 32


def _encode_padded_ids(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token IDs, including start padding and end markers, and each text's offsets into it."""
    words = Words.split(pc.utf8_lower(texts), NOT_SPACE)
    offsets = sizes_to_offsets(words.counts + order)
    ids = np.full(offsets[-1], _BEGIN, np.uint32)
    ids[np.arange(words.bounds[-1]) + order * words.owners + order - 1] = np.maximum(
        words.hashes() >> 32, _END + 1
    )
    ids[offsets[1:] - 1] = _END
    return ids.view(np.int32), offsets


def _build_weight_cache(
    weights: DataFrame, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and weight of each slot's most frequent n-gram, and the slot's Bloom filter (two bits per key)."""
    bitmask = expr(
        "shiftleft(1L, int(shiftrightunsigned(key, 58))) | shiftleft(1L, int(shiftrightunsigned(key, 52)))"
    )
    by_slot = weights.groupBy(pmod("key", lit(num_slots)))
    entries = by_slot.agg(
        max_by(struct("key", "weight"), "seen").alias("top"),
        bit_or(bitmask).alias("signature"),
    )
    entries = entries.select("top.key", "top.weight", "signature").toArrow()
    cache = (
        np.zeros(num_slots, np.int64),
        np.zeros(num_slots, np.int32),
        np.zeros(num_slots, np.int64),
    )
    for values, column in zip(cache, entries.columns, strict=True):
        values[entries["key"].to_numpy() % num_slots] = column.to_numpy()
    return cache[0].view(np.uint64), cache[1], cache[2].view(np.uint64)


def _score_from_cache(
    texts: pa.Array,
    order: int,
    cached_keys: np.ndarray,
    cached_weights: np.ndarray,
    bloom_filters: np.ndarray,
) -> pa.Array:
    """Return each text's token count, total cached weight, and the uncached keys that may be in the model."""
    ids, offsets = _encode_padded_ids(texts, order)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # Column n holds the key of the (n + 1)-gram starting at each position.
    keys = np.empty((len(ids), order), np.uint64)
    for length in range(order):
        keys[:, length] = _extend_keys(
            keys[:, length - 1] if length else _EMPTY_KEY, np.roll(ids, -length)
        )
    # An n-gram must end within its text, at or after the last padding token, where it is the first word's context.
    end_positions = np.arange(len(ids))[:, None] + np.arange(order)
    is_valid = (end_positions < offsets[text_indices + 1, None]) & (
        end_positions >= offsets[text_indices, None] + order - 2
    )

    slots = keys.view(np.int64) % len(cached_keys)
    is_cached = is_valid & (cached_keys[slots] == keys)
    bitmask = np.uint64(1) << (keys >> 58) | np.uint64(1) << (keys >> 52 & 63)
    needs_lookup = is_valid & ~is_cached & (bloom_filters[slots] & bitmask == bitmask)
    weight = sum_by_group(
        (cached_weights[slots] * is_cached).sum(axis=1, dtype=np.int64), offsets
    )
    join_keys = build_list_array(
        keys[needs_lookup].view(np.int64),
        text_indices[np.nonzero(needs_lookup)[0]],
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets) - order + 1, weight, join_keys],
        ["n_tokens", "weight", "keys"],
    )
