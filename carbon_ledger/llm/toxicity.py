"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

A few words can make a text of any length toxic, so features indicate n-gram presence and are not length-normalized.
Each feature is scaled by the n-gram's log-count ratio between the classes (Wang and Manning, 2012), shrunk by a
significance margin so that the thousands of harmless n-grams in a long text add no noise.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from carbon_ledger.llm.arrays import find_hashes, build_list_array, is_run_start
from carbon_ledger.llm.frames import with_struct_fields
from carbon_ledger.llm.ftrl import FtrlConfig, SparseRows, sigmoid
from carbon_ledger.llm.texts import ALPHANUMERIC, Words, map_text
from carbon_ledger.plans import limits
from carbon_ledger.plans.scratch import materialize, short_lived_scratch

# Unigrams, bigrams, and skip-bigrams with a one-word gap.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# Only non-zero weights are stored, so the hash can be wide enough that harmless and toxic n-grams do not collide.
_HASH_BITS = 40

# Limit the examples per task, because a text's n-grams take several times as much memory as the text.
_EXAMPLES_PER_TASK = 500

# Smoothing pseudo-count (split by class frequency) and shrinkage margin (in standard errors) for the log-count ratio.
_PRIOR_DOCS = 1.0
_MARGIN_STD_ERRORS = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted n-gram hashes (`grams`), their non-zero `weights`, and the `bias` in log-odds."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


@short_lived_scratch()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5000,
    optimizer: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a toxicity model. The result is deterministic regardless of row order or partitioning.

    Args:
        docs: Rows of `doc_id` and `text`. Texts are deduplicated within each class, and null text is treated as empty.
        labels: Rows of `doc_id` and `toxic` (0 or 1). Nulls are ignored, and conflicting labels resolve to the maximum.
        max_examples: Maximum number of training documents per class. Documents are sampled by a hash of the ID and
            weighted to match the class distribution of all labelled documents.
        optimizer: Learning rate and regularization settings.

    Returns:
        The trained model. If either class has no examples, it has no weights and predicts the smoothed toxic rate.
    """
    labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    examples = materialize(_sample_examples(docs, labels, max_examples))
    label_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (labels, examples)
    )
    if len(sample_counts) < 2:
        odds = (sample_counts.get(1, 0) + 1) / (sample_counts.get(0, 0) + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), math.log(odds))

    ngrams, values = _select_ngram_features(
        examples, clean=sample_counts[0], toxic=sample_counts[1]
    )
    rows, is_toxic = _build_sparse_rows(examples, ngrams, values)
    sample_weights = np.array(
        [label_counts[label] / sample_counts[label] for label in (0, 1)]
    )[is_toxic]
    weights, bias = optimizer.fit(
        rows, is_toxic, sample_weights / sample_weights.mean()
    )
    return ToxicityModel(ngrams[weights != 0], (weights * values)[weights != 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted`, 1 if `score >= threshold` and 0 otherwise.

    Runs in a single scan with no shuffle. Null or empty text is scored from the bias alone. Each row is scored
    independently on its full text, so duplicate rows get the same score and empty input gives empty output. Other
    columns are preserved unless they share a name with an output column.
    """
    scored = with_struct_fields(
        docs, struct(_predict_probability(docs, model).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter `docs` to the rows that `score_toxicity` scores below `threshold`, without adding columns."""
    return docs.filter(_predict_probability(docs, model) < threshold)


def _predict_probability(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams, weights, bias = broadcast_model.value
        row_indices, hashes = _hash_ngrams(texts)
        matches, feature_indices = find_hashes(ngrams, hashes)
        row_indices, feature_indices = _deduplicate_pairs(
            row_indices[matches], feature_indices
        )
        return pa.array(
            sigmoid(
                bias + np.bincount(row_indices, weights[feature_indices], len(texts))
            )
        )

    return map_text("text", score_batch, "double")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample with each document's label, distinct `grams` and pseudo-random sort key `place`."""

    def limit_per_class(df: DataFrame, sort_key: Column) -> DataFrame:
        clean, toxic = (
            df.filter(col("toxic") == label).orderBy(sort_key).limit(max_examples)
            for label in (0, 1)
        )
        return clean.union(toxic)

    def extract_distinct_ngrams(texts: pa.Array) -> pa.Array:
        row_indices, hashes = _deduplicate_pairs(*_hash_ngrams(texts))
        return build_list_array(hashes, row_indices, len(texts))

    # Sample IDs first so that only their texts are shuffled. The second limit enforces the cap if texts share an ID.
    sampled_labels = limit_per_class(labels, xxhash64("doc_id"))
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    texts = materialize(texts.withColumn("place", xxhash64("toxic", "text")))
    sampled_keys = limit_per_class(texts.select("toxic", "place"), col("place"))
    sample = texts.join(broadcast(sampled_keys), ["toxic", "place"], "left_semi")
    sample = sample.repartition(
        min(texts.count(), 2 * max_examples) // _EXAMPLES_PER_TASK + 1, "place"
    )
    return sample.select(
        "toxic",
        "place",
        map_text("text", extract_distinct_ngrams, "array<long>").alias("grams"),
    )


def _select_ngram_features(
    examples: DataFrame, clean: int, toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and feature values of n-grams that are significantly more common in toxic documents."""
    counts = examples.select("toxic", explode("grams").alias("gram")).groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("in_toxic"), count("*").alias("in_all"))
    prior = toxic / (clean + toxic)
    in_toxic = col("in_toxic")
    in_all = col("in_all")
    odds = (in_toxic + _PRIOR_DOCS * prior) / (
        in_all - in_toxic + _PRIOR_DOCS * (1 - prior)
    )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (in_all * expected_rate))
        ).otherwise(0.0)

    # The square root of the likelihood-ratio statistic is a z-score that, unlike the Wald estimate, suits rare n-grams.
    z = sqrt(
        greatest(
            2
            * (
                g_test_term(in_toxic, prior) + g_test_term(in_all - in_toxic, 1 - prior)
            ),
            lit(1.0),
        )
    )
    value = log(odds * clean / toxic) * greatest(1 - _MARGIN_STD_ERRORS / z, lit(0.0))
    features = materialize(
        counts.select("gram", value.alias("value")).filter("value > 0")
    )
    limits.require_broadcastable(
        features.sparkSession,
        16 * features.count(),
        "The grams that mark toxic examples",
    )
    table = features.toArrow().sort_by("gram")
    return table["gram"].to_numpy().view(np.uint64), table["value"].to_numpy()


def _build_sparse_rows(
    examples: DataFrame, ngrams: np.ndarray, values: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Encode the examples as indices into `ngrams` on the executors, then collect the sparse rows and labels."""
    broadcast_ngrams = examples.sparkSession.sparkContext.broadcast(ngrams)

    @arrow_udf("array<long>")
    def to_indices(hashes: pa.Array) -> pa.Array:
        matches, indices = find_hashes(
            broadcast_ngrams.value, hashes.flatten().to_numpy().view(np.uint64)
        )
        return build_list_array(
            indices,
            np.searchsorted(hashes.offsets.to_numpy(), matches, "right") - 1,
            len(hashes),
        )

    table = (
        examples.select("toxic", "place", to_indices("grams").alias("features"))
        .toArrow()
        .sort_by("place")
    )
    features = table["features"].combine_chunks()
    return (
        SparseRows(features.offsets.to_numpy(), features.flatten().to_numpy(), values),
        table["toxic"].to_numpy(),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row_indices, hashes = Words.split(pc.utf8_lower(texts), ALPHANUMERIC).gram_hashes(
        NGRAM_OFFSETS
    )
    return row_indices, hashes >> (64 - _HASH_BITS)


def _deduplicate_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << _HASH_BITS | values.view(np.int64))
    return np.divmod(pairs[is_run_start(pairs)], 2**_HASH_BITS)
