"""Predict the usage category of SKUs that have usage but are not billed.

Uses multinomial naive Bayes. Counts are kept in a DataFrame, so the model scales to any number of terms and categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    struct,
    when,
)

from carbon_ledger.models.features import key_role, key_terms
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup
from carbon_ledger.schema import KEY

# Sentinel term added to every key. Its counts give the class priors, and it joins every key to every category.
_ANY_KEY = ""


def predict_usage_categories(bill: DataFrame, usage: DataFrame) -> DataFrame:
    """Train on the terms of billed keys and predict usage categories for held-out and unbilled keys.

    A key is a labelled example if its bill lines have exactly one distinct non-empty category.

    Returns:
        The held-out examples (with `actual_category` for evaluation) and the unbilled keys, each with `key_role`,
        `predicted_category` and `confidence`. The last two are null if there are no training keys.
    """

    def predict() -> DataFrame:
        term = explode(array_append(key_terms(), _ANY_KEY))
        terms = materialize(_label_keys(bill, usage)).withColumn("term", term)
        counts = (
            terms.filter("key_role = 'train'")
            .groupBy("term", col("actual_category").alias("category"))
            .count()
        )
        key_cols = [*KEY, "key_role", "actual_category"]
        scores = _compute_log_likelihoods(
            terms.filter("key_role != 'train'").select(*key_cols, "term"),
            materialize(counts),
        )
        odds = exp(col("score") - F.max("score").over(Window.partitionBy(*KEY)))
        top_category = F.max(struct(F.round("odds", 9), "category"))["category"]
        scores_by_key = scores.withColumn("odds", odds).groupBy(*key_cols)
        return scores_by_key.agg(
            top_category.alias("predicted_category"),
            (1 / F.sum("odds")).alias("confidence"),
        )

    return materialize_with_cleanup(bill.sparkSession, predict)


def _label_keys(bill: DataFrame, usage: DataFrame) -> DataFrame:
    billed = bill.selectExpr(*KEY, "bill_row", "nullif(usage_category, '') AS category")
    lines = union_by_name(billed, usage.select(*KEY).distinct())
    keys = lines.groupBy(*KEY).agg(
        F.min("bill_row").alias("first_bill_row"),
        expr(
            "if(min(category) = max(category), min(category), NULL) AS actual_category"
        ),
    )
    role = key_role(
        col("actual_category").isNotNull(), is_unbilled=col("first_bill_row").isNull()
    )
    return keys.withColumn("key_role", role).filter("key_role IS NOT NULL")


def _compute_log_likelihoods(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute a `score` per key in `terms` and `category`, with Laplace smoothing. Unseen terms are ignored."""
    is_word = col("term") != _ANY_KEY
    key_cols = terms.drop("term").columns
    totals = counts.groupBy("category").agg(
        F.sum(when(is_word, col("count"))).alias("words")
    )
    vocab = counts.filter(is_word).select("term", lit(1).alias("known")).distinct()
    # Add a null-category row per vocabulary term, used to count each key's in-vocabulary terms.
    model = materialize(
        union_by_name(
            counts.filter(is_word),
            counts.filter(~is_word).join(totals, "category"),
            vocab,
        )
    )
    term_stats = balanced_join(terms, model, ["term"], "left", left_id=KEY).groupBy(
        *key_cols, "category"
    )
    term_stats = term_stats.agg(
        F.sum(log(col("count") + is_word.cast("int"))).alias("support"),
        F.max("words").alias("words"),
        count("known").alias("known"),
    )
    denominator = col("words") + model.filter("known = 1").count()
    num_known = F.sum("known").over(Window.partitionBy(*KEY))
    return term_stats.select(
        *key_cols,
        "category",
        (col("support") - num_known * log(denominator)).alias("score")
    )
