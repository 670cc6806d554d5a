"""Estimate emissions for usage that is missing from the bill."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, pmod, xxhash64

from carbon_ledger.models.features import key_role, key_terms
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import KEY, MICRO_KG_THRESHOLD

_NUM_HASH_FEATURES = 2**16
# Ridge penalty: the coefficient of a word that occurs in this many keys is shrunk by half.
_PRIOR_KEYS = 20
# Similarly, the overall word correction is shrunk by half when the validation set has this many keys.
_PRIOR_VALIDATION_KEYS = 5
# Clamp log kg so that every estimate is a positive, finite double.
_LOG_KG_LIMIT = 700.0


def estimate_unbilled_emissions(keys: DataFrame) -> DataFrame:
    """Fit log kg on the share and words of the matched keys in `key_totals`, and predict it for other keys.

    Fits a least-squares regression on log share, then a ridge regression on the words to correct the residuals.

    Returns:
        The held-out keys, whose `billed_kg` can be used to evaluate the model, and the unbilled keys with a positive
        share. Each has its `key_role`, `total_share` and `predicted_kg`, which is null if there are no training keys.
    """
    role = key_role(
        col("billed_kg") > MICRO_KG_THRESHOLD, is_unbilled=col("bill_lines") == 0
    )
    dataset = keys.withColumn("key_role", role).filter(
        "weight > 0 AND key_role IS NOT NULL"
    )
    dataset = materialize(
        dataset.selectExpr(*KEY, "key_role", "weight AS total_share", "billed_kg")
    )
    regr_exprs = (
        f"regr_{stat}(ln(billed_kg), ln(total_share))"
        for stat in ("count", "slope", "avgx", "avgy")
    )
    train_count, slope, mean_log_share, mean_log_kg = (
        dataset.filter("key_role = 'train'").selectExpr(*regr_exprs).first()
    )
    if not train_count:
        return dataset.selectExpr("*", "double(NULL) AS predicted_kg")

    estimates = dataset.withColumn(
        "log_kg", mean_log_kg + (slope or 0.0) * (log("total_share") - mean_log_share)
    )
    estimates = _apply_word_correction(estimates, train_count)
    clamped_log_kg = least(greatest("log_kg", lit(-_LOG_KG_LIMIT)), lit(_LOG_KG_LIMIT))
    return estimates.filter("key_role != 'train'").select(
        *dataset.columns, exp(clamped_log_kg).alias("predicted_kg")
    )


def _apply_word_correction(estimates: DataFrame, train_count: int) -> DataFrame:
    """Correct `log_kg` with a ridge regression of the residuals on hashed word features.

    The model is fitted on three of four folds of the training keys and weighted by its performance on the fourth.
    """
    featurized = estimates.withColumns(
        {"terms": key_terms(), "label": log("billed_kg") - col("log_kg")}
    )
    featurized = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(featurized)
    training = featurized.filter("key_role = 'train'")
    fold = pmod(xxhash64(*KEY), lit(4))
    # Validate on the fold after the first non-empty one, so that the training split is never empty.
    is_validation = fold == training.select(F.min(fold) + 1).first()[0]
    ridge = LinearRegression(
        regParam=_PRIOR_KEYS / train_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    model = ridge.fit(training.filter(~is_validation))
    weight_expr = "try_divide(sum(prediction * label), sum(prediction * prediction))"
    weight, validation_count = (
        model.transform(training.filter(is_validation))
        .selectExpr(weight_expr, "count(*)")
        .first()
    )
    shrunk_weight = (
        min(max(weight or 0.0, 0.0), 1.0)
        * validation_count
        / (validation_count + _PRIOR_VALIDATION_KEYS)
    )
    return model.transform(featurized).withColumn(
        "log_kg", col("log_kg") + shrunk_weight * col("prediction")
    )
