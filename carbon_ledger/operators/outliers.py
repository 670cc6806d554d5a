"""Outlier detection for matched SKUs, based on billed kg per unit of usage share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import median_from_ranks, rank_rows
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import KEY, MICRO_KG_THRESHOLD

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826
_MIN_DEVIATION = 1e-9


def sku_intensity_outliers(key_totals: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the matched keys in `key_totals` whose kg per unit of share is an outlier for their provider.

    `score` is a modified z-score: the distance from the provider's median on a log scale, in robust standard deviations.
    """
    candidates = key_totals.filter(
        col("matched") & (col("billed_kg") > MICRO_KG_THRESHOLD)
    )
    intensities = materialize(
        candidates.selectExpr(*KEY, "billed_kg", "billed_kg / weight AS kg_per_share")
    )
    residual = log("kg_per_share") - col("centre")
    with_median = _with_provider_median(intensities, log("kg_per_share"), "centre")
    with_mad = _with_provider_median(with_median, F.abs(residual), "deviation")
    score = when(
        col("deviation") >= _MIN_DEVIATION,
        residual / (_MAD_TO_SIGMA * col("deviation")),
    )
    return with_mad.select(*intensities.columns, score.alias("score")).filter(
        F.abs("score") > threshold
    )


def _with_provider_median(
    df: DataFrame, value: Column, output_column: str
) -> DataFrame:
    """Add the provider median using ranks, since Spark's exact median holds all of a provider's values in one task."""
    ranked = rank_rows(
        df.select(*KEY, value.alias("value")), ["value", "sku"], ["provider"]
    )
    medians = materialize(
        ranked.groupBy("provider").agg(median_from_ranks("value").alias(output_column))
    )
    return balanced_join(df, medians, ["provider"], left_id=["sku"])
