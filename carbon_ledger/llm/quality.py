"""Quality filter that flags each language's highest-perplexity documents under a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from carbon_ledger.llm.frames import ROW_KEY, attach, row_key
from carbon_ledger.llm.kneser_ney import NgramModel, compute_log_probabilities
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

_CONTENT_COLUMNS = ("lang", "text")


def score_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.9
) -> DataFrame:
    """Compute the perplexity of each full `text` and compare it with a quantile threshold for its `lang`.

    Documents with a null language form their own group, and duplicate rows are all counted. A text that is null or has
    no words gets a null perplexity and a false `keep`, and does not affect the threshold. Empty input gives empty
    output. Other columns pass through unless their names collide with an output column.

    Returns:
        `docs` with `n_words`; `perplexity`; `threshold`, the lowest perplexity that at least `quantile` of the
        language's documents do not exceed; and `keep`, whether `perplexity <= threshold`, so ties are treated equally.
    """
    if not 0 < quantile <= 1:
        raise ValueError("The quantile must be above 0 and at most 1.")

    def build() -> DataFrame:
        group_key = coalesce(
            concat(lit("="), col("lang").cast("string")), lit("")
        ).alias("group")
        scored = compute_log_probabilities(
            docs.select(*row_key(*_CONTENT_COLUMNS), group_key, "text"), model
        )
        perplexity = expr(
            "if(n_tokens > 1, exp(-log_probability / n_tokens), NULL) AS perplexity"
        )
        scored = materialize(
            scored.groupBy(
                *ROW_KEY, "group", expr("n_tokens - 1 AS n_words"), perplexity
            ).count()
        )

        histogram = (
            scored.filter("perplexity IS NOT NULL")
            .groupBy("group", "perplexity")
            .agg(F.sum("count").alias("docs"))
        )
        ranked = rank_rows(histogram, ["perplexity"], ["group"], sums=["docs"])
        within_quantile = ranked.filter(
            col("docs_before") / col("docs_total") < quantile
        )
        thresholds = materialize(
            within_quantile.groupBy("group").agg(F.max("perplexity").alias("threshold"))
        )
        with_thresholds = balanced_join(
            scored, thresholds, ["group"], "left", left_id=ROW_KEY
        )
        keep_expr = "(perplexity <= threshold) IS TRUE AS keep"
        return with_thresholds.selectExpr(
            *ROW_KEY, "n_words", "perplexity", "threshold", keep_expr
        )

    return attach(
        docs, materialize_with_cleanup(docs.sparkSession, build), *_CONTENT_COLUMNS
    )
