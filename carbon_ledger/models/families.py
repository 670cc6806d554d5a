"""Discover product families from SKU descriptions to identify candidates for new savings levers.

A description mixes product terms with locations, plans and codes. Terms of the same product co-occur and exclude those
of other products, whereas a location can appear with any product. Each SKU therefore votes for the term that is most
strongly correlated with other terms, and a term chosen by most of the SKUs containing it seeds a family. Voting repeats
for the unassigned SKUs, excluding terms that no longer have enough SKUs to reach the vote threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    format_string,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from carbon_ledger.functions.numbers import safe_ratio, total
from carbon_ledger.models.features import sku_word_pairs, sku_words
from carbon_ledger.operators.levers import Lever, with_levers
from carbon_ledger.plans import limits
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

UNCLASSIFIED = "(unclassified)"

_SAME_NAME_CORRELATION = 0.7
# A term seeds a family if at least this fraction of the SKUs containing it vote for it.
_SEED_TERM_VOTE_THRESHOLD = 0.7


def discover_sku_families(bill: DataFrame, levers: Sequence[Lever]) -> DataFrame:
    """Group all bill lines into product families, sorted by descending kg not covered by any lever.

    Returns:
        One row per `family` with `match_text` (text common to all its SKUs, usable for a new lever); `skus`,
        `bill_lines` and `billed_kg`; the `uncovered_kg` and `uncovered_share` that none of `levers` applies to; and its
        largest SKU as `example_sku`. An unassigned SKU forms its own family, and lines without a SKU are `UNCLASSIFIED`.
    """

    def aggregate_families() -> DataFrame:
        skus = bill.groupBy("sku").agg(
            count("*").alias("lines"), total("emissions_kg").alias("kg")
        )
        skus = with_levers(skus, levers).withColumn(
            "terms", array_union(sku_words(), sku_word_pairs())
        )
        skus = materialize(skus.withColumn("wording", array_join("terms", ",")))
        assigned_skus = balanced_join(
            skus, _assign_families(skus), ["wording"], "left", left_id=["sku"]
        )

        sku_text = nullif(lower("sku"), lit(""))
        uncovered_kg = total("kg", where=size("levers") == 0)
        family = coalesce("name", sku_text, lit(UNCLASSIFIED)).alias("family")
        family_totals = assigned_skus.groupBy(
            family, coalesce("term", sku_text).alias("match_text")
        ).agg(
            count("*").alias("skus"),
            F.sum("lines").alias("bill_lines"),
            total("kg").alias("billed_kg"),
            uncovered_kg.alias("uncovered_kg"),
            safe_ratio(uncovered_kg, total("kg")).alias("uncovered_share"),
            F.max(struct("kg", "sku"))["sku"].alias("example_sku"),
        )
        is_ambiguous = count("*").over(Window.partitionBy("family")) > 1
        qualified_name = format_string("%s (%s)", "family", "match_text")
        return family_totals.withColumn(
            "family", when(is_ambiguous, qualified_name).otherwise(col("family"))
        )

    return materialize_with_cleanup(bill.sparkSession, aggregate_families).orderBy(
        desc("uncovered_kg"), "family"
    )


def _assign_families(skus: DataFrame) -> DataFrame:
    """Return the seed `term` and family `name` for each `wording` that belongs to a family.

    The name consists of the words of the terms highly correlated with the seed term, ordered by average position.
    """
    term_lists = skus.groupBy("wording", "terms").agg(count("*").alias("votes"))
    term_lists = materialize(
        term_lists.withColumn("voter", monotonically_increasing_id())
    )
    occurrences = term_lists.selectExpr(
        "voter", "votes", "posexplode(terms) AS (place, term)"
    )
    terms = materialize(
        occurrences.groupBy("term").agg(
            F.sum("votes").alias("skus"), avg("place").alias("place")
        )
    )
    pairs = materialize(_compute_term_correlations(term_lists, terms, skus.count()))

    # The fourth power lets a few strong correlations outweigh many weak ones and down-weights pairs seen only once.
    association_score = F.round(
        F.sum(expr("pow(correlation * together / (together + 1), 4)")), 1
    )
    term_scores = materialize(
        pairs.groupBy("term", "skus").agg(association_score.alias("bond"))
    )
    assignments = _select_seed_terms(
        balanced_join(
            occurrences.drop("place"), term_scores, ["term"], left_id=["voter"]
        )
    )

    correlated_terms = pairs.filter(col("correlation") >= _SAME_NAME_CORRELATION)
    correlated_terms = correlated_terms.join(
        assignments.select("term").distinct(), "term"
    )
    words = correlated_terms.selectExpr("term", "explode(split(other, ' ')) AS word")
    words = balanced_join(
        words, terms.selectExpr("term AS word", "place"), ["word"], left_id=["term"]
    )
    family_name = array_join(
        sort_array(collect_set(struct("place", "word")))["word"], " "
    )
    family_names = materialize(words.groupBy("term").agg(family_name.alias("name")))
    named_assignments = balanced_join(
        assignments, family_names, ["term"], left_id=["voter"]
    )
    return materialize(
        named_assignments.join(term_lists, "voter").select("wording", "term", "name")
    )


def _compute_term_correlations(
    term_lists: DataFrame, terms: DataFrame, sku_count: int
) -> DataFrame:
    """Return the positively correlated (`term`, `other`) pairs, including each term paired with itself.

    Each pair has its SKU co-occurrence count (`together`) and `correlation`. Pairs are generated once per distinct
    `wording`, so the fan-out is bounded by description length alone.
    """
    repartitioned = term_lists.repartition(
        limits.get_parallelism(term_lists.sparkSession), "voter"
    )
    pairs = repartitioned.withColumn("term", explode("terms")).withColumn(
        "other", explode("terms")
    )
    pairs = pairs.groupBy("term", "other").agg(F.sum("votes").alias("together"))
    pairs = balanced_join(
        pairs, terms.select("term", "skus"), ["term"], left_id=["other"]
    )
    pairs = balanced_join(
        pairs,
        terms.selectExpr("term AS other", "skus AS other_skus"),
        ["other"],
        left_id=["term"],
    )
    p_joint, p_term, p_other = (
        col(column) / max(sku_count, 1) for column in ("together", "skus", "other_skus")
    )
    correlation = try_divide(
        p_joint - p_term * p_other,
        sqrt(p_term * (1 - p_term) * p_other * (1 - p_other)),
    )
    correlation = when(expr("term = other"), 1.0).otherwise(correlation)
    return pairs.withColumn("correlation", correlation).filter("correlation > 0")


def _select_seed_terms(candidates: DataFrame) -> DataFrame:
    """Return the seed `term` for each `voter` assigned to a family.

    Each iteration selects at least the top-ranked remaining term, so the loop terminates.
    """
    assignments = []
    min_votes = _SEED_TERM_VOTE_THRESHOLD * col("skus")
    while True:
        candidates = materialize(candidates)
        if assignments and candidates.isEmpty():
            return union_by_name(*assignments)
        best_term = F.max(struct("bond", length("term"), "term", "skus")).alias("best")
        top_terms = (
            candidates.groupBy("voter", "votes")
            .agg(best_term)
            .select("votes", "best.term", "best.skus")
        )
        seeds = (
            top_terms.groupBy("term", "skus")
            .agg(F.sum("votes").alias("votes"))
            .filter(col("votes") >= min_votes)
        )
        seed_matches = balanced_join(
            candidates, materialize(seeds.select("term")), ["term"], left_id=["voter"]
        )
        assignments.append(
            materialize(
                seed_matches.groupBy("voter")
                .agg(best_term)
                .select("voter", "best.term")
            )
        )

        candidates = candidates.join(assignments[-1], "voter", "left_anti")
        eligible = (
            candidates.groupBy("term", "skus")
            .agg(F.sum("votes").alias("votes"))
            .filter(col("votes") >= min_votes)
        )
        candidates = balanced_join(
            candidates,
            materialize(eligible.select("term")),
            ["term"],
            left_id=["voter"],
        )
