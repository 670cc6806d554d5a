"""Tests for source mixing against a Python reference that iteratively redistributes the excess of capped sources."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit

from carbon_ledger.llm import queries
from carbon_ledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import documents, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_rows


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        capped = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }


def assert_balanced(planned_docs: list[tuple[str | None, str | None, Row]]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for source, text, row in planned_docs:
        assert row.size == words(text) and row.taken == row.copies * row.size
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        sizes[source] += row.size
        rows_by_source[source].append(row)
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert_rows(
            {(row.source_size, row.target) for row in rows}, [(sizes[source], target)]
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5, abs=0.5
        )
        max_size = max(row.size * count for row, count in Counter(rows).items())
        assert abs(sum(row.taken for row in rows) - target) <= max_size / 2 + 1e-6
        log_rates_per_word = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


def test_handles_edge_cases_capped_sources_and_skew(spark, either_plan):
    rng = Random(1)
    counts = {"hot": 400, "": 3, "Z": 40, "￿": 22, "🙂": 30, "0": 1, "1": 17, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\xa0w\t" * int(rng.lognormvariate(4, 1.2)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (0, "same id", None, "hot"),
        (None, "no id", None, "Z"),
        (-1, None, None, "wordless"),
    ]
    rows += [(-2, " \n", None, "Z"), (-3, "w " * 20_000, None, "hot")]
    docs = with_conflicting_columns(documents(spark, rows))
    plan_rows = plan_mix(docs, queries.DEFAULT_MIX_CONFIG).collect()
    assert_rows([row[:4] for row in plan_rows], rows)
    assert_balanced([(row.source, row.text, row) for row in plan_rows])

    mixed_df = mix_sources(docs.repartition(5), queries.DEFAULT_MIX_CONFIG).select(
        "doc_id", "text", "copy", "size"
    )
    assert_rows(
        mixed_df,
        [
            (row.doc_id, row.text, copy + 1, "mine")
            for row in plan_rows
            for copy in range(row.copies)
        ],
    )


def test_keep_lengths_preserves_share_of_each_length_bucket(spark):
    rng = Random(2)
    sources = ["a"] * 400 + ["b"] * 30 + [None] * 700
    rows = [
        (doc_id, "w " * int(2 ** rng.uniform(0, 11)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [rows[0], (None, None, None, "a"), (-1, "", None, "wordless")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "band", lit("mine")
    )
    plan_rows = plan_mix(
        docs, MixConfig({"a": 6, "b": 3, None: 1, "wordless": 1}, keep_lengths=True)
    ).collect()
    assert_rows(
        [(*row[:4], row.band) for row in plan_rows], [(*row, "mine") for row in rows]
    )

    length_buckets = defaultdict(list)
    sampled_words = Counter()
    for row in (row for row in plan_rows if row.size):
        length_buckets[row.source, row.size.bit_length()].append(row)
        sampled_words[row.source] += row.taken
    for (source, _), bucket_rows in length_buckets.items():
        mean_rate = sum(row.rate * row.size for row in bucket_rows) / sum(
            row.size for row in bucket_rows
        )
        assert mean_rate == pytest.approx(
            bucket_rows[0].target / bucket_rows[0].source_size, rel=1e-4
        )
        assert abs(sampled_words[source] - bucket_rows[0].target) <= 2**10 and all(
            0 <= row.copies <= 3 for row in bucket_rows
        )
    assert any(row.copies for row in length_buckets[None, 11])


@pytest.mark.parametrize("volume, taken", [(0.5, [20, 10, 0]), (9.0, [40, 40, 0])])
def test_applies_named_weights_and_caps_volume_at_max_copies(spark, volume, taken):
    docs = documents(
        spark,
        [
            (doc_id, "two words", None, ["a", None, "unnamed"][doc_id % 3])
            for doc_id in range(30)
        ],
    )
    plan_df = plan_mix(
        docs, MixConfig({"a": 2, None: 1, "absent": 9}, volume, max_copies=2)
    )
    assert_rows(
        plan_df.groupBy("source").sum("taken"),
        zip(["a", None, "unnamed"], taken, strict=True),
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(**settings)


def test_meets_targets_on_generated_corpus(spark, generated_tables):
    plan_by_doc_id = {
        row.doc_id: row for row in queries.source_mix(spark, generated_tables).collect()
    }
    docs = read_table_rows(generated_tables, "documents")
    assert_balanced(
        [(doc["source"], doc["text"], plan_by_doc_id[doc["doc_id"]]) for doc in docs]
    )
