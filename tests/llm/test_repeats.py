"""Tests that suffix array repeat detection exactly matches a brute-force count of every sliding window."""

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_ledger.llm import queries
from carbon_ledger.llm.repeats import find_repeats, remove_repeats
from carbon_ledger.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def brute_force_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    results = []
    hashes_by_text = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for data, hashes in zip(encoded, hashes_by_text, strict=True):
        mask = bytearray(len(data))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )
        results.append(([run.span() for run in re.finditer(b"x+", mask)], kept_bytes))
    return results


def brute_force_passages(
    texts: list[str], length: int, min_words: int
) -> list[list[tuple]]:
    """Return each text's spans covered by repeats of at least `length` bytes or `min_words` words."""
    encoded = [text.encode() for text in texts]
    results = []

    def iter_candidate_spans(data: bytes) -> Iterator[tuple[int, int]]:
        """Yield the minimal spans overlapping `min_words` words and their one-sided extensions that overlap no more words."""
        word_spans = [
            (0, 0),
            *(word.span() for word in re.finditer(rb"\S+", data)),
            (len(data), len(data)),
        ]
        for before, first, last, after in zip(
            word_spans,
            word_spans[1:],
            word_spans[min_words:],
            word_spans[min_words + 1 :],
        ):
            yield from ((start, last[0] + 1) for start in range(before[1], first[1]))
            yield from ((first[1] - 1, end) for end in range(last[0] + 2, after[0] + 1))

    def count_whole_words(data: bytes, start: int, end: int) -> int:
        boundaries = data[max(start - 1, 0) : start + 1][::-1], data[end - 1 : end + 1]
        return len(data[start:end].split()) - sum(
            bool(re.match(rb"\S[0-9A-Za-z\x80-\xFF]", boundary))
            for boundary in boundaries
        )

    counts = Counter(
        hash(data[start:end])
        for data in encoded
        for start, end in iter_candidate_spans(data)
    )
    for data, (byte_repeats, _) in zip(
        encoded, brute_force_repeats(texts, length), strict=True
    ):
        word_repeats = [
            (start, end)
            for start, end in iter_candidate_spans(data)
            if counts[hash(data[start:end])] > 1
        ]
        mask = bytearray(len(data))
        for start, end in byte_repeats + word_repeats:
            mask[start:end] = b"x" * (end - start)
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        results.append(
            [
                span
                for span in spans
                if span[1] - span[0] >= length
                or count_whole_words(data, *span) >= min_words
            ]
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    result_rows = find_repeats(
        with_conflicting_columns(documents(spark, rows)), length, **options
    ).collect()
    expected = zip(
        rows, brute_force_repeats([text for _, text in rows], length), strict=True
    )
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_rows(actual, [(*row, *result) for row, result in expected])


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=4) | st.just(b"\0"), st.sampled_from([1, 3, 200])),
        max_size=6,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(runs):
    text = b"".join(part * repeats for part, repeats in runs * 2)
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *expected])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize("length, shard_bytes", [(1, 2**20), (13, 2000), (26, 500)])
def test_matches_brute_force_on_repetitive_random_texts(spark, length, shard_bytes):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices(["ab", "a", "é"], k=rng.randrange(90))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=shard_bytes)


def test_matches_brute_force_on_edge_cases(spark, either_plan):
    rng = Random(1)
    at_limit, below_limit, self_repeat, split_text, long_text = (
        generate_text(rng, n_words) for n_words in (200, 200, 100, 200, 200_000)
    )
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        "xyz" * 3000,
        f"1{at_limit[:400]}2",
        f"3{at_limit[:400]}4",
        f"5{below_limit[:399]}6",
    ]
    texts += [
        f"7{below_limit[:399]}8",
        f"{self_repeat}|{self_repeat}",
        split_text[:300],
        split_text[300:600],
        split_text[:600],
        long_text,
        long_text[-450:],
    ]
    duplicate_row = 99, generate_text(rng, 100)
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            duplicate_row,
            duplicate_row,
            (99, generate_text(rng, 100)),
            (None, self_repeat),
        ],
        400,
    )


def test_high_frequency_passage_is_merged_across_shards(spark):
    rng = Random(2)
    passage = generate_text(rng, 12)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 6)} {passage * (doc_id % 3 == 0)} {generate_text(rng, 6)}",
        )
        for doc_id in range(7500)
    ]
    assert_matches_brute_force(spark, rows, 60, shard_bytes=30_000)


@pytest.mark.parametrize("shard_bytes", [2**20, 100])
def test_finds_repeats_meeting_word_or_byte_threshold(spark, shard_bytes):
    rng, length, min_words = Random(3), 26, 8
    texts = [generate_text(rng, rng.randrange(60), "a b") for _ in range(100)]
    texts += [
        " ".join(rng.choice(texts)[rng.randrange(9) :][:28] for _ in range(3))
        for _ in range(200)
    ]
    texts += ["c " * 3000, "d e " * 4, "f g " * 5, " " * 40]
    ranges_by_text = [
        [
            (start, end)
            for end in range(len(text) + 1)
            for start in range(max(end - length, 0), end)
        ]
        for text in texts
    ]
    counts = Counter(
        text[start:end]
        for text, ranges in zip(texts, ranges_by_text)
        for start, end in ranges
    )
    expected = []
    for text, ranges in zip(texts, ranges_by_text, strict=True):
        mask, word_spans = bytearray(len(text)), [
            word.span() for word in re.finditer(r"\S+", text)
        ]
        for start, end in ranges:
            if counts[text[start:end]] > 1 and (
                end - start == length or len(text[start:end].split()) >= min_words
            ):
                mask[start:end] = b"x" * (end - start)
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        word_counts = [
            sum(
                start <= word_start and word_end <= end
                for word_start, word_end in word_spans
            )
            for start, end in spans
        ]
        expected.append(
            [
                span
                for span, count in zip(spans, word_counts)
                if span[1] - span[0] >= length or count >= min_words
            ]
        )
    result_df = find_repeats(
        documents(spark, list(enumerate(texts))),
        length,
        words=min_words,
        shard_bytes=shard_bytes,
    )
    assert [
        list(map(tuple, row.spans)) for row in result_df.orderBy("doc_id").collect()
    ] == expected


@pytest.mark.parametrize(
    "words, shard_bytes", [(None, 2**20), (None, 100), (6, 100), (10, 100)]
)
def test_combined_reporting_and_removal_matches_separate_runs(
    spark, words, shard_bytes
):
    rng, length = Random(4), 26
    texts = [generate_text(rng, rng.randrange(60), "a b") for _ in range(100)]
    texts += [
        " ".join(rng.choice(texts)[rng.randrange(9) :][:28] for _ in range(3))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        "c " * 3000,
        "d e " * 4,
        "f g " * 5,
        " " * 40,
        "é" * 20,
        *["h i j k l m n o"] * 2,
    ]
    docs = documents(spark, list(enumerate(texts)))
    combined_rows = (
        find_repeats(docs, length, words=words, report_words=8, shard_bytes=shard_bytes)
        .orderBy("doc_id")
        .collect()
    )
    removal_rows, report_rows = (
        find_repeats(docs, length, words=min_words).orderBy("doc_id").collect()
        for min_words in (words, 8)
    )
    assert [(row.spans, row.kept) for row in combined_rows] == [
        (row.spans, row.kept) for row in removal_rows
    ]
    assert (
        [row.passages for row in combined_rows]
        == [row.spans for row in report_rows]
        != [row.spans for row in removal_rows]
    )


def test_query_reports_repeats_over_50_words_and_removes_those_of_at_least_400_bytes(
    spark, tmp_path
):
    rng = Random(5)
    fifty_words, short_passage, long_passage = (
        generate_text(rng, n_words) for n_words in (50, 51, 90)
    )
    assert len(short_passage) < 400 <= len(long_passage)
    cases = [(None, "", []), (unique_text := generate_text(rng, 200), unique_text, [])]
    for delimiter in "<>":
        cases.append(
            (
                f"{delimiter}{fifty_words}{delimiter}",
                f"{delimiter}{fifty_words}{delimiter}",
                [],
            )
        )
        cases.append(
            (
                f"{delimiter}{short_passage}{delimiter}",
                f"{delimiter}{short_passage}{delimiter}",
                [short_passage],
            )
        )
        cases.append(
            (f"{delimiter}{long_passage}{delimiter}", delimiter * 2, [long_passage])
        )
    cases.append(
        (
            f"{short_passage}|{long_passage}",
            f"{short_passage}|",
            [short_passage, long_passage],
        )
    )
    documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, (text, kept_text, passages) in enumerate(cases):
        size = len(text or "")
        digest = hashlib.sha256(kept_text.encode()).hexdigest()
        passage_stats = sum(map(len, passages)), len(passages), bool(passages)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_text),
                passages.count(long_passage),
                digest,
                *passage_stats,
            )
        )
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_removal_leaves_valid_utf8_and_drops_emptied_documents(spark, capsys):
    rows = list(
        enumerate(
            [
                "one ä0123456789é!",
                "two Ĥ0123456789è?",
                "a whole copy",
                "a whole copy",
                "",
                None,
            ],
            1,
        )
    )
    deduplicated_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), 10
    )
    assert_rows(
        deduplicated_df.filter("kept = 'mine'").select("doc_id", "text"),
        [(1, "one !"), (2, "two ?"), (5, ""), (6, None)],
    )
    assert capture_plan(deduplicated_df, capsys).count("ArrowEvalPython") == 1


def test_matches_brute_force_on_generated_corpus(spark, generated_tables):
    docs = read_table_rows(generated_tables, "documents")
    expected = []
    texts = [doc["text"] for doc in docs]
    passages = brute_force_passages(texts, 400, 51)
    for doc, (spans, kept_bytes), doc_passages in zip(
        docs, brute_force_repeats(texts, 400), passages, strict=True
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        passage_stats = (
            sum(end - start for start, end in doc_passages),
            len(doc_passages),
            bool(doc_passages),
        )
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                *passage_stats,
            )
        )
    assert_rows(queries.repeated_passages(spark, generated_tables), expected)
