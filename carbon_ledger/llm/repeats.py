"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A *window* is the shortest substring starting at a given position that has `length` bytes or, if set, `words` words. Its
end depends only on its content, so all copies of a passage produce the same windows. The algorithm has four stages:

1. Assign each window an *anchor* (minimizer): the minimum hash of its fixed-width substrings. Equal windows have equal
   anchors. Adjacent windows usually share an anchor and are grouped into a *segment*. A segment whose anchor occurs
   only once cannot contain a duplicate and is pruned before its bytes are shuffled.
2. Sort the remaining segments by anchor and split them into shards. Each shard's suffix array and longest common prefix
   (LCP) array identify equal windows and, since a window may end at the first byte of a word, how far the match extends
   into that word.
3. Handle anchors that span multiple shards, as frequent anchors must. Each shard emits its distinct windows for the
   anchor as a sorted run of 128-bit digests, and the runs are merged using binary search.
4. Join the duplicate windows back to their documents and remove them.

There is no all-pairs comparison of shards, so the cost is linear in the corpus size.

Report-only duplicates use a second window *kind*. Both kinds share segments and suffix arrays: equal windows of the
longer kind start with equal windows of the shorter kind, so the shorter kind's anchors work for both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from carbon_ledger.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunk_slices,
    sliding_uint64,
    enumerate_groups,
    mix64,
    is_run_start,
)
from carbon_ledger.llm.frames import ROW_KEY, attach, row_key
from carbon_ledger.llm.suffix_array import (
    MAX_INPUT_BYTES,
    build_lcp_array,
    build_suffix_array,
)
from carbon_ledger.llm.texts import ALPHANUMERIC, NOT_SPACE, byte_lengths, flatten_bytes
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup

# Number of windows per anchor computation, chosen so that the working arrays fit in the CPU cache.
_HASH_BATCH_WINDOWS = 2**15

# Maximum windows per segment. The cap is needed because the anchor never changes in periodic text.
_SEGMENT_WINDOWS = 1024

# Target segments per search partition and per merge partition when splitting a skewed anchor.
_SEARCHED_PIECES, _MERGED_PIECES = 1000, 100

_SPAN_SCHEMA = "_id long, _content long, start long, end long"
_SHARD_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, part long, run binary, kind byte"

# A sorted-run entry: a window's digest and location. `start` is `_RESOLVED` if the window is a known duplicate.
_RUN_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S16"),
        ("_id", "<i8"),
        ("_content", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
    ]
)
_RESOLVED = -1


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    *,
    words: int | None = None,
    report_words: int | None = None,
    whole_characters: bool = False,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Find the byte spans of each `text` covered by a `length`-byte substring that also occurs elsewhere.

    All occurrences count, including overlapping ones and those within the same text. Matches never cross document
    boundaries. Duplicate rows count as duplicate texts, null text is treated as empty, and IDs may be null. Empty input
    produces empty output. Other columns pass through unless their names collide with an output column.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        length: Minimum duplicate length, in UTF-8 bytes.
        words: Also match shorter duplicates with at least this many words, delimited by ASCII whitespace. Spans that
            reach this count only by including partial words at their boundaries are ignored.
        report_words: Add a `passages` column with the spans this value of `words` would match, without removing them.
        whole_characters: Expand spans to character boundaries so that the remaining text is valid UTF-8.
        shard_bytes: Maximum bytes per suffix array. Affects performance only.

    Returns:
        `docs` with `spans`, the maximal duplicate byte ranges as zero-based [`start`, `end`) offsets, and `kept`, the
        remaining bytes.
    """
    if (
        not 0 < length <= MAX_INPUT_BYTES - _SEGMENT_WINDOWS
        or shard_bytes > MAX_INPUT_BYTES
    ):
        raise ValueError(
            f"The length must be positive, and a shard can hold at most {MAX_INPUT_BYTES} bytes."
        )
    if any(count is not None and count < 2 for count in (words, report_words)):
        raise ValueError("A repeat must have at least 2 words.")
    word_thresholds = (
        {"spans": words, "passages": report_words} if report_words else {"spans": words}
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    kinds = [_Window(length, count) for count in word_thresholds.values()]
    texts_df = docs.select(*row_key("text"), text_bytes.alias("data")).filter(
        F.length("data") >= _get_anchor_window(kinds).shortest
    )
    spans_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _repeated_ranges(
            _build_candidate_segments(texts_df, kinds), kinds, shard_bytes
        ),
    )

    @arrow_udf("spans array<array<struct<start: long, end: long>>>, kept binary")
    def remove_spans_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        results = (
            (
                _remove_spans(text.as_py(), doc_ranges.values, kinds, whole_characters)
                if doc_ranges.is_valid
                else None
            )
            for text, doc_ranges in zip(texts, ranges, strict=True)
        )
        return pa.array(
            results,
            pa.struct({"spans": pa.list_(pa.list_(span_type)), "kept": pa.binary()}),
        )

    result = remove_spans_udf(when(col("spans").isNotNull(), text_bytes), "spans")
    span_columns = {
        name: coalesce(result["spans"][kind], array())
        for kind, name in enumerate(word_thresholds)
    }
    return attach(docs, spans_df, "text").withColumns(
        {**span_columns, "kept": coalesce(result["kept"], text_bytes)}
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, *, words: int | None = None
) -> DataFrame:
    """Remove all characters from `text` that overlap a span found by `find_repeats`.

    Documents whose text is removed entirely are dropped. Null or empty input texts and other columns are unchanged.
    """
    packed_df = docs.select(struct("*").alias("doc"), "doc_id", "text")
    annotated_df = find_repeats(packed_df, length, words=words, whole_characters=True)
    is_unchanged = size("spans") == 0
    deduplicated_text = when(is_unchanged, col("text")).otherwise(
        col("kept").cast("string")
    )
    # Drop rows with a generator instead of a filter so that Spark does not evaluate the UDF twice.
    output_rows = when(
        is_unchanged | (F.length("kept") > 0),
        array(col("doc").withField("text", deduplicated_text)),
    )
    return annotated_df.select(inline(output_rows))


@dataclass(frozen=True)
class _Window:
    """Minimum size of a duplicate: `length` bytes or, if set, `words` words."""

    length: int
    words: int | None

    @property
    def shortest(self) -> int:
        """Minimum window size in bytes, assuming single-letter words."""
        return min(self.length, 2 * self.words - 1) if self.words else self.length

    def ends(self, data: np.ndarray) -> np.ndarray:
        """Return the end offset of the window at each position, in ascending order. Trailing windows overrun `data`."""
        ends = np.arange(self.length, self.length + len(data))
        if self.words:
            is_word_byte = np.frombuffer(data.tobytes().translate(NOT_SPACE), bool)
            word_starts, word_ends = (
                np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            last_word_starts = word_starts[self.words - 1 :]
            word_window_ends = (last_word_starts + 1).repeat(
                np.diff(word_ends[: len(last_word_starts)], prepend=0)
            )
            ends[: len(word_window_ends)] = np.minimum(
                ends[: len(word_window_ends)], word_window_ends
            )
        return ends

    @staticmethod
    def reaches(ends: np.ndarray) -> np.ndarray:
        """Return the furthest offset that each window's match can extend to without containing the next window."""
        return np.maximum(ends, np.roll(ends, -1) - 1)

    def is_filled(self, data: bytes, start: int, end: int) -> bool:
        """Check whether a span meets the minimum size, not counting words whose letters or digits extend past it."""
        if end - start >= self.length:
            return True
        boundaries = [
            (inner, outer)
            for inner, outer in ((start, start - 1), (end - 1, end))
            if 0 <= outer < len(data)
        ]
        num_partial_words = sum(
            NOT_SPACE[data[inner]] & ALPHANUMERIC[data[outer]]
            for inner, outer in boundaries
        )
        return len(data[start:end].split()) - num_partial_words >= self.words


def _get_anchor_window(kinds: Sequence[_Window]) -> _Window:
    """Return the window kind used to compute anchors, which is the shortest at every position."""
    return min(kinds, key=lambda window: window.shortest)


def _build_candidate_segments(
    texts_df: DataFrame, kinds: Sequence[_Window]
) -> DataFrame:
    """Return the segments that may contain a duplicate.

    Each row has the document key, `start`, `windows`, `data`, `anchor` and `pieces` (the anchor's segment count).
    """
    schema = "_id long, _content long, anchor long, start long, end long, windows short, recurs boolean"
    segments_df = materialize(
        texts_df.mapInArrow(partial(_split_into_segments, kinds=kinds), schema)
    )
    anchors_df = segments_df.groupBy("anchor").agg(
        F.count("*").alias("pieces"), F.max("recurs").alias("recurs")
    )
    anchors_df = materialize(anchors_df.filter("pieces > 1 OR recurs").drop("recurs"))
    key_counts_df = anchors_df.withColumnRenamed("pieces", "left_rows")
    candidates_df = balanced_join(
        segments_df,
        anchors_df,
        ["anchor"],
        left_id=[*ROW_KEY, "start"],
        sizes=key_counts_df,
    )
    segment_struct = struct("anchor", "pieces", "start", "end", "windows")
    candidates_df = candidates_df.groupBy(*ROW_KEY).agg(
        collect_set(segment_struct).alias("places")
    )
    schema = "_id long, _content long, anchor long, pieces long, start long, windows short, data binary"
    return texts_df.join(candidates_df, ROW_KEY).mapInArrow(
        _extract_segment_data, schema
    )


def _repeated_ranges(
    pieces: DataFrame, kinds: Sequence[_Window], shard_bytes: int
) -> DataFrame:
    """Return `spans`, the unordered byte ranges covered by duplicate windows, for each document that has any."""
    salt = pmod(xxhash64(*ROW_KEY, "start"), ceil(col("pieces") / _SEARCHED_PIECES))
    sorted_df = pieces.repartition("anchor", salt).sortWithinPartitions("anchor")
    shard_results_df = sorted_df.mapInArrow(
        partial(_search_shards, kinds=kinds, shard_bytes=shard_bytes),
        _SHARD_RESULT_SCHEMA,
    )
    shard_results_df = materialize(shard_results_df)

    def merge_group_runs(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            np.frombuffer(run, _RUN_ENTRY_DTYPE)
            for batch in batches
            for run in batch["run"].to_pylist()
        )
        entries = _merge_runs(runs)
        keys = {name: entries[name].copy() for name in ROW_KEY}
        start = entries["start"].astype(np.int64)
        kind = pa.repeat(group_key[0], len(entries))
        yield pa.record_batch(
            {**keys, "start": start, "end": start + entries["size"], "kind": kind}
        )

    runs_df = shard_results_df.filter("run IS NOT NULL").select(
        "kind", "anchor", "part", "run"
    )
    cross_shard_df = runs_df.groupBy("kind", "anchor", "part").applyInArrow(
        merge_group_runs, f"{_SPAN_SCHEMA}, kind byte"
    )
    spans_df = (
        shard_results_df.filter("run IS NULL")
        .select(*cross_shard_df.columns)
        .union(cross_shard_df)
    )
    return spans_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("kind", "start", "end")).alias("spans")
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], kinds: Sequence[_Window]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. `recurs` flags those that contain their anchor more than once and may self-match."""
    window = _get_anchor_window(kinds)
    for batch in batches:
        for chunk in iter_chunk_slices(byte_lengths(batch["data"]), 2**20):
            data, offsets = flatten_bytes(batch["data"][chunk])
            ends_by_kind = {kind: kind.ends(data) for kind in kinds}
            ends, padded = ends_by_kind[window], np.pad(data, (0, window.length))
            block_starts = range(0, len(data), _HASH_BATCH_WINDOWS)
            block_results = (
                _compute_anchors(
                    padded[pos:], ends[pos : pos + _HASH_BATCH_WINDOWS] - pos, window
                )
                for pos in block_starts
            )
            anchors, is_leading = map(np.concatenate, zip(*block_results))

            is_boundary = is_run_start(anchors)
            is_boundary[offsets[:-1]] = True
            starts = np.flatnonzero(is_boundary)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], len(anchors)),
                np.searchsorted(ends, offsets[1:], "right")[text_idx],
            )
            run_idx, split_idx = enumerate_groups(
                -(-np.maximum(stops - starts, 0) // _SEGMENT_WINDOWS)
            )
            text_idx, starts = (
                text_idx[run_idx],
                starts[run_idx] + split_idx * _SEGMENT_WINDOWS,
            )
            last_windows = np.minimum(stops[run_idx], starts + _SEGMENT_WINDOWS) - 1
            max_ends = np.max(
                [
                    window.reaches(kind_ends)[last_windows]
                    for kind_ends in ends_by_kind.values()
                ],
                axis=0,
            )

            # If a window starts with its anchor and the next window has the same anchor, the anchor must occur again.
            leading_positions = np.flatnonzero(is_leading)
            columns = {name: batch[name][chunk].take(text_idx) for name in ROW_KEY}
            columns["anchor"] = anchors[starts].view(np.int64)
            columns["start"] = starts - offsets[text_idx]
            columns["end"] = (
                np.minimum(max_ends, offsets[text_idx + 1]) - offsets[text_idx]
            )
            columns["windows"] = (last_windows - starts + 1).astype(np.int16)
            columns["recurs"] = np.searchsorted(
                leading_positions, last_windows
            ) > np.searchsorted(leading_positions, starts)
            yield pa.record_batch(columns)


def _compute_anchors(
    data: np.ndarray, ends: np.ndarray, window: _Window
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors of the first `len(ends)` windows and whether each is the hash of its window's prefix."""
    # Even the shortest window must contain many substrings, or adjacent windows would rarely share an anchor.
    data = data[: ends[-1]]
    width = max(min(window.length, 2 * window.shortest) // 3, 1)
    hashes, hashed_bytes = (
        (sliding_uint64(data)[:-7], 8) if width >= 8 else (data.astype(np.uint64), 1)
    )
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        hashed_bytes = hashed_bytes + step
    range_min = hashes = mix64(hashes)
    substring_counts = ends - np.arange(len(ends)) - width + 1
    anchors = np.empty(len(ends), np.uint64)
    min_count = substring_counts.min()
    # `range_min` is the minimum of `count` consecutive hashes. Two such ranges, one from each end, cover a window.
    for count in (
        2**power for power in range(int(substring_counts.max()).bit_length())
    ):
        if min_count < 2 * count:
            idx = np.flatnonzero(
                (count <= substring_counts) & (substring_counts < 2 * count)
            )
            anchors[idx] = np.minimum(
                range_min[idx], range_min[idx + substring_counts[idx] - count]
            )
        range_min = np.minimum(range_min[:-count], range_min[count:])
    return anchors, anchors == hashes[: len(anchors)]


def _extract_segment_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        text_idx = batch["places"].value_parent_indices().to_numpy()
        anchors, segment_counts, starts, ends, window_counts = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        for chunk in iter_chunk_slices(ends - starts, 2**22):
            ranges = zip(
                (offsets[text_idx[chunk]] + starts[chunk]).tolist(),
                (offsets[text_idx[chunk]] + ends[chunk]).tolist(),
            )
            segment_data = pa.array(
                [data[start:end].tobytes() for start, end in ranges], pa.binary()
            )
            keys = {name: batch[name].take(text_idx[chunk]) for name in ROW_KEY}
            metadata = {
                "anchor": anchors[chunk],
                "pieces": segment_counts[chunk],
                "start": starts[chunk],
                "windows": window_counts[chunk],
            }
            yield pa.record_batch({**keys, **metadata, "data": segment_data})


def _search_shards(
    batches: Iterator[pa.RecordBatch], kinds: Sequence[_Window], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield within-shard duplicate ranges and sorted runs for the cross-shard merge, for each window `kind`."""
    for batch in batches:
        for chunk in iter_chunk_slices(byte_lengths(batch["data"]), shard_bytes):
            shard = _Shard(batch[chunk])
            for kind, window in enumerate(kinds):
                results = shard.search(window)
                yield from results.append_column(
                    "kind", [np.full(len(results), kind, np.int8)]
                ).to_batches()


class _Shard:
    """Segments indexed by a single suffix array. Identical segments are indexed once, with an occurrence count."""

    def __init__(self, pieces: pa.RecordBatch) -> None:
        self.pieces = pieces
        encoded = pieces["data"].dictionary_encode()
        self.copy_of = encoded.indices.to_numpy()
        _, self.first_rows = np.unique(self.copy_of, return_index=True)
        self.data, self.offsets = flatten_bytes(encoded.dictionary)
        self.order = build_suffix_array(self.data)
        self.shared = build_lcp_array(self.data, self.order)

        # Suffixes too close to the end of their segment to start a window get an occurrence count of zero.
        window_counts = self._column("windows")[self.first_rows]
        counts = np.column_stack(
            [np.bincount(self.copy_of), np.zeros_like(window_counts)]
        ).astype(np.int32)
        self.occurrences = counts.ravel().repeat(
            np.column_stack(
                [window_counts, np.diff(self.offsets) - window_counts]
            ).ravel()
        )

    def search(self, window: _Window) -> pa.Table:
        """Return the duplicate ranges and sorted runs for one window kind."""
        match_lengths, distinct_windows = self._match(window)
        tables = [
            self._repeated_ranges(match_lengths),
            self._runs(match_lengths, distinct_windows),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _match(self, window: _Window) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the match length at each position (0 if no duplicate window starts there) and the distinct windows."""
        order = self.order
        positions = np.arange(len(self.data))
        ends = window.ends(self.data)
        segment_ends = self.offsets[1:].repeat(np.diff(self.offsets))
        max_ends = np.minimum(window.reaches(ends), segment_ends)
        # Near the end of a text, there may only be room for the shorter window kind.
        occurrences = self.occurrences * (ends <= segment_ends)

        sizes = (ends - positions).astype(np.int32)[order]
        limits = np.where(occurrences > 0, max_ends - positions, 0).astype(np.int32)[
            order
        ]
        lcp = self.shared.clip(max=window.length)
        lcp[lcp < sizes] = 0
        backward_match = _longest_match(lcp, limits)
        forward_match = _longest_match(np.roll(lcp, -1)[::-1], limits[::-1])[::-1]
        match_lengths = np.zeros(len(self.data), np.int32)
        match_lengths[order] = np.where(
            occurrences[order] > 1, limits, np.maximum(backward_match, forward_match)
        )

        # Select the windows that are not a prefix of any preceding suffix, with their minimum and maximum sizes.
        is_new = backward_match < limits
        return match_lengths, (
            order[is_new],
            np.maximum(sizes, backward_match + 1)[is_new],
            limits[is_new],
        )

    def _repeated_ranges(self, match_lengths: np.ndarray) -> pa.Table:
        """Return the document byte ranges covered by windows that occur more than once in this shard."""
        is_duplicate = match_lengths > 0
        is_boundary = is_run_start(is_duplicate)
        is_boundary[self.offsets[:-1]] = True
        starts = np.flatnonzero(is_duplicate & is_boundary)
        last_windows = np.flatnonzero(is_duplicate & np.roll(is_boundary, -1))
        ends = last_windows + match_lengths[last_windows]
        range_offsets = np.searchsorted(starts, self.offsets)
        row_idx, local_idx = enumerate_groups(np.diff(range_offsets)[self.copy_of])
        range_idx = range_offsets[self.copy_of[row_idx]] + local_idx
        shift = self._column("start")[row_idx] - self.offsets[self.copy_of[row_idx]]
        keys = {name: self._column(name)[row_idx] for name in ROW_KEY}
        return pa.table(
            {**keys, "start": starts[range_idx] + shift, "end": ends[range_idx] + shift}
        )

    def _runs(
        self, match_lengths: np.ndarray, distinct_windows: tuple[np.ndarray, ...]
    ) -> pa.Table:
        """Build a sorted run of distinct windows for each merge partition of each anchor that spans multiple shards."""
        anchors = self._column("anchor")
        global_counts = self._column("pieces")
        _, anchor_idx, local_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_cross_shard = (local_counts[anchor_idx] < global_counts)[
            self.first_rows
        ].repeat(np.diff(self.offsets))
        positions, min_sizes, max_sizes = (
            values[is_cross_shard[distinct_windows[0]]] for values in distinct_windows
        )
        window_idx, extra_bytes = enumerate_groups(max_sizes - min_sizes + 1)
        positions = positions[window_idx]
        sizes = min_sizes[window_idx] + extra_bytes
        segment_idx = np.searchsorted(self.offsets, positions, "right") - 1
        row_idx = self.first_rows[segment_idx]

        data = self.data.tobytes()
        ranges = zip(positions.tolist(), (positions + sizes).tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(data[start:end]) for start, end in ranges]
        )
        entries = np.empty(len(positions), _RUN_ENTRY_DTYPE)
        entries["digest"], entries["size"] = np.frombuffer(digests, "S16"), sizes
        doc_positions = (
            self._column("start")[row_idx] + positions - self.offsets[segment_idx]
        )
        entries["start"] = np.where(
            sizes <= match_lengths[positions], _RESOLVED, doc_positions
        )
        for name in ROW_KEY:
            entries[name] = self._column(name)[row_idx]

        partition_ids = np.frombuffer(digests, "<i8")[1::2] % -(
            -global_counts[row_idx] // _MERGED_PIECES
        )
        order = np.lexsort([entries["digest"], partition_ids, anchors[row_idx]])
        entries, partition_ids, anchors = (
            entries[order],
            partition_ids[order],
            anchors[row_idx[order]],
        )
        run_starts = np.flatnonzero(is_run_start(anchors) | is_run_start(partition_ids))
        runs = pa.array(
            [run.tobytes() for run in np.split(entries, run_starts)[1:]], pa.binary()
        )
        return pa.table(
            {
                "anchor": anchors[run_starts],
                "part": partition_ids[run_starts],
                "run": runs,
            }
        )

    def _column(self, name: str) -> np.ndarray:
        return self.pieces[name].to_numpy()


def _longest_match(lcp: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the length of each sorted suffix's longest match with any preceding one, capped by the `limits` of both.

    `lcp` holds each suffix's common prefix length with its predecessor. Each pass doubles the lookback distance.
    """
    longest = np.minimum(lcp, np.roll(limits, 1))
    lcp = lcp.copy()
    step = 1
    while (lcp > longest).any():
        longest[step:] = np.maximum(
            longest[step:], np.minimum(lcp[step:], longest[:-step])
        )
        lcp[step:] = np.minimum(lcp[step:], lcp[:-step])
        step *= 2
    return np.minimum(longest, limits)


def _merge_runs(runs: Iterator[np.ndarray]) -> np.ndarray:
    """Return unresolved entries whose digest appears in multiple runs. Similarly sized runs are merged on arrival."""
    run_stack = []
    duplicates = [np.empty(0, _RUN_ENTRY_DTYPE)]

    def merge_last_two() -> None:
        incoming = run_stack.pop()
        run = run_stack.pop().copy()
        insert_idx = np.searchsorted(run["digest"], incoming["digest"])
        is_match = (
            run["digest"][insert_idx.clip(max=len(run) - 1)] == incoming["digest"]
        )
        matches = np.concatenate([run[insert_idx[is_match]], incoming[is_match]])
        duplicates.append(matches[matches["start"] != _RESOLVED])
        run["start"][insert_idx[is_match]] = _RESOLVED
        run_stack.append(np.insert(run, insert_idx[~is_match], incoming[~is_match]))

    for run in runs:
        run_stack.append(run)
        while len(run_stack) > 1 and len(run_stack[-2]) <= 2 * len(run_stack[-1]):
            merge_last_two()
    while len(run_stack) > 1:
        merge_last_two()
    return np.concatenate(duplicates)


def _remove_spans(
    data: bytes,
    ranges: pa.StructArray,
    kinds: Sequence[_Window],
    whole_characters: bool,
) -> dict:
    """Return the merged `spans` of each window kind and `kept`, the bytes outside the first kind's spans."""
    ranges_by_kind = [[] for _ in kinds]
    for kind, start, end in zip(
        *(field.to_numpy().tolist() for field in ranges.flatten())
    ):
        ranges_by_kind[kind].append((start, end))
    boundaries = [
        _merge_span_boundaries(data, kind_ranges, window, whole_characters)
        for kind_ranges, window in zip(ranges_by_kind, kinds, strict=True)
    ]
    remaining_bytes = b"".join(
        data[start:end] for start, end in zip(boundaries[0][::2], boundaries[0][1::2])
    )
    return {
        "spans": [list(zip(offsets[1::2], offsets[2::2])) for offsets in boundaries],
        "kept": remaining_bytes,
    }


def _merge_span_boundaries(
    data: bytes, ranges: list[tuple[int, int]], window: _Window, whole_characters: bool
) -> list[int]:
    """Merge overlapping or adjacent ranges and drop those below the window's minimum size.

    Returns:
        The span boundaries as a flat list: `[0, start, end, ..., len(data)]`.
    """
    merged, boundaries = [], [0]
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in (span for span in merged if window.is_filled(data, *span)):
        while whole_characters and start > 0 and data[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        if len(boundaries) > 1 and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    return [*boundaries, len(data)]
