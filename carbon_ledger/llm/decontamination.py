"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The corpus and the benchmark are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII
characters. The automaton contains every word n-gram of every item, so one scan of a text matches all of them.

A benchmark that is too large for one automaton is sharded, which costs one extra corpus scan regardless of the number
of shards. That scan selects candidate texts with a Bloom filter, and the additional automata read only those.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from carbon_ledger.llm.arrays import build_list_array
from carbon_ledger.llm.frames import ROW_KEY, attach, row_key, with_struct_fields
from carbon_ledger.llm.texts import ALPHANUMERIC, Words, map_text, valid_text
from carbon_ledger.llm.window_sieve import WindowBloomFilter
from carbon_ledger.plans.scope import alias_columns, union_by_name
from carbon_ledger.plans.scratch import materialize

_MATCHES_SCHEMA = "n_words long, hits array<long>, items array<string>, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the n-gram settings used to match them.

    Attributes:
        items: Rows of `item_id` and `fields`. Rows with the same id form one item. N-grams from a row with a null id
            still match, but report no item id.
        fields: The text columns, such as question and answer. N-grams never cross field boundaries.
        window: The n-gram size in words. A shorter text yields one n-gram; a null or wordless text yields none.
        part_bytes: The approximate maximum text size per automaton, which takes up to `40 * window` times as much
            memory in every Python worker. A larger benchmark uses one automaton per shard, with identical results.
        sieve_bytes: The maximum size of the Bloom filter that selects candidate texts for those shards. False
            positives are rare while the benchmark is no larger than this. Beyond that they increase, which adds work
            but does not change the result.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window: int = 10
    part_bytes: int = 2**20
    sieve_bytes: int = 2**26

    def parts(self) -> list[DataFrame]:
        """Hash-partition the distinct (`item_id`, `text`) rows into one or more shards."""
        texts = explode(array(*map(valid_text, self.fields)))
        df = self.items.select(
            col("item_id").cast("string"), texts.alias("text")
        ).distinct()
        total_bytes = df.select(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        ).first()[0]
        num_shards = math.ceil((total_bytes or 1) / self.part_bytes)
        return [
            df.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == i)
            for i in range(num_shards)
        ]


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark`.

    Each row is scanned independently and without truncation, so duplicate rows get identical results and empty input
    produces empty output. A null text has no words, and an empty benchmark matches nothing. Other columns pass
    through, unless they share a name with a result column.

    Returns:
        `docs` with `n_words`; `n_hit`, the number of words covered by a matching n-gram; `items`, the ids of the
        matched items, sorted as strings; `spans`, each maximal run of matched words as zero-based character offsets
        [`start`, `end`) into the original text; and `contaminated`, whether any word matched.
    """
    result_columns = {
        "n_words": col("n_words"),
        "n_hit": size("hits").cast("long"),
        "items": col("items"),
        "spans": col("spans"),
        "contaminated": size("hits") > 0,
    }
    return _scan_documents(docs.drop(*result_columns), benchmark).select(
        "doc.*", *alias_columns(result_columns)
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `find_contamination` does not flag."""
    return _scan_documents(docs, benchmark).filter("size(hits) = 0").select("doc.*")


def _scan_documents(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each row as a `doc` struct with its matches. The last shard's scan merges in the other shards' matches."""
    df = docs.select(struct("*").alias("doc"), "doc_id", "text")
    df = df.selectExpr(
        "*", "NULL::array<long> AS known_hits", "NULL::array<string> AS known_items"
    )
    *other_shards, last_shard = benchmark.parts()
    if other_shards:
        candidates = _prefilter_candidates(df.drop("doc"), other_shards, benchmark)
        matches = union_by_name(
            *(
                _materialize_matches(candidates, shard, benchmark.window)
                for shard in other_shards
            )
        )
        agg_exprs = (
            flatten(collect_set(name)).alias(f"known_{name}")
            for name in ("hits", "items")
        )
        df = attach(df, matches.groupBy(*ROW_KEY).agg(*agg_exprs), "text")
    return with_struct_fields(
        df, _build_matches_column(_broadcast_automaton(last_shard, benchmark.window))
    )


def _prefilter_candidates(
    df: DataFrame, shards: Sequence[DataFrame], benchmark: Benchmark
) -> DataFrame:
    """Materialize all rows that contain an n-gram from any of the `shards`, plus Bloom filter false positives."""
    filter_bytes = min(len(shards) * benchmark.part_bytes, benchmark.sieve_bytes)
    bloom_filter = WindowBloomFilter(np.zeros(filter_bytes, np.uint8), benchmark.window)
    for shard in shards:
        for batch in shard.toArrow().to_batches():
            bloom_filter.add(_tokenize(batch["text"]))
    # Broadcast only plain values, since executors may not have this package installed to unpickle the class.
    filter_broadcast = df.sparkSession.sparkContext.broadcast(vars(bloom_filter))

    def is_candidate(texts: pa.Array) -> pa.Array:
        return pa.array(
            WindowBloomFilter(**filter_broadcast.value).may_hold(_tokenize(texts))
        )

    candidates = materialize(df.filter(map_text("text", is_candidate, "boolean")))
    filter_broadcast.destroy()
    return candidates


def _materialize_matches(df: DataFrame, shard: DataFrame, ngram_size: int) -> DataFrame:
    """Materialize the `row_key`, `hits` and `items` of the rows that contain an n-gram from `shard`."""
    automaton = _broadcast_automaton(shard, ngram_size)
    matched_docs = with_struct_fields(df, _build_matches_column(automaton)).filter(
        "size(hits) > 0"
    )
    matches = materialize(matched_docs.select(*row_key("text"), "hits", "items"))
    automaton.destroy()
    return matches


def _broadcast_automaton(items: DataFrame, ngram_size: int) -> Broadcast:
    """Build and broadcast an automaton that maps each n-gram to its word count and item ids."""
    ids_by_ngram = defaultdict(set)
    for batch in items.toArrow().to_batches():
        words = _tokenize(batch["text"])
        text, space_offsets = _join_words(words)
        for item_id, offset, count in zip(
            batch["item_id"].to_pylist(), words.bounds[:-1], words.counts, strict=True
        ):
            length = int(min(ngram_size, count))
            for start in range(offset, offset + count - length + 1) if count else ():
                ids_by_ngram[
                    text[space_offsets[start] : space_offsets[start + length] + 1],
                    length,
                ].add(item_id)

    automaton = ahocorasick.Automaton()
    for (pattern, length), item_ids in ids_by_ngram.items():
        automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return items.sparkSession.sparkContext.broadcast(automaton)


def _build_matches_column(automaton: Broadcast) -> Column:
    known_matches = col("known_hits"), col("known_items")
    return map_text(
        "text",
        lambda *chunk: _scan_texts(automaton.value, *chunk),
        _MATCHES_SCHEMA,
        *known_matches,
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _join_words(words: Words) -> tuple[str, np.ndarray]:
    """Return all words in one string, one character per byte, with a space around each, and the spaces' offsets."""
    joined, space_offsets = words.spaced()
    return " " + joined.tobytes().decode("latin-1"), space_offsets


def _scan_texts(
    automaton: ahocorasick.Automaton,
    texts: pa.Array,
    known_hits: pa.Array,
    known_items: pa.Array,
) -> pa.Array:
    """Find the matches in each text and merge them with the matched word indices and item ids from earlier scans."""
    words = _tokenize(texts)
    text, space_offsets = _join_words(words)
    text_indices = words.owners
    is_hit = np.zeros(len(text_indices), bool)
    is_hit[
        words.bounds[known_hits.value_parent_indices().to_numpy()]
        + known_hits.flatten().to_numpy()
    ] = True
    id_sets_by_text = [
        {frozenset(known_ids or ())} for known_ids in known_items.to_pylist()
    ]
    for end_offset, (length, item_ids) in (
        automaton.iter(text) if len(automaton) else ()
    ):
        end = space_offsets.searchsorted(end_offset)
        if text_indices[end - length] == text_indices[end - 1]:
            is_hit[end - length : end] = True
            id_sets_by_text[text_indices[end - 1]].add(item_ids)

    hits = np.flatnonzero(is_hit)
    columns = {
        "n_words": words.counts,
        "hits": build_list_array(
            hits - words.bounds[text_indices[hits]], text_indices[hits], len(texts)
        ),
        "items": pa.array(
            [sorted(frozenset.union(*id_sets)) for id_sets in id_sets_by_text],
            pa.list_(pa.string()),
        ),
        "spans": _compute_hit_spans(words, hits, text_indices[hits]),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _compute_hit_spans(
    words: Words, hits: np.ndarray, text_indices: np.ndarray
) -> pa.Array:
    """Return, for each text, the character spans covered by runs of consecutive word indices in `hits`."""
    # Adding the text index creates a gap between adjacent texts, so a run never crosses a text boundary.
    is_span_start = np.diff(hits + text_indices, prepend=-2) > 1
    is_span_end = np.roll(is_span_start, -1)
    text_indices = text_indices[is_span_start]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(words.offsets[text_indices])
    byte_bounds = words.starts[hits[is_span_start]], words.ends[hits[is_span_end]]
    char_bounds = [
        to_char_offsets(byte_offsets) - text_starts for byte_offsets in byte_bounds
    ]
    return build_list_array(
        pa.StructArray.from_arrays(char_bounds, ["start", "end"]),
        text_indices,
        len(words.counts),
    )
