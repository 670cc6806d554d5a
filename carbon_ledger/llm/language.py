"""Language identification by cross parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's sample. Fewer phrases mean lower cross
entropy under that language. A suffix automaton built from the sample finds the phrases in one transition per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from carbon_ledger.llm.arrays import sizes_to_offsets, enumerate_groups, sum_by_group
from carbon_ledger.llm.frames import sample_texts, with_struct_fields
from carbon_ledger.llm.texts import Words, byte_class, map_text, valid_text

UNDETERMINED = "und"

# Texts are split into passages of this size for vectorized parsing. Phrases never cross passage boundaries.
PASSAGE_BYTES = 512

_HAS_LETTER = r"\p{L}"
_LETTERS = byte_class(rb"[a-z\x80-\xFF]")
_CHUNK_BYTES = 2**22

# A phrase's encoding cost is its sample offset plus its terminating byte. Without it, a tiny sample would always win.
_LITERAL_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one suffix automaton per language.

    Attributes:
        languages: Language names in alphabetical order.
        sample_sizes: Size of each language's sample in bytes.
        automata: Each language's edges as (state, byte, next state) rows. State 0 is the initial state.
    """

    languages: list[str]
    sample_sizes: list[int]
    automata: list[np.ndarray]


def train_language_model(
    labelled: DataFrame,
    *,
    sample_docs: int = 500,
    sample_bytes: int = 2**16,
    max_languages: int = 256,
) -> LanguageModel:
    """Build an automaton for each `lang` on the executors. Rows with a null language or no letters are ignored.

    Args:
        labelled: DataFrame with `text` and `lang` columns.
        sample_docs: Maximum number of training documents per language.
        sample_bytes: Maximum size of a language's sample, which is drawn from all passages of those documents.
            Its automaton has at most three edges per byte.
        max_languages: Maximum number of languages, which bounds the broadcast size. Exceeding it raises ValueError.
    """

    def train_language(docs: pa.Table) -> pa.Table:
        passages, _ = _split_passages(docs["text"].combine_chunks())
        unique_passages = {passage.tobytes().rstrip(b"\0") for passage in passages}
        sample = b"".join(sorted(unique_passages, key=xxhash.xxh64_intdigest))[
            :sample_bytes
        ]
        edges = build_suffix_automaton(sample).tobytes()
        return pa.table(
            {"lang": docs["lang"][:1], "size": [len(sample)], "edges": [edges]}
        )

    valid_docs = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    )
    sample = sample_texts(
        valid_docs.withColumn("lang", col("lang").cast("string")), "lang", sample_docs
    )
    by_language = sample.withColumn("text", valid_text("text")).groupBy("lang")
    language_models = by_language.applyInArrow(
        train_language, "lang string, size long, edges binary"
    )
    rows = language_models.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(
            f"The labels name more than {max_languages} languages; raise max_languages if that is right."
        )
    automata = [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows]
    return LanguageModel(
        [row.lang for row in rows], [row.size for row in rows], automata
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each `text` in a single scan without a shuffle.

    Each row is classified independently and without truncation, so duplicate rows get the same result and empty input
    gives empty output. Other columns are preserved unless their names collide with an output column.

    Returns:
        `docs` with `lang_pred`, the language with the lowest phrase count after weighting by sample size (ties are
        broken alphabetically); `score`, its softmax probability over those counts; and `bits_per_byte`, the cross
        entropy. These are 'und', 0 and null when the text is null or has no letters, or when the model has no
        languages.
    """
    undetermined = expr(
        f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    automata = docs.sparkSession.sparkContext.broadcast(model.automata)
    languages = pa.array(model.languages)
    phrase_bits = np.log2(model.sample_sizes) + _LITERAL_BITS

    def predict_batch(texts: pa.Array) -> pa.Array:
        phrase_counts, lengths = count_phrases(texts, automata.value)
        bits = phrase_counts * phrase_bits
        min_bits = bits.min(axis=1)
        score = 1 / np.exp((min_bits[:, None] - bits) / phrase_bits.max()).sum(axis=1)
        columns = (
            languages.take(bits.argmin(axis=1)),
            score,
            min_bits / np.maximum(lengths, 1),
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    prediction = map_text(
        "text",
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(
        docs, when(col("text").rlike(_HAS_LETTER), prediction).otherwise(undetermined)
    )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton whose paths from state 0 are the substrings of `sample`."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][byte]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, transitions in enumerate(edges)
        for byte, target in transitions.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    texts: pa.Array, automata: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase count for each text and automaton, and the number of bytes parsed per text."""
    passages, offsets = _split_passages(texts)
    lengths = np.count_nonzero(passages, axis=1)
    byte_matrix = np.ascontiguousarray(passages.T)
    # Samples never contain a zero byte, so each padding byte counts as one phrase and must be subtracted.
    phrase_counts = np.column_stack(
        [
            _count_longest_matches(byte_matrix, edges) - (PASSAGE_BYTES - lengths)
            for edges in automata
        ]
    )
    return sum_by_group(phrase_counts, offsets), sum_by_group(lengths, offsets)


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words of `texts` in zero-padded rows of `PASSAGE_BYTES`, and each text's row offsets."""
    words = Words.split(pc.utf8_lower(texts), _LETTERS)
    word_bytes, word_offsets = words.spaced()
    lengths = np.diff(word_offsets[words.bounds])
    passage_counts = -(-lengths // PASSAGE_BYTES)
    text_indices, positions = enumerate_groups(passage_counts)
    passages = np.zeros((len(text_indices), PASSAGE_BYTES), np.uint8)
    passages[
        np.arange(PASSAGE_BYTES)
        < (lengths[text_indices] - positions * PASSAGE_BYTES)[:, None]
    ] = word_bytes
    return passages, sizes_to_offsets(passage_counts)


def _count_longest_matches(byte_matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count the greedy longest matches in each column of `byte_matrix`."""
    sources, symbols, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = len(alphabet) + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[alphabet] = np.arange(1, width)

    # Each entry is the next state's row offset, negated if the match ends and the byte starts a new phrase.
    restart_row = np.zeros(width, np.int32)
    restart_row[byte_to_column[symbols[sources == 0]]] = -width * targets[sources == 0]
    transitions = np.tile(restart_row, targets.max(initial=0) + 1)
    transitions[width * sources + byte_to_column[symbols]] = width * targets
    transitions[:width] = restart_row

    state, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
    for byte_row in byte_matrix:
        state = transitions.take(np.abs(state) + byte_to_column.take(byte_row))
        phrase_counts += state <= 0
    return phrase_counts
