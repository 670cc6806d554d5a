"""Vectorized tokenization and word hashing that avoid creating a Python object per word."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from carbon_ledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    iter_chunk_slices,
    sliding_uint64,
    enumerate_groups,
    sum_by_group,
    mix64,
)

# Keep chunks small, as intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**19

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# All non-ASCII characters are treated as word characters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as ranges in a single UTF-8 byte array.

    Attributes:
        data: Concatenated texts, each followed by a newline.
        offsets: Start offset of each text in `data`, followed by the end offset of the last text.
        starts: Start offset of each word in `data`.
        ends: End offset of each word in `data`.
        bounds: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Tokenize `texts` into maximal runs of `word_bytes`, a `byte_class` table. `texts` must not contain nulls."""
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data, offsets = flatten_bytes(lines)
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate all words, each followed by one space, and return the bytes and word offsets."""
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[self.starts] = is_boundary[self.ends] = True
        is_word_byte = np.logical_xor.accumulate(is_boundary)
        normalized = np.where(is_word_byte, self.data, np.uint8(ord(" ")))[
            is_word_byte | is_boundary
        ]
        return normalized, sizes_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_idx, block_idx = enumerate_groups(block_counts)
        values = sliding_uint64(self.data)[self.starts[word_idx] + 8 * block_idx]
        values &= _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
        return sum_by_group(
            mix64(values + (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(block_counts),
        )

    def gram_hashes(
        self, patterns: Sequence[Sequence[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every n-gram occurrence.

        Args:
            patterns: Relative word offsets for each n-gram type: (0, 1) is a bigram, and (0, 2) skips one word.
        """
        word_hashes, text_idx = self.hashes(), self.owners
        all_text_idx, all_hashes = [], []
        for pattern in patterns:
            count = max(len(word_hashes) - pattern[-1], 0)
            hashes = word_hashes[:count]
            for offset in pattern[1:]:
                hashes = mix64(
                    (hashes + np.uint64(offset)) * GOLDEN_RATIO_64
                    + word_hashes[offset : offset + count]
                )
            is_same_text = text_idx[:count] == text_idx[pattern[-1] :]
            all_text_idx.append(text_idx[:count][is_same_text])
            all_hashes.append(hashes[is_same_text])
        return np.concatenate(all_text_idx), np.concatenate(all_hashes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `values`, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each element of `values`, which must not contain nulls."""
    return pc.binary_length(values).to_numpy()


def valid_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts, so memory usage scales with the longest text, not the batch size."""
    return (
        texts[chunk] for chunk in iter_chunk_slices(byte_lengths(texts), chunk_bytes)
    )


def map_text(
    text: str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of `valid_text(text)` and `extra_cols`, producing one value per text."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(byte_lengths(columns[0]), chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(process_batch, return_type)(valid_text(text), *extra_cols)
