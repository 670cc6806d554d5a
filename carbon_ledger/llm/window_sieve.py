"""Bloom filter over sliding word windows (n-grams), used to cheaply rule out texts with no matching window."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from carbon_ledger.llm.arrays import GOLDEN_RATIO_64, mix64
from carbon_ledger.llm.texts import Words

_NUM_PROBES = 8


@dataclass(frozen=True)
class WindowBloomFilter:
    """Fixed-size Bloom filter of word windows. It has no false negatives; false positives increase as it fills.

    Attributes:
        bits: The bit array, stored as zero-initialized bytes.
        window: Window size in words. A shorter text is treated as a single window.
        lengths: Distinct lengths, in words, of the windows added so far.
    """

    bits: np.ndarray
    window: int
    lengths: set[int] = field(default_factory=set)

    def add(self, words: Words) -> None:
        """Add every window of each text to the filter."""
        lengths = np.minimum(words.counts, self.window)
        self.lengths.update(lengths.tolist())
        for length, row_indices, hashes in self._runs(words):
            hashes = hashes[lengths[row_indices] == length]
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(self.bits, *self._place(hashes, probe))

    def may_hold(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a window in the filter."""
        is_candidate = np.zeros(len(words.counts), bool)
        for _, row_indices, hashes in self._runs(words):
            for probe in range(_NUM_PROBES):
                byte_indices, bit_masks = self._place(hashes, probe)
                is_set = self.bits[byte_indices] & bit_masks != 0
                row_indices = row_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[row_indices] = True
        return is_candidate

    def _runs(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window length in the filter with the row indices and hashes of all n-grams of that length."""
        word_hashes = words.hashes()
        row_indices = words.owners
        hashes = word_hashes
        for length in range(1, self.window + 1):
            if length in self.lengths:
                end_rows = row_indices[length - 1 :]
                is_same_row = row_indices[: len(end_rows)] == end_rows
                yield length, end_rows[is_same_row], hashes[is_same_row]
            hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:])

    def _place(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = mix64(hashes + np.uint64(probe))
        return (probe_hashes >> 3).view(np.int64) % len(self.bits), np.uint8(1) << (
            probe_hashes & 7
        ).astype(np.uint8)
