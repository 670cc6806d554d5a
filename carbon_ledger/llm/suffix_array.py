"""Suffix array and longest common prefix (LCP) array construction for a single text shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from carbon_ledger.llm.arrays import is_run_start

# A suffix's rank, sort key and position are packed into one 64-bit integer, which sorts several times faster than rows.
_FIELD_BITS = 21
MAX_INPUT_BYTES = 2**_FIELD_BITS - 1

_LANE_BYTES = 128
_COMPARED_BYTES = (8, 64, 512)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order, for an input of at most `MAX_INPUT_BYTES` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes with the same
    first h bytes form a group and share a rank. Each pass sorts the unresolved groups by the rank of the suffix h bytes
    ahead, which doubles h. Singleton groups are skipped in all later passes.
    """
    size = len(data)
    if size > MAX_INPUT_BYTES:
        raise ValueError(f"A shard may have {MAX_INPUT_BYTES} bytes, not {size}.")
    keys, prefix_length = _pack_prefixes(data)
    order, unsorted = np.arange(size), np.arange(size)
    # A group's rank is the 1-based position of its first member. The empty suffix has rank 0 and sorts first.
    ranks = np.zeros(size + 1, np.int32)
    while len(unsorted):
        entries = np.sort(keys << _FIELD_BITS | order[unsorted])
        order[unsorted] = suffixes = entries & MAX_INPUT_BYTES
        is_group_start = is_run_start(entries >> _FIELD_BITS)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (unsorted + 1) * is_group_start
        )
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted[tied_idx]
        keys = (
            new_ranks[tied_idx] << _FIELD_BITS
            | ranks[suffixes[tied_idx] + prefix_length]
        )
        prefix_length *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in `order` and its predecessor.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to the next,
    so comparison resumes at that offset. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    predecessors = np.empty(size, np.int32)
    predecessors[order] = np.concatenate([[size], order])[:-1]
    # Pad with a non-byte sentinel. Two suffixes reach it at different offsets, which ends the comparison.
    padded = np.concatenate([data, np.full(_COMPARED_BYTES[-1], -1, np.int16)])
    block_views = [sliding_window_view(padded, width) for width in _COMPARED_BYTES]

    lcp = np.zeros(size, np.int32)
    for step in range(min(_LANE_BYTES, size)):
        suffixes = np.arange(step, size, _LANE_BYTES)
        prev_suffixes = predecessors[step::_LANE_BYTES]
        match_lengths = np.maximum(lcp[suffixes - 1] - 1, 0)
        active = np.flatnonzero(
            padded[suffixes + match_lengths] == padded[prev_suffixes + match_lengths]
        )
        iteration = 0
        while len(active):
            blocks = block_views[min(iteration, len(block_views) - 1)]
            is_mismatch = (
                blocks[suffixes[active] + match_lengths[active]]
                != blocks[prev_suffixes[active] + match_lengths[active]]
            )
            first_mismatch = is_mismatch.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
            match_lengths[active] += np.where(
                is_full_match, blocks.shape[1], first_mismatch
            )
            active = active[is_full_match]
            iteration = iteration + 1
        lcp[step::_LANE_BYTES] = match_lengths
    return lcp[order]


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit into a sort key, and return the keys and the prefix length."""
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits_per_symbol = max(int(byte_to_symbol[-1]).bit_length(), 1)
    prefix_length = 2 * _FIELD_BITS // bits_per_symbol
    symbols = np.concatenate([byte_to_symbol[data], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= symbols[offset : offset + len(data)]
    return keys, prefix_length
