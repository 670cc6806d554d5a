"""Small NumPy and Arrow building blocks for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of `data`, the next eight bytes as one little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups, the number of its group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def sum_by_group(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each of the consecutive groups of rows that make up `values`; 0 for an empty group."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def iter_chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes stay within `budget`. An item that is larger stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """`count` lists, each with the values whose ascending `owners` name it."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def find_hashes(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of those `hashes` that occur in the ascending array `known`, and their positions there."""
    # Most hashes are not known, and their low bits tell so much sooner than a binary search.
    low_bits = np.uint64(2**20 - 1)
    is_possible = np.zeros(2**20, bool)
    is_possible[known & low_bits] = True
    asked = np.flatnonzero(is_possible[(hashes & low_bits).view(np.int64)])
    at = np.searchsorted(known, hashes[asked]).clip(max=len(known) - 1)
    is_found = known[at] == hashes[asked]
    return asked[is_found], at[is_found]
