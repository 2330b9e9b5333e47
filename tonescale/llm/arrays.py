"""NumPy helpers for ragged arrays: groups stored contiguously in a flat array, such as the words of texts.

Groups are defined by a `lengths` array. Hashes are unsigned 64-bit integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio. It is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MAX_TALLIED_KEYS = 1 << 20


def group_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group."""
    return np.cumsum(lengths) - lengths


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all groups."""
    shifts = np.repeat(starts - group_starts(lengths), lengths)
    return shifts + np.arange(len(shifts))


def reduce_groups(
    values: np.ndarray, lengths: np.ndarray, how: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each group with the ufunc `how` (sum by default). Empty groups reduce to 0."""
    non_empty = lengths > 0
    reduced = how.reduceat(values, group_starts(lengths)[non_empty])
    result = np.zeros((len(lengths), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def group_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index into `values` of the first maximum of each non-empty group."""
    max_indices = np.flatnonzero(
        values == np.repeat(reduce_groups(values, lengths, np.maximum), lengths)
    )
    return max_indices[np.searchsorted(max_indices, group_starts(lengths)[lengths > 0])]


def distinct_in_groups(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each group's distinct values in ascending order, their counts, and the new group lengths."""
    values = values.copy()
    for start, length in zip(group_starts(lengths).tolist(), lengths.tolist()):
        values[start : start + length].sort()
    return run_length_encode_groups(values, lengths)


def run_length_encode_groups(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run-length encode each group, returning the run values, run lengths and number of runs per group."""
    starts = group_starts(lengths)
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start[starts[lengths > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    n_runs = np.diff(np.searchsorted(run_starts, starts), append=len(run_starts))
    return values[run_starts], np.diff(run_starts, append=len(values)), n_runs


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def count_keys(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial `(keys, counts)` aggregates in bounded memory. A key may appear in several of them."""
    keys, counts = [], []

    def merge_counts() -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return unique_keys, np.bincount(inverse, np.concatenate(counts)).astype(
            np.int64
        )

    for batch in batches:
        batch_keys, batch_counts = np.unique(batch, return_counts=True)
        keys.append(batch_keys)
        counts.append(batch_counts)
        if sum(map(len, keys)) > _MAX_TALLIED_KEYS:
            yield merge_counts()
            keys, counts = [], []
    if keys:
        yield merge_counts()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_groups(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each group's values."""
    return reduce_groups(
        mix64(values + concat_ranges(1, lengths).view(np.uint64) * _BASE), lengths
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of `width` values. Runtime is independent of `width`."""
    n_windows = max(0, len(values) - width + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return (sums[width:] - sums[:n_windows]) * _powers(
        pow(_BASE, -1, 1 << 64), n_windows
    )


def group_rolling_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `rolling_hashes` that do not cross a group boundary, and their count per group."""
    n_windows = np.maximum(lengths - width + 1, 0)
    return (
        rolling_hashes(values, width)[concat_ranges(group_starts(lengths), n_windows)],
        n_windows,
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per group."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
