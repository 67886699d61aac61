"""Range, run and hashing utilities for flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Odd 64-bit multipliers with well-distributed bits: the golden ratio, and the first constant of SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive equal values."""
    if len(values) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices for consecutive chunks whose total size, excluding each chunk's last item, is under ``limit``."""
    starts, ends = find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), ends.tolist())


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each group. The result is sorted by group id and start."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 32)
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed


def rolling_reduce(
    items: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window in log(``window_size``) passes. The subwindows being combined may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        items = combine(items[:-step], items[step:])
        covered += step
    return items


def window_hashes(items: np.ndarray, window_size: int, seed: int = 1) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of ``window_size`` items."""
    seeded = (items.astype(np.uint64) + np.uint64(seed)) * _SCRAMBLE
    return rolling_reduce(
        seeded, window_size, lambda left, right: mix64(left * _GOLDEN + right)
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
