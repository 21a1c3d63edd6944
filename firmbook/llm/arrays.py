"""NumPy helpers that run inside Spark tasks: hashing, duplicate detection and intervals."""

from itertools import count

import numpy as np
import xxhash

from firmbook.frames import register_module_by_value

register_module_by_value(__name__)

# The five XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def xxh64(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 42
) -> np.ndarray:
    """Compute XXH64 of each `data[start:stop]`. The default seed matches Spark's `xxhash64`."""
    words = uint64_windows(data)
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) + (seed + _P5)
    for offset in (0, 8, 16):
        idx = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(words[starts[idx] + offset] * _P2, 31) * _P1
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * _P1 + _P4
    idx = np.flatnonzero((sizes & 4) > 0)
    lane = (words[stops[idx] - (sizes[idx] & 7)] & 0xFFFFFFFF) * _P1
    hashes[idx] = _rotate_left(hashes[idx] ^ lane, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        idx = np.flatnonzero((sizes & 3) >= remaining)
        lane = data[stops[idx] - remaining].astype(np.uint64) * _P5
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 11) * _P1
    hashes = (hashes ^ (hashes >> 33)) * _P2
    hashes = (hashes ^ (hashes >> 29)) * _P3
    hashes ^= hashes >> 32

    # Inputs of 32 bytes or more need XXH64's main loop, which is faster in the xxhash library.
    idx = np.flatnonzero(sizes >= 32)
    raw = data.tobytes()
    bounds = zip(starts[idx].tolist(), stops[idx].tolist(), strict=True)
    hashes[idx] = np.fromiter(
        (xxhash.xxh64_intdigest(raw[a:b], seed) for a, b in bounds), np.uint64
    )
    return hashes


def mix(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash per row from equal-length integer columns."""
    hashes = np.full(len(columns[0]), (seed + 1) * _P3 % 2**64, np.uint64)
    for column in columns:
        hashes ^= column.astype(np.uint64, copy=False)
        hashes *= _P1
        hashes ^= hashes >> 32
        hashes *= _P2
        hashes ^= hashes >> 29
    return hashes


def window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of `width` values, as one array per position in the window."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]


def sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each window of `width` values in log(width) passes. `combine` must be idempotent."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = find_runs(sorted_values)
    return sorted_values[starts], lengths


def first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row of the integer columns, return the index of the first identical row.

    Rows are sorted by a hash with the row index packed into the low bits. Hash collisions are
    detected by comparing values and retried with a new seed, so the result is exact.
    """
    first_idx = np.arange(len(columns[0]))
    pending, values, index_bits = first_idx.copy(), columns, len(first_idx).bit_length()
    for seed in count():
        if not len(pending):
            return first_idx
        keys = (mix(*values, seed=seed) << index_bits) | pending.view(np.uint64)
        keys.sort()
        order = (keys & (2**index_bits - 1)).view(np.int64)
        starts, lengths = find_runs(keys >> index_bits)
        first_idx[order] = np.repeat(order[starts], lengths)
        candidates = first_idx[pending]
        mismatches = [
            actual != column[candidates]
            for actual, column in zip(values, columns, strict=True)
        ]
        pending = pending[np.logical_or.reduce(mismatches)]
        values = [column[pending] for column in columns]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    idx = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return np.where(sorted_values[idx] == targets, idx, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[has_gap[:-1]], stops[has_gap[1:]]


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size`, true inside the intervals. They must be sorted and disjoint."""
    bounds = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
