"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for
fast suffix array construction", 2007), with minimizer-based partitioning across tasks.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the position, early
in the window, whose following bytes have the smallest hash. Equal windows have equal bytes at their
anchors, and adjacent windows usually share an anchor, so a whole *run* of windows can be shuffled to
the bucket for those bytes as one short substring.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pullscribe.llm import arrays

# Fan-out used to split an anchor's windows each time its bucket is too large.
SPLIT_FACTOR = 4

# One sort key fits a suffix index plus either two bucket pointers or the suffix's leading bytes.
_POINTER_BITS, _FIRST_BYTES = 21, 5
_WINDOWS_PER_BATCH = 2**19


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket offset in the suffix array, sorted by the first ``depth`` bytes.

    Suffixes are initially bucketed by their first q-gram. Those in a bucket share a prefix of known
    length, so the bucket pointer of the suffix that many bytes later refines their order. Pointers
    are updated in place, and the next iteration reuses them to double the sorted prefix length.
    Suffixes in singleton buckets are final and are not sorted again.
    """
    size = len(data)
    sorted_depth = min(_FIRST_BYTES, depth)
    if size + depth >= 2**_POINTER_BITS:
        raise ValueError("too many bytes for one sort")
    padded = np.append(data, np.zeros(sorted_depth, np.uint8))
    suffixes = np.arange(size)
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys = keys << 8 | padded[offset : offset + size]
    # Positions past the end point below every bucket, so a suffix sorts before its extensions.
    pointers = np.append(np.full(size, depth), np.arange(depth)[::-1])
    while len(suffixes):
        keys = np.sort(keys << _POINTER_BITS | suffixes)
        suffixes = keys & (2**_POINTER_BITS - 1)
        bucket_offsets = arrays.find_run_offsets(keys >> _POINTER_BITS)
        starts = bucket_offsets[:-1]
        sizes = np.diff(bucket_offsets)
        parents = pointers[suffixes[starts]]
        parent_starts = np.maximum.accumulate(
            np.where(np.diff(parents, prepend=-1), starts, 0)
        )
        pointers[suffixes] = np.repeat(parents + starts - parent_starts, sizes)
        if sorted_depth == depth:
            break
        offset = min(sorted_depth, depth - sorted_depth)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        keys = pointers[suffixes] << _POINTER_BITS | pointers[suffixes + offset]
        sorted_depth += offset
    return pointers[:size] - depth


def find_window_starts(
    text_offsets: np.ndarray, length: int, start: int, end: int
) -> np.ndarray:
    """Return the start positions in ``[start, end)`` of windows that fit within their text."""
    range_ends = np.maximum(text_offsets[:-1], text_offsets[1:] - length + 1)
    range_starts = np.clip(text_offsets[:-1], start, end)
    range_ends = np.clip(range_ends, start, end)
    return arrays.concat_ranges(range_starts, range_ends - range_starts)


def find_singleton_windows(
    data: np.ndarray, text_offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the starts of windows that occur exactly once, weighting texts by ``copy_counts``."""
    windows = find_window_starts(text_offsets, length, 0, len(data))
    buckets = compute_bucket_pointers(data, length)[windows]
    weights = np.repeat(copy_counts, np.maximum(np.diff(text_offsets) - length + 1, 0))
    return windows[np.bincount(buckets, weights)[buckets] == 1]


def get_anchor_range(length: int) -> int:
    """Return the number of candidate anchor positions in a window of ``length`` bytes."""
    anchor_range = 1
    while 3 * anchor_range * SPLIT_FACTOR <= 2 * length:
        anchor_range *= SPLIT_FACTOR
    return anchor_range


class WindowRuns(NamedTuple):
    """Runs of windows in ``[starts, ends)``, each with its bucket and bucket occurrence count."""

    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    sightings: np.ndarray


def find_window_runs(
    data: np.ndarray, text_offsets: np.ndarray, length: int, width: int
) -> Iterator[WindowRuns]:
    """Partition the windows of the texts into runs, so that equal windows get the same bucket.

    Windows that share an anchor are grouped ``width`` at a time. Their bucket is the hash of the
    ``length - width + 1`` bytes that any such run must cover, so narrower runs have smaller
    buckets. In periodic text, where the same bucket occurs repeatedly, adjacent runs are
    merged.
    """
    anchor_range = get_anchor_range(length)
    for batch_start in range(0, len(data), _WINDOWS_PER_BATCH):
        windows = (
            find_window_starts(
                text_offsets, length, batch_start, batch_start + _WINDOWS_PER_BATCH
            )
            - batch_start
        )
        if not len(windows):
            continue
        chunk = np.append(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length],
            np.zeros(7, np.uint8),
        )
        qgrams = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1)
        anchors = _find_minimizer_positions(
            _keep_leading_bytes(qgrams, length - anchor_range + 1), anchor_range
        )[windows]
        span_starts = anchors - ((anchors - windows) & -width)
        run_offsets = arrays.find_run_offsets(span_starts)
        starts = windows[run_offsets[:-1]]
        ends = windows[run_offsets[1:] - 1] + 1
        buckets = _hash_spans(qgrams, span_starts[run_offsets[:-1]], length - width + 1)
        can_merge = (np.diff(buckets) == 0) & (starts[1:] == ends[:-1])
        can_merge &= np.diff(starts // width) == 0
        run_offsets = np.flatnonzero(np.concatenate([[True], ~can_merge, [True]]))
        first_runs = run_offsets[:-1]
        last_runs = run_offsets[1:] - 1
        yield WindowRuns(
            starts[first_runs] + batch_start,
            ends[last_runs] + batch_start,
            buckets[first_runs],
            np.diff(run_offsets),
        )


def _keep_leading_bytes(qgrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return qgrams & np.uint64(2 ** (8 * min(num_bytes, 8)) - 1)


def _find_minimizer_positions(values: np.ndarray, anchor_range: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding range of values.

    Each range covers ``anchor_range`` positions, which must be a power of two.
    """
    keys = (values * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) >> 32 << 32
    keys |= np.arange(len(values))
    for bit in range(anchor_range.bit_length() - 1):
        keys = np.minimum(keys[: -(2**bit)], keys[2**bit :])
    return keys & (2**32 - 1)


def _hash_spans(qgrams: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        hashes = arrays.mix64(
            hashes + _keep_leading_bytes(qgrams[starts + offset], size - offset)
        )
    return hashes.view(np.int64)
