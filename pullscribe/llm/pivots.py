"""Exact nearest entries by LAESA (Micó, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm with linear preprocessing", 1994).

By the triangle inequality, the distance between a point and an entry is at least the difference
between their distances to any *pivot*. Entries are evaluated in small rounds, in order of that
lower bound, until the next bound exceeds the best distance so far. The search uses integer
arithmetic, so rounding errors cannot prune a nearest entry or affect tie-breaking.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# An entry index must fit in one byte.
MAX_ENTRIES = 256

# Capping pivot distances only loosens the lower bounds, and leaves room for the entry index byte.
_MAX_DISTANCE = 2**22
# Offsets into the ranked entries at which to prune again using the best distance so far.
_ROUND_OFFSETS = (0, 1, 2, 4, 8, *range(16, MAX_ENTRIES, 16))
_VALUES_PER_BATCH = 2**22


class Assignment(NamedTuple):
    """Each point's nearest entry and squared distance, plus the number of distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def select_int_dtype(max_value: int) -> type:
    """Return the narrowest integer dtype that holds ``max_value``, or ``object`` beyond 64 bits."""
    dtypes = (np.int16, np.int32, np.int64)
    return next((dtype for dtype in dtypes if max_value <= np.iinfo(dtype).max), object)


def _upcast_points(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Cast both arrays to fit their squared distances, and return a strict upper bound on those."""
    max_diff = int(np.abs(a).max()) + int(np.abs(b).max())
    upper_bound = a.shape[1] * max_diff**2 + 1
    return (
        a.astype(select_int_dtype(upper_bound)),
        b.astype(select_int_dtype(upper_bound)),
        upper_bound,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the distance from each point to each pivot, rounded down."""
    points, pivots, _ = _upcast_points(points, pivots)
    distances = np.sqrt(_squared_norms(points[:, None] - pivots).astype(float))
    return np.minimum(distances, _MAX_DISTANCE).astype(np.int32)


def choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select ``num_pivots`` points by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(points), _MAX_DISTANCE)
    for _ in range(num_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    return points[pivot_indices]


def nearest_entries(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    from_pivots: np.ndarray,
) -> Assignment:
    """Find each point's nearest entry using the pivot distances. Ties go to the lowest index."""
    batch_size = _VALUES_PER_BATCH // entries.size + 1
    assignments = []
    for start in range(0, len(points), batch_size):
        ranked = _rank_by_lower_bound(
            to_pivots[start : start + batch_size], from_pivots
        )
        assignments.append(
            _search_ranked_entries(points[start : start + batch_size], entries, ranked)
        )
    nearest, errors, evaluations = zip(*assignments)
    return Assignment(np.concatenate(nearest), np.concatenate(errors), sum(evaluations))


def _rank_by_lower_bound(to_pivots: np.ndarray, from_pivots: np.ndarray) -> np.ndarray:
    """Return each point's ascending distance lower bounds, with the entry index in the low byte."""
    dtype = select_int_dtype(max(to_pivots.max(), from_pivots.max()))
    max_diffs = np.ones((len(to_pivots), len(from_pivots)), dtype)
    for point_distances, entry_distances in zip(
        to_pivots.T.astype(dtype), from_pivots.T.astype(dtype, order="C")
    ):
        np.maximum(
            max_diffs, np.abs(point_distances[:, None] - entry_distances), out=max_diffs
        )
    # Rounding both distances down may have increased their difference by almost 1.
    return np.sort(
        max_diffs.astype(np.int32) - 1 << 8
        | np.arange(len(from_pivots), dtype=np.int32)
    )


def _search_ranked_entries(
    points: np.ndarray, entries: np.ndarray, ranked: np.ndarray
) -> Assignment:
    """Search each point's ``ranked`` entries until the lower bound exceeds its best distance."""
    points, entries, upper_bound = _upcast_points(points, entries)
    # Pack the entry index into the low byte so that minimising squared distance also breaks ties.
    dtype = select_int_dtype(upper_bound << 9)
    point_norms, entry_norms = (
        _squared_norms(vectors).astype(dtype) << 8 for vectors in (points, entries)
    )
    entry_norms += np.arange(len(entries)).astype(dtype)
    best = np.full(len(points), upper_bound << 8, dtype)
    active = np.arange(len(points))
    evaluations = 0
    for start, end in pairwise(
        [*(n for n in _ROUND_OFFSETS if n < len(entries)), len(entries)]
    ):
        active = active[
            (ranked[active, start] >> 8).astype(np.int64) ** 2 <= best[active] >> 8
        ]
        candidates = ranked[active, start:end] & 0xFF
        dot_products = np.einsum(
            "pei,pi->pe", entries.take(candidates, axis=0), points[active]
        )
        round_best = point_norms[active] + (
            entry_norms.take(candidates) - (dot_products.astype(dtype) << 9)
        ).min(axis=1)
        best[active] = np.minimum(best[active], round_best)
        evaluations += candidates.size
    return Assignment((best & 0xFF).astype(np.int64), best >> 8, evaluations)
