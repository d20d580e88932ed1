"""Adaptive dimension sampling (ADSampling; Gao and Long, "High-dimensional approximate nearest
neighbor search: with reliable and efficient distance comparison operations", 2023).

After a random rotation, the first d of D coordinates account for about d / D of any squared
distance. Candidates are read one column block at a time. After each block, a hypothesis test prunes
those whose partial distance is too large for them to be within the query's current k-th nearest
distance. Candidates that pass every test are scored by exact cosine similarity.
"""

import numpy as np

# Confidence parameter of the pruning test. This value prunes about 0.2% of true neighbours.
CONFIDENCE = 2.1
BLOCK_COLUMNS = 32

# Distances are summed in single precision; rounding error must not prune a tied candidate.
_ROUNDING_TOLERANCE = 1e-5
_PAIRS_PER_BATCH = 2**17
_VALUES_PER_BATCH = 2**21


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squares cannot overflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ColumnBlocks:
    """Vectors and their ids, plus normalised, rotated copies in contiguous column blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        rotated = (l2_normalise(vectors) @ rotation).astype(np.float32)
        offsets = range(BLOCK_COLUMNS, len(rotation), BLOCK_COLUMNS)
        self.blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, offsets)
        ]


class TopKNeighbours:
    """The running top ``k`` candidates for each query, best first; -inf marks an empty slot."""

    def __init__(self, queries: ColumnBlocks, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.blocks_read = 0

    def scan(
        self,
        query_indices: np.ndarray,
        corpus: ColumnBlocks,
        span: range,
        confidence: float,
    ) -> None:
        """Update the top k of the selected queries with the ``corpus`` rows in ``span``."""
        batch_size = max(_PAIRS_PER_BATCH // len(query_indices), 1)
        # Start with a small batch to establish a k-th distance for pruning the remaining rows.
        warmup_size = (
            4 * self.scores.shape[1]
            if np.isinf(self.scores[query_indices, -1]).any()
            else batch_size
        )
        starts = [span.start, *range(span.start + warmup_size, span.stop, batch_size)]
        for start, end in zip(starts, [*starts[1:], span.stop]):
            query, row = self._survivors(
                query_indices, corpus, slice(start, end), confidence
            )
            self.offer(query, corpus, row)

    def _survivors(
        self,
        query_indices: np.ndarray,
        corpus: ColumnBlocks,
        span: slice,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        dims_read = np.cumsum([block.shape[1] for block in corpus.blocks])
        dim_fraction = dims_read / dims_read[-1]
        limits = (
            dim_fraction
            * (1 + confidence * np.sqrt((1 - dim_fraction) / dims_read)) ** 2
        )
        radii = 2 - 2 * self.scores[:, -1] + _ROUNDING_TOLERANCE

        left = self.queries.blocks[0][query_indices]
        right = corpus.blocks[0][span]
        partial_dist = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
        partial_dist -= 2 * left @ right.T
        self.blocks_read += partial_dist.size
        query, row = np.nonzero(partial_dist <= radii[query_indices, None] * limits[0])
        partial_dist = partial_dist[query, row]
        query = query_indices[query]
        row = row + span.start
        for left, right, limit in zip(
            self.queries.blocks[1:], corpus.blocks[1:], limits[1:]
        ):
            diffs = left[query] - right[row]
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            self.blocks_read += partial_dist.size
            in_range = partial_dist <= radii[query] * limit
            partial_dist = partial_dist[in_range]
            query = query[in_range]
            row = row[in_range]
        return query, row

    def offer(self, query: np.ndarray, corpus: ColumnBlocks, row: np.ndarray) -> None:
        """Score pairs exactly and update the top k. Skip self-matches; break ties by smaller id."""
        is_not_self = self.queries.ids[query] != corpus.ids[row]
        query, row = query[is_not_self], row[is_not_self]
        batch_size = max(_VALUES_PER_BATCH // corpus.vectors.shape[1], 1)
        k = self.scores.shape[1]
        for start in range(0, len(query), batch_size):
            a = query[start : start + batch_size]
            b = row[start : start + batch_size]
            dot_products = (self.queries.vectors[a] * corpus.vectors[b]).sum(axis=1)
            affected = np.unique(a)
            query_indices = np.append(np.repeat(affected, k), a)
            ids = np.append(self.ids[affected], corpus.ids[b])
            cosines = dot_products / (self.queries.norms[a] * corpus.norms[b])
            scores = np.append(self.scores[affected], cosines)
            order = np.lexsort((ids, -scores, query_indices))
            top_k = order[
                np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
            ]
            self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]

    def found(self) -> dict[str, np.ndarray]:
        """Return the ``query_id``, ``vec_id`` and ``score`` columns for all filled slots."""
        query, rank = np.nonzero(np.isfinite(self.scores))
        return {
            "query_id": self.queries.ids[query],
            "vec_id": self.ids[query, rank],
            "score": self.scores[query, rank],
        }
