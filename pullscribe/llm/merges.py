"""Byte-pair encoding (BPE) merges using contiguous rank arrays.

A word is stored as its tokens and the merge rank of each adjacent pair. Each step finds the
leftmost minimum rank, merges that pair and recomputes the two neighbouring ranks. Words with the
same token count are the rows of one matrix and are processed in a single vectorised step. After a
merge, they move to the matrix of words that are one token shorter.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from pullscribe.llm.arrays import lengths_to_offsets, to_list_array

# Scanning is quadratic in word length, so words longer than this keep their ranks in a heap.
SHORT_WORD_THRESHOLD = 128
# Number of words merged per batch, which limits the matrices to a few megabytes.
WORDS_PER_STEP = 2**15


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: token id pairs in rank order, and the merged id for each pair."""

    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build the table from a ranked list of (left id, right id, merged id)."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        return cls(pd.Index(left << 32 | right), merged.astype(np.int32))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs without a merge rule rank last."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each word's token ids. Words are non-empty segments of single-byte ``symbols``."""
        batches = (
            offsets[i : i + WORDS_PER_STEP + 1]
            for i in range(0, len(offsets), WORDS_PER_STEP)
        )
        return pa.concat_arrays(
            [self._merge_together(symbols, batch) for batch in batches]
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_together(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lengths = np.diff(offsets)
        merged_groups = list(self._merge_short(symbols, offsets[:-1], lengths))
        for word_index in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            ids = self._merge_long(
                symbols[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            merged_groups.append((np.array([word_index]), np.array([ids])))

        token_counts = np.zeros(len(lengths), np.int64)
        for word_indices, tokens in merged_groups:
            token_counts[word_indices] = tokens.shape[1]
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_offsets[-1], np.int32)
        for word_indices, tokens in merged_groups:
            ids[token_offsets[word_indices, None] + np.arange(tokens.shape[1])] = tokens
        return to_list_array(ids, token_offsets)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Merge short words, yielding (word indices, token id matrix) per final token count."""
        max_width = lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=1)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            if width == 1:
                yield word_indices, tokens
                return
            ranks = np.concatenate(
                [ranks, self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_indices)), merge_positions] < len(
                self.results
            )
            yield word_indices[~can_merge], tokens[~can_merge]
            word_indices = word_indices[can_merge]
            tokens, ranks = self._delete(
                tokens[can_merge], ranks[can_merge], merge_positions[can_merge]
            )

    def _delete(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in every row and recompute the ranks on both sides of the new token."""
        num_words, width = tokens.shape
        rows = np.arange(num_words)
        tokens[rows, merge_positions + 1] = self.results[ranks[rows, merge_positions]]
        keep_mask = np.arange(width) != merge_positions[:, None]
        tokens = tokens[keep_mask].reshape(num_words, width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(num_words, width - 2)
        for neighbours in (merge_positions - 1, merge_positions):
            in_bounds = (neighbours >= 0) & (neighbours < width - 2)
            row, col = rows[in_bounds], neighbours[in_bounds]
            ranks[row, col] = self.ranks(tokens[row, col], tokens[row, col + 1])
        return tokens, ranks

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge a long word in the same order using a heap and linked list; -1 is a tombstone."""
        length, rank_by_pair = len(tokens), self._rank_of
        tokens.append(-1)
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 2))

        def get_rank(left: int) -> int | None:
            return (
                rank_by_pair.get(tokens[left] << 32 | tokens[next_index[left]])
                if left >= 0
                else None
            )

        heap = [
            (rank, left)
            for left in range(length)
            if (rank := get_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_index[left]
            tokens[left], tokens[right] = int(self.results[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for position in (prev_index[left], left):
                if (rank := get_rank(position)) is not None:
                    heapq.heappush(heap, (rank, position))
        return [token for token in tokens if token >= 0]
