"""Find similar pairs within buckets of shingle sets by recursive partitioning and enumeration.

Texts generated from one template share most of their shingles, and therefore most signatures.
Within such a bucket, shingles common to all sets are replaced by a count, and shingles unique to
one set are dropped. The rest are regrouped: shingles with similar posting lists, such as the five
around one substituted word, form one *partition*, and partitions are ordered rarest first.

Each pair of sets is assigned to the first partition they share. A set therefore joins the child
bucket of each of its partitions, without the shingles of earlier ones, as long as its remaining
shingles could still meet the similarity threshold. Each bucket represents a subset of partitions
shared by its sets, so no match is missed. Buckets are split until they are tiny, or until
splitting no longer saves comparisons.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np

from pullscribe.llm import arrays
from pullscribe.llm.shingles import count_shared_shingles

# A partition key is the sum of this many MinHashes of a posting list. Rare shingles get large keys.
POSTING_LIST_HASHES = 3
# Maximum fraction of a bucket's candidate pairs that may remain after a split.
MAX_REMAINING_PAIR_RATIO = 0.8
SETS_PER_BLOCK = 256

_TINY_SIZE_THRESHOLD = 8
_SHINGLES_PER_BATCH = 2**18

Overlaps = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Buckets(NamedTuple):
    """Sets grouped by bucket, each with ``common`` bucket-wide shingles and ``lengths`` others."""

    names: np.ndarray
    members: np.ndarray
    common: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Buckets":
        """Return the selected rows."""
        return Buckets(*(column[rows] for column in self))

    def numbers(self) -> np.ndarray:
        """Return the bucket index of each row."""
        return arrays.lengths_to_segment_ids(
            np.diff(arrays.find_run_offsets(self.names))
        )

    def pick(self, shingles: np.ndarray) -> np.ndarray:
        """Gather each row's remaining shingles from the array that ``starts`` indexes into."""
        return shingles[arrays.concat_ranges(self.starts, self.lengths)]


class HotBucketSearch:
    """Similarity search over sets of the given ``sizes``. Pairs within a group may be skipped."""

    def __init__(self, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int):
        _, first_indices, inverse = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.sizes = sizes.astype(np.int64)
        self.percent = threshold_pct
        self.compared = 0
        self.labels = first_indices[inverse]

    def links(self, buckets: Buckets, shingles: np.ndarray) -> Overlaps:
        """Yield matching pairs and their overlap. A pair may recur with an undercounted overlap."""
        for a, b, overlap in self._search(buckets, shingles):
            is_match = self._suffices(overlap, self.sizes[a], self.sizes[b])
            yield a[is_match], b[is_match], overlap[is_match]

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of the given pairs so the search can skip their remaining pairs."""
        while (self.labels[a] != self.labels[b]).any():
            low, high = np.sort([self.labels[a], self.labels[b]], axis=0)
            np.minimum.at(self.labels, high, low)
            while not np.array_equal(
                self.labels, compressed := self.labels[self.labels]
            ):
                self.labels = compressed

    def _suffices(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)

    def _search(self, buckets: Buckets, shingles: np.ndarray) -> Overlaps:
        bucket_ids = buckets.numbers()
        is_tiny = np.bincount(bucket_ids)[bucket_ids] <= _TINY_SIZE_THRESHOLD
        yield self._compare_tiny(buckets.take(is_tiny), shingles)
        if is_tiny.all():
            return
        buckets, shingles, partition_keys = _partition_shingles(
            buckets.take(~is_tiny), shingles
        )
        children, parents = self._enumerate(buckets, partition_keys)
        bucket_ids, pairs = buckets.numbers(), self._open_pairs(children)
        children, parents, pairs = (
            children.take(pairs > 0),
            parents[pairs > 0],
            pairs[pairs > 0],
        )

        def growth_ratio(
            parent_values: np.ndarray, child_values: np.ndarray
        ) -> np.ndarray:
            before = np.bincount(bucket_ids, parent_values)
            return np.bincount(parents, child_values, len(before)) / np.maximum(
                before, 1
            )

        pair_ratio = growth_ratio(self._open_pairs(buckets), pairs)
        replication = growth_ratio(buckets.lengths + 1, children.lengths + 1)
        # The fewer pairs a split leaves, the more shingle replication it justifies.
        should_split = (pair_ratio <= MAX_REMAINING_PAIR_RATIO) & (
            replication * pair_ratio**2 <= 2
        )
        offsets = arrays.find_run_offsets(bucket_ids)
        for start, end in zip(offsets[:-1][~should_split], offsets[1:][~should_split]):
            yield from self._compare_blocks(buckets.take(slice(start, end)), shingles)
        children = children.take(should_split[parents])
        loads = np.bincount(children.numbers(), children.lengths + 1)
        offsets = arrays.find_run_offsets(children.names)
        for span in arrays.slice_by_weight(loads, _SHINGLES_PER_BATCH):
            batch = children.take(slice(offsets[span.start], offsets[span.stop]))
            yield from self._search(batch, shingles)

    def _open_pairs(self, buckets: Buckets) -> np.ndarray:
        """Count, for each row, the sets in its bucket that belong to other groups."""
        bucket_ids = buckets.numbers()
        group_keys = bucket_ids * len(self.labels) + self.labels[buckets.members]
        _, inverse, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        return np.bincount(bucket_ids)[bucket_ids] - counts[inverse]

    def _enumerate(
        self, buckets: Buckets, partition_keys: np.ndarray
    ) -> tuple[Buckets, np.ndarray]:
        """Return the child buckets and the parent bucket index of each child row.

        Pairs that share no partition fall into one extra bucket with no shingles.
        """
        row_ids = arrays.lengths_to_segment_ids(buckets.lengths)
        ends = buckets.starts + buckets.lengths
        offsets = arrays.find_run_offsets(partition_keys + row_ids.view(np.uint64))[:-1]
        rows = np.append(row_ids[offsets], np.arange(len(ends)))
        starts = np.append(offsets, ends)
        keys = arrays.mix64(
            buckets.names[rows]
            + np.append(partition_keys[offsets], np.ones_like(ends, "u8"))
        )
        lengths = ends[rows] - starts
        children = buckets.take(rows)._replace(
            names=keys, starts=starts, lengths=lengths
        )
        order = np.argsort(keys)
        children = children.take(order)
        parents = buckets.numbers()[rows[order]]

        # The smaller set of a match must have enough shingles left to match a set of its own size.
        sizes = self.sizes[children.members]
        max_overlap = children.common + children.lengths
        eligible_sizes = np.where(
            self._suffices(max_overlap, sizes, sizes), sizes, np.inf
        )
        min_sizes = np.minimum.reduceat(
            eligible_sizes, arrays.find_run_offsets(children.names)[:-1]
        )
        can_match = self._suffices(
            max_overlap, sizes, np.maximum(min_sizes[children.numbers()], max_overlap)
        )
        return children.take(can_match), parents[can_match]

    def _compare_tiny(
        self, buckets: Buckets, shingles: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows, keys, _ = _build_postings(buckets, shingles)
        overlap = np.zeros((len(buckets.names), _TINY_SIZE_THRESHOLD), np.int64)
        is_pair = np.zeros(overlap.shape, bool)
        for lag in range(1, _TINY_SIZE_THRESHOLD):
            is_shared = keys[lag:] == keys[:-lag]
            np.add.at(
                overlap,
                (rows[:-lag][is_shared], (rows[lag:] - rows[:-lag])[is_shared]),
                1,
            )
            is_pair[:-lag, lag] = buckets.names[lag:] == buckets.names[:-lag]
        a, lags = np.nonzero(is_pair)
        self.compared += len(a)
        return (
            buckets.members[a],
            buckets.members[a + lags],
            overlap[a, lags] + buckets.common[a],
        )

    def _compare_blocks(self, bucket: Buckets, shingles: np.ndarray) -> Overlaps:
        order = np.argsort(self.labels[bucket.members])
        offsets = [*range(0, len(order), SETS_PER_BLOCK), len(order)]
        for block_a, block_b in combinations_with_replacement(pairwise(offsets), 2):
            tile = bucket.take(order[sorted({*range(*block_a), *range(*block_b)})])
            labels = self.labels[tile.members]
            a, b = np.nonzero(labels[:, None] < labels)
            if len(a):
                self.compared += len(labels) * (len(labels) - 1) // 2
                overlap = (
                    count_shared_shingles(tile.pick(shingles), tile.lengths)[a, b]
                    + tile.common[a]
                )
                yield tile.members[a], tile.members[b], overlap


def _build_postings(buckets: Buckets, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each posting's row, (bucket, shingle) key and shingle, sorted by key and row."""
    rows = arrays.lengths_to_segment_ids(buckets.lengths)
    values = buckets.pick(shingles)
    keys = values.view(np.uint64) + buckets.names[rows]
    order = np.argsort(keys, kind="stable")
    return rows[order], keys[order], values[order]


def _partition_shingles(
    buckets: Buckets, shingles: np.ndarray
) -> tuple[Buckets, np.ndarray, np.ndarray]:
    """Return the pruned rows, their discriminating shingles and partition keys, rarest first."""
    rows, keys, values = _build_postings(buckets, shingles)
    offsets = arrays.find_run_offsets(keys)
    bucket_ids = buckets.numbers()
    hashes, partition_keys = buckets.names + buckets.members.view(np.uint64), 0
    for _ in range(POSTING_LIST_HASHES):
        hashes = arrays.mix64(hashes)
        partition_keys += np.minimum.reduceat(
            hashes[rows] // POSTING_LIST_HASHES, offsets[:-1]
        )
    partition_keys, set_counts = (
        np.repeat(x, np.diff(offsets)) for x in (partition_keys, np.diff(offsets))
    )
    is_common = set_counts == np.bincount(bucket_ids)[bucket_ids[rows]]
    selected = np.flatnonzero((set_counts > 1) & ~is_common)
    selected = selected[np.lexsort((~partition_keys[selected], rows[selected]))]
    lengths, common = (
        np.bincount(rows[idx], minlength=len(bucket_ids))
        for idx in (selected, is_common)
    )
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    partitioned = buckets._replace(
        common=buckets.common + common, starts=starts, lengths=lengths
    )
    return partitioned, values[selected], partition_keys[selected]
