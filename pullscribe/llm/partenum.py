"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Sets in the same size band that meet the similarity threshold have a Hamming distance of at most k.
The shingle domain is hash-partitioned into more than k / (errors + 1) groups, so in some group they
differ in at most ``errors`` elements. Each group is partitioned again into ``parts``, and every
subset that omits ``errors`` parts is enumerated, so the two sets match exactly on at least one.
A *signature* is the hash of a set's projection onto such a subset.

This implementation partitions the domain more finely than required, so similar sets share many
signatures and prefix filtering applies. Each set orders its signatures by their rarest shingle and
emits them until invalidating them all would take more differences than the threshold allows. This
keeps boilerplate from generating candidate pairs and causes no false negatives: both sets emit the
first signature they share.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches

_REFINEMENT_FACTOR = 1.5
_MIN_GROUPS = 16
_EMPTY_FREQUENCY = 255
_SHINGLES_PER_BATCH = 200_000


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent``."""

    percent: int = 75
    parts: int = 3
    errors: int = 1

    def __post_init__(self) -> None:
        # Below 70%, a set must emit its empty projections, which also match unrelated sets.
        if not (70 <= self.percent <= 100 and 0 <= self.errors < self.parts):
            raise ValueError("percent must be 70 to 100, and errors less than parts")

    def sign(self, shared_shingles_df: DataFrame) -> DataFrame:
        """Generate each set's ``signature`` rows from the output of ``find_shared_shingles``.

        ``private`` counts a set's unshared shingles (those not in ``core``). On the first signature
        that two similar sets share, neither set's ``private`` exceeds the other's ``slack``.
        """

        def generate_signatures(batches: Batches) -> Batches:
            for batch in batches:
                sizes = batch["size"].to_numpy().astype(np.int64)
                # Sizes are banded by bit length. A pair is compared in the larger set's band.
                own_bands, max_bands = (
                    np.frexp(n)[1] for n in (sizes, sizes * 100 // self.percent)
                )
                rows = np.concatenate(
                    [np.arange(len(batch)), np.flatnonzero(max_bands > own_bands)]
                )
                bands = np.concatenate(
                    [own_bands, max_bands[max_bands > own_bands]]
                ).astype(np.int64)
                for row_slice in arrays.slice_by_weight(
                    sizes[rows] + _MIN_GROUPS, _SHINGLES_PER_BATCH
                ):
                    yield self._sign(batch.take(rows[row_slice]), bands[row_slice])
            arrays.release_memory()

        return shared_shingles_df.mapInArrow(
            generate_signatures, "signature long, set_id long, private int, slack int"
        )

    def _sign(self, sets: pa.RecordBatch, bands: np.ndarray) -> pa.RecordBatch:
        max_distances = (2 << bands) * (100 - self.percent) // (100 + self.percent)
        group_counts = np.ceil(
            (max_distances + 1) * _REFINEMENT_FACTOR / (self.errors + 1)
        ).astype(np.int64)
        group_counts = np.maximum(group_counts, _MIN_GROUPS)
        signatures, frequencies = self._enumerate(sets, bands, group_counts)

        costs = np.empty(frequencies.shape, np.int64)
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")
        np.put_along_axis(costs, rarest_first, self._spoiling_costs(), axis=1)
        signature_counts = group_counts * signatures.shape[1]
        set_indices = arrays.lengths_to_segment_ids(signature_counts)
        order = np.argsort(
            set_indices * (_EMPTY_FREQUENCY + 1) + frequencies.ravel(), kind="stable"
        )
        prefix_costs = arrays.lengths_to_offsets(costs.ravel()[order])
        prefix_costs = (
            prefix_costs[:-1]
            - prefix_costs[arrays.lengths_to_offsets(signature_counts)[:-1]][
                set_indices
            ]
        )

        shared_counts = arrays.get_list_lengths(sets["core"])
        private_counts = sets["size"].to_numpy() - shared_counts
        allowed_diffs = (
            np.minimum(
                max_distances, shared_counts * (100 - self.percent) // self.percent
            )
            - private_counts
        )
        slack = allowed_diffs[set_indices] - prefix_costs
        in_prefix = slack >= 0
        columns = {
            "signature": signatures.ravel()[order[in_prefix]].view(np.int64),
            "set_id": sets["set_id"].to_numpy()[set_indices[in_prefix]],
            "private": private_counts[set_indices[in_prefix]].astype(np.int32),
            "slack": slack[in_prefix].astype(np.int32),
        }
        return pa.record_batch(columns)

    def _enumerate(
        self, sets: pa.RecordBatch, bands: np.ndarray, group_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each signature and its minimum shingle frequency, indexed by group and subset."""
        shingles = arrays.flat(sets["core"]).view(np.uint64)
        set_indices = arrays.lengths_to_segment_ids(
            arrays.get_list_lengths(sets["core"])
        )
        group_offsets = arrays.lengths_to_offsets(group_counts)
        part_indices = (arrays.mix64(shingles) >> 1).view(np.int64) % (
            group_counts * self.parts
        )[set_indices]
        part_indices += group_offsets[set_indices] * self.parts
        hash_sums = np.zeros((group_offsets[-1], self.parts), np.uint64)
        min_frequencies = np.full(hash_sums.shape, _EMPTY_FREQUENCY, np.uint8)
        np.add.at(hash_sums.ravel(), part_indices, shingles)
        np.minimum.at(
            min_frequencies.ravel(),
            part_indices,
            arrays.get_bytes_and_offsets(sets["frequencies"])[0],
        )

        subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.errors))
        )
        group_ids = np.arange(group_offsets[-1]) + np.repeat(
            (bands << 40) - group_offsets[:-1], group_counts
        )
        subset_ids = (group_ids[:, None] * len(subsets) + np.arange(len(subsets))).view(
            np.uint64
        )
        signatures = arrays.mix64(
            hash_sums[:, subsets].sum(axis=2) + arrays.mix64(subset_ids)
        )
        return signatures, min_frequencies[:, subsets].min(axis=2)

    def _spoiling_costs(self) -> np.ndarray:
        """Count the extra differences needed to invalidate each successive signature in a group."""
        num_subsets = comb(self.parts, self.errors)
        invalidated = [
            num_subsets - comb(self.parts - n, self.errors - n)
            for n in range(self.errors + 1)
        ]
        return np.diff(np.searchsorted(invalidated, np.arange(num_subsets + 1)))
