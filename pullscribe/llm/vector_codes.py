"""Compress vectors to one byte per subvector, using product quantisation with exact integers.

Vectors are scaled to integers and split into equal-length subvectors, and a codebook is trained for
each subspace by k-means over all rows. The distances from every subvector to a fixed set of pivots
are computed once and stored with the rows. Each iteration then needs only the distances from the
pivots to the updated centroids to :mod:`order and prune <pullscribe.llm.pivots>` its exact distance
computations, and shuffles only partial sums.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import is_finite
from pullscribe.llm.pivots import (
    MAX_ENTRIES,
    Assignment,
    choose_pivots,
    select_int_dtype,
    nearest_entries,
    pivot_distances,
)
from pullscribe.operators.keyed import look_up
from pullscribe.sources.scratch import materialize

# Above this magnitude a double cannot distinguish consecutive integers.
MAX_COMPONENT = 2**53

_VALUES_PER_BATCH = 2**17
_MAX_ERROR = 2**63 - 1


@dataclass(frozen=True)
class QuantiserConfig:
    """Codebook sizes and training settings. The number of ``pivots`` does not affect results."""

    scale: int = 1024
    parts: int = 4
    entries: int = MAX_ENTRIES
    rounds: int = 4
    pivots: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.parts, self.entries, self.pivots) < 1
            or self.entries > MAX_ENTRIES
        ):
            raise ValueError(f"need positive sizes and at most {MAX_ENTRIES} entries")


def _split_subvectors(
    embeddings: pa.Array | pa.ChunkedArray, scale: int, num_subspaces: int, sub_dim: int
) -> np.ndarray:
    """Scale embeddings to integers and reshape them to (subspace, row, component)."""
    limit = MAX_COMPONENT / scale
    scaled = np.floor(
        np.clip(arrays.pad_vectors(embeddings, num_subspaces * sub_dim), -limit, limit)
        * scale
    )
    return scaled.astype(np.int64).reshape(-1, num_subspaces, sub_dim).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) and ``pivots``, each shaped (subspace, index, component)."""

    scale: int
    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """Return the digest of all centroid components, written in decimal and joined by commas."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Encode new rows as :func:`quantise_embeddings` does.

        Vectors longer than the codebooks' total dimension are dropped.
        """
        num_subspaces, _, sub_dim = self.entries.shape
        valid_df = _filter_valid_embeddings(embeddings).filter(
            F.size("embedding") <= num_subspaces * sub_dim
        )
        return self._coded(
            self._measured(valid_df.filter(F.lit(self.entries.size > 0)))
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's ``vec_id`` and the ``embedding`` reconstructed from its ``code``."""
        num_subspaces, _, sub_dim = self.entries.shape

        def decode_batches(batches: Batches) -> Batches:
            for batch in self._in_steps(batches):
                codes = arrays.get_bytes_and_offsets(batch["code"])[0].reshape(
                    -1, num_subspaces
                )
                values = (
                    self.entries[np.arange(num_subspaces), codes].ravel() / self.scale
                )
                vectors = arrays.to_list_array(
                    values, np.arange(len(batch) + 1) * num_subspaces * sub_dim
                )
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})

        codes_df = encoded_df.select("vec_id", "code")
        return codes_df.mapInArrow(
            decode_batches, "vec_id long, embedding array<double>"
        )

    def _in_steps(self, batches: Batches) -> Batches:
        num_subspaces, _, sub_dim = self.entries.shape
        return arrays.rebatch_by_rows(
            batches, _VALUES_PER_BATCH // (num_subspaces * sub_dim) + 1
        )

    def _parts_of(self, batch: pa.RecordBatch) -> np.ndarray:
        num_subspaces, _, sub_dim = self.entries.shape
        return _split_subvectors(batch["embedding"], self.scale, num_subspaces, sub_dim)

    def _measured(self, df: DataFrame) -> DataFrame:
        """Add a ``to_pivots`` column with the distances from each subvector to its pivots."""

        def add_pivot_distances(batches: Batches) -> Batches:
            for batch in self._in_steps(batches):
                distances = np.hstack(
                    [*map(pivot_distances, self._parts_of(batch), self.pivots)]
                )
                offsets = np.arange(len(batch) + 1) * distances.shape[1]
                yield batch.append_column(
                    "to_pivots", arrays.to_list_array(distances.ravel(), offsets)
                )

        schema = df.withColumn("to_pivots", F.lit(None).cast("array<int>")).schema
        return df.mapInArrow(add_pivot_distances, schema)

    def _assigned(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Assignment]]]:
        for batch in self._in_steps(batches):
            subvectors = self._parts_of(batch)
            stored_distances = arrays.flat(batch["to_pivots"]).reshape(len(batch), -1)
            subvector_distances = np.hsplit(stored_distances, len(subvectors))
            centroid_distances = map(pivot_distances, self.entries, self.pivots)
            yield batch, subvectors, [
                *map(
                    nearest_entries,
                    subvectors,
                    subvector_distances,
                    self.entries,
                    centroid_distances,
                )
            ]

    def _moved(self, distances_df: DataFrame) -> "Codebooks":
        """Update each centroid to the floored mean of its subvectors; keep it if it has none."""
        shape = (*self.entries.shape[:2], self.entries.shape[2] + 1)

        def compute_partial_sums(batches: Batches) -> Batches:
            totals = np.zeros(shape, object)
            for batch, subvectors, assignments in self._assigned(batches):
                dtype = select_int_dtype(
                    (int(np.abs(subvectors).max()) + 1) * len(batch)
                )
                sums = np.zeros(shape, dtype)
                for subspace_sums, points, (centroid_ids, _, _) in zip(
                    sums, subvectors.astype(dtype), assignments
                ):
                    np.add.at(
                        subspace_sums, centroid_ids, np.insert(points, 0, 1, axis=1)
                    )
                totals += sums.astype(object)
            indices = np.flatnonzero(totals)
            decimal_totals = pa.array(
                totals.ravel()[indices].tolist(), pa.decimal128(38)
            )
            yield pa.record_batch({"place": indices, "total": decimal_totals})

        partial_sums = distances_df.select("embedding", "to_pivots").mapInArrow(
            compute_partial_sums, "place long, total decimal(38)"
        )
        sums = (
            partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros(shape, object)
        totals.ravel()[sums["place"].to_numpy()] = [
            *map(int, sums["total"].to_pylist())
        ]
        counts = totals[..., :1]
        means = np.where(
            counts > 0, totals[..., 1:] // np.maximum(counts, 1), self.entries
        )
        return replace(self, entries=means.astype(np.int64))

    def _coded(self, distances_df: DataFrame) -> DataFrame:
        input_columns = ["embedding", "to_pivots"]

        def encode_batches(batches: Batches) -> Batches:
            for batch, subvectors, assignments in self._assigned(batches):
                codes = np.column_stack(
                    [assignment.entries for assignment in assignments]
                ).astype(np.uint8)
                packed = arrays.to_binary_array(
                    codes.ravel(), np.arange(len(batch) + 1) * len(subvectors)
                )
                errors = sum(
                    assignment.errors.astype(object) for assignment in assignments
                )
                errors = pa.array(
                    np.where(errors <= _MAX_ERROR, errors, None), pa.int64()
                )
                encoded = batch.drop_columns(input_columns).append_column(
                    "code", packed.cast(pa.binary())
                )
                yield encoded.append_column("error", errors)

        output_columns = {
            "code": F.lit(None).cast("binary"),
            "error": F.lit(None).cast("bigint"),
        }
        return distances_df.mapInArrow(
            encode_batches,
            distances_df.drop(*input_columns).withColumns(output_columns).schema,
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    label_columns = ["label"] if "label" in embeddings.columns else []
    finite_df = embeddings.filter(is_finite(F.col("embedding")))
    return finite_df.select(F.col("vec_id").cast("bigint"), *label_columns, "embedding")


def quantise_embeddings(
    embeddings: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors, then compute each ``code`` and squared integer ``error``.

    A component x becomes floor(scale * x). Centroids are initialised from the subvectors of the
    ``config.entries`` rows with the smallest ``vec_id``, or of all rows if there are fewer. Null
    IDs sort last, and equal IDs are ordered by vector. Distance ties go to the lower centroid index.

    A vector that is null or contains a null or non-finite value is dropped. The rest, including
    empty vectors, are zero-padded to a common length divisible by ``config.parts``. Component
    magnitudes are clipped to :data:`MAX_COMPONENT`, and an error that overflows 64 bits is null.
    Rows are not deduplicated. ``vec_id`` and the optional ``label`` are kept, other columns are
    ignored, and empty input returns no rows and empty codebooks.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    sub_dim = max(
        -(-(valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0) // config.parts),
        1,
    )
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    centroids = _split_subvectors(
        seed_rows["embedding"], config.scale, config.parts, sub_dim
    )
    pivots = np.array(
        [
            choose_pivots(codebook, min(config.pivots, len(codebook)))
            for codebook in centroids
        ]
    )
    codebooks = Codebooks(config.scale, centroids, pivots)
    distances_df = materialize(codebooks._measured(valid_df), "pivot-distances")
    for _ in range(config.rounds):
        codebooks = codebooks._moved(distances_df)
    return materialize(codebooks._coded(distances_df), "vector-codes"), codebooks


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error per ``label``, treating null labels as one group.

    This shows which labels have the highest quantisation error. A sum that overflows 64 bits is null.
    """
    keyed_df = encoded_df.select(
        F.struct("label").alias("key"), "vec_id", "label", "code", "error"
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    return look_up(keyed_df, keyed_df.groupBy("key").agg(label_error), ["key"]).drop(
        "key"
    )
