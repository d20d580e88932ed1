"""Route vectors and queries through a centroid tree whose nodes are stored as table rows.

Each vector is assigned to its nearest centroid. A query also probes other nearby centroids, based
on its *boundary distance*: how far it would have to move for a centroid to tie with the nearest.
Boundary distances accumulate across levels as a Euclidean norm, so each node can use the same
*margin* to decide independently which children to probe. A query near a cluster centre probes few.
"""

from collections.abc import Callable
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.dimension_scan import l2_normalise
from pullscribe.operators.hot_keys import compute_salt_count
from pullscribe.session import get_shuffle_partitions

ROWS_PER_BATCH = 1024

BatchProcessor = Callable[[pa.Table, Batches], Batches]

_KMEANS_ITERATIONS = 10
# Cosines within this tolerance tie. Vectors are spread over tied centroids; queries probe them all.
_TIE_TOLERANCE = 1e-6


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the index of each unit vector's nearest centroid."""
    rng, assignments = np.random.default_rng(seed), []
    for batch in np.split(points, range(ROWS_PER_BATCH, len(points), ROWS_PER_BATCH)):
        similarities = batch @ centroids.T
        nearest = similarities.argmax(axis=1)
        is_best = similarities >= similarities.max(axis=1)[:, None] - _TIE_TOLERANCE
        tied_rows = np.flatnonzero(is_best.sum(axis=1) > 1)
        nearest[tied_rows] = (
            is_best[tied_rows] * rng.random((len(tied_rows), len(centroids)))
        ).argmax(axis=1)
        assignments.append(nearest)
    return np.concatenate(assignments)


def fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means seeded with evenly spaced points. Too few points yield duplicates."""
    points = points.astype(np.float32)
    centroids = points[np.arange(num_centroids) * len(points) // num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * np.float32(1e-3)
        np.add.at(sums, find_nearest_centroids(points, centroids), points)
        centroids = l2_normalise(sums)
    return centroids


def route_queries(
    queries: np.ndarray,
    parent_distances: np.ndarray,
    centroids: np.ndarray,
    cluster_sizes: np.ndarray,
    k: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each probe's centroid, query and cumulative boundary distance, sorted by centroid.

    Regardless of the margin, a query probes its nearest centroids until they hold more than ``k``
    vectors in total.
    """
    similarities = queries @ centroids.T
    similarity_gaps = np.maximum(
        similarities.max(axis=1)[:, None] - similarities - 2 * _TIE_TOLERANCE, 0
    )
    centroid_distances = np.sqrt(
        np.maximum(
            2 - 2 * centroids[similarities.argmax(axis=1)] @ centroids.T, _TIE_TOLERANCE
        )
    )
    boundary_distances = np.hypot(
        parent_distances[:, None], similarity_gaps / centroid_distances
    )
    order = np.argsort(-similarities, axis=1)
    is_required = np.empty(boundary_distances.shape, bool)
    np.put_along_axis(
        is_required,
        order,
        np.cumsum(cluster_sizes[order], axis=1) - cluster_sizes[order] <= k,
        axis=1,
    )
    centroid_indices, query_indices = np.nonzero(
        ((boundary_distances <= margin) | is_required).T
    )
    return (
        centroid_indices,
        query_indices,
        boundary_distances[query_indices, centroid_indices],
    )


def at_root(
    held: DataFrame, passing: DataFrame, work: BatchProcessor, schema: StructType | str
) -> DataFrame:
    """Apply ``work`` like :func:`at_nodes`, but to one node of bounded size, without a shuffle."""
    held_table = held.toArrow()
    streamed_df = passing.drop("node").filter(F.lit(len(held_table) > 0))
    return streamed_df.mapInArrow(lambda batches: work(held_table, batches), schema)


def at_nodes(
    held: DataFrame,
    passing: DataFrame,
    work: BatchProcessor,
    schema: StructType | str,
    thrift: int = 1,
) -> DataFrame:
    """Cogroup by ``node`` and apply ``work``, buffering ``held`` and streaming ``passing`` rows.

    A node with a large share of the ``passing`` rows is salted across several tasks, each with a
    copy of its ``held`` rows. The salt count is divided by ``thrift``.
    """
    salt_count = F.ceil(compute_salt_count(passing, F.xxhash64("node")) / thrift).cast(
        "int"
    )

    def with_salted_key(df: DataFrame, side: str, salt_expr: str) -> DataFrame:
        nested_df = df.select("node", F.struct(df.drop("node").columns).alias(side))
        salted_df = nested_df.withColumn("lanes", salt_count).withColumn(
            "lane", F.expr(salt_expr)
        )
        return salted_df.select(F.xxhash64("node", "lane").alias("meeting"), side)

    def split_by_key_and_side(batches: Batches):
        for batch in batches:
            keys = batch["meeting"].to_numpy()
            is_held = batch["held"].is_valid().to_numpy(False)
            for start, end in pairwise(arrays.find_run_offsets(keys ^ is_held)):
                side = "held" if is_held[start] else "passing"
                rows = batch[side][start:end]
                yield (keys[start], side), pa.record_batch(
                    rows.flatten(), rows.type.names
                )

    def process_groups(batches: Batches) -> Batches:
        held_key = None
        for (key, side), runs in groupby(
            split_by_key_and_side(batches), lambda run: run[0]
        ):
            group_batches = (batch for _, batch in runs)
            if side == "held":
                held_key = key
                held_table = pa.Table.from_batches(group_batches)
            elif key == held_key:
                yield from work(held_table, group_batches)

    replicated_df = with_salted_key(held, "held", "explode(sequence(0, lanes - 1))")
    streamed_df = with_salted_key(passing, "passing", "spark_partition_id() % lanes")
    return (
        replicated_df.unionByName(streamed_df, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(held.sparkSession), "meeting")
        .sortWithinPartitions("meeting", F.isnull("held"))
        .mapInArrow(process_groups, schema)
    )
