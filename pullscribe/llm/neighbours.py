"""Approximate cosine nearest-neighbour search using inverted lists and an adaptive dimension scan.

A :mod:`centroid tree <pullscribe.llm.routing>` partitions the vectors into *shards* that each fit
in one task, and each shard is split into short inverted *lists*. The tree deepens as the table
grows, so the number of lists scales with the row count. Queries are routed in blocks, visit each
nearby shard once, and select the lists to :mod:`scan <pullscribe.llm.dimension_scan>`. The search
margin is calibrated against brute-force results.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import is_finite, deterministic_uniform
from pullscribe.llm.dimension_scan import (
    CONFIDENCE,
    ColumnBlocks,
    TopKNeighbours,
    rescale_vectors,
    l2_normalise,
)
from pullscribe.llm.routing import (
    ROWS_PER_BATCH,
    at_nodes,
    at_root,
    fit_centroids,
    find_nearest_centroids,
    route_queries,
)
from pullscribe.operators.hot_keys import in_few_tasks
from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

# Each node's centroids are fitted on a hash-based sample of about this many coordinates.
MAX_SAMPLE_VALUES = 2**21
# Maximum number of queries used to measure recall. Each is compared with every vector.
MAX_CHECKED_QUERIES = 256
LIST_ROWS = 128

_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 64
_SHARD_VALUES = 2**22
_MIN_SHARD_ROWS = 1024
# Maximum shard fill as estimated from the sample, leaving headroom for sampling error.
_SHARD_FILL_FACTOR = 0.75
_BLOCK_VALUES = 2**14
# Replication is expensive, so only replicate shards with over twice a task's share of the queries.
_SHARD_COST_FACTOR = 16
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_valid = (
        F.isnotnull("vec_id") & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def _to_unit_vectors(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    return l2_normalise(
        rescale_vectors(arrays.pad_vectors(rows["embedding"], dimensions))
    )


def _to_column_blocks(
    rows: pa.RecordBatch | pa.Table, rotation: np.ndarray
) -> ColumnBlocks:
    vectors = rescale_vectors(arrays.pad_vectors(rows["embedding"], len(rotation)))
    return ColumnBlocks(rows["vec_id"].to_numpy(), vectors, rotation)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _assign_root_node(embeddings: DataFrame, max_k: int) -> DataFrame:
    """Set ``node`` to the root, or to null for duplicate vectors that can never reach the top k."""
    rows = embeddings.withColumn("digest", F.xxhash64("embedding"))
    rank = F.dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = rows.select("digest", F.col("vec_id").alias("last"), rank.alias("rank"))
    cutoffs = in_few_tasks(ranked.filter(F.col("rank") == max_k + 1).distinct())
    cutoffs = materialize(cutoffs, "vector-copies")
    node = F.when(F.isnull("last") | F.expr("vec_id <= last"), F.lit(0).cast("bigint"))
    return look_up(rows, cutoffs, ["digest"]).select(
        *embeddings.columns, node.alias("node")
    )


def _fit_children(
    rows: DataFrame, dimensions: int, shard_rows: int, max_samples: int
) -> DataFrame:
    """Fit centroids for each ``node``, returning one row per ``child`` with its ``embedding``.

    K-means cannot split a dense cluster of near-duplicates, so a centroid that would receive too
    many rows is replicated and its rows are distributed across the replicas.
    """
    max_children = min(_MAX_CHILDREN, max(max_samples // 4, 2))
    num_children = F.least(F.ceil(F.col("size") / shard_rows * 2), F.lit(max_children))
    sample_fraction = F.least(
        num_children * _SAMPLES_PER_CHILD, F.lit(max_samples)
    ) / F.col("size")
    max_child_fraction = F.when(
        num_children < max_children, _SHARD_FILL_FACTOR * shard_rows / F.col("size")
    ).otherwise(0.5)

    def fit_node(sample: pa.Table) -> pa.Table:
        node, num_centroids, max_fraction = (
            sample[name][0].as_py() for name in ("node", "children", "largest")
        )
        points = _to_unit_vectors(sample.sort_by("draw"), dimensions)
        centroids = fit_centroids(points, num_centroids)
        fractions = np.bincount(
            find_nearest_centroids(points, centroids), minlength=num_centroids
        ) / len(points)
        centroids = np.repeat(
            centroids, np.ceil(fractions / max_fraction).astype(int), axis=0
        )
        indices = np.arange(len(centroids) + 1)
        child_ids = arrays.mix64((node + indices[1:]).view(np.uint64)).view(np.int64)
        vectors = arrays.to_list_array(centroids.ravel(), indices * dimensions)
        return pa.table(
            {
                "node": np.full(len(child_ids), node),
                "child": child_ids,
                "embedding": vectors,
            }
        )

    child_centroids = (
        rows.filter(F.col("draw") <= F.greatest(sample_fraction, "least_draw"))
        .select(
            "node",
            num_children.alias("children"),
            max_child_fraction.alias("largest"),
            "draw",
            "embedding",
        )
        .distinct()
        .groupBy("node")
        .applyInArrow(fit_node, "node long, child long, embedding array<float>")
    )
    return materialize(child_centroids, "centroids")


def _build_tree(
    rows: DataFrame, dimensions: int, shard_rows: int, max_samples: int, seed: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes until each fits in a task. Return the sharded rows and each level's branches."""

    def assign_to_children(children: pa.Table, batches: Batches) -> Batches:
        children = children.sort_by("child")
        centroids = _to_unit_vectors(children, dimensions)
        for batch_idx, batch in enumerate(
            arrays.rebatch_by_rows(batches, ROWS_PER_BATCH)
        ):
            nearest = find_nearest_centroids(
                _to_unit_vectors(batch, dimensions), centroids, batch_idx
            )
            yield batch.append_column("node", children["child"].to_numpy()[nearest])

    sample_key = deterministic_uniform("vec_id", "embedding", "node", seed=seed)
    shards = []
    levels = []
    agg_exprs = F.count("*").alias("size"), F.min(sample_key).alias("least_draw")
    size, min_sample_key = rows.agg(*agg_exprs).first()
    rows_to_split = rows.withColumns(
        {"size": F.lit(size or 1), "least_draw": F.lit(min_sample_key)}
    )
    while True:
        keyed_rows = rows_to_split.withColumn("draw", sample_key)
        children = _fit_children(keyed_rows, dimensions, shard_rows, max_samples)
        apply_at_level = at_nodes if levels else at_root
        rows = materialize(
            apply_at_level(
                children,
                rows_to_split.select(rows.columns),
                assign_to_children,
                rows.schema,
            ),
            "nodes",
        )
        sizes = rows.groupBy("node").agg(
            *agg_exprs, (F.count("*") <= shard_rows).alias("is_shard")
        )
        sizes = materialize(in_few_tasks(sizes), "node-sizes")
        levels.append(children.join(sizes.withColumnRenamed("node", "child"), "child"))
        if sizes.filter("NOT is_shard").isEmpty():
            return reduce(DataFrame.union, shards, rows), levels
        with_sizes = look_up(rows, sizes, ["node"], "inner")
        shards.append(with_sizes.filter("is_shard").select(rows.columns))
        rows_to_split = with_sizes.filter("NOT is_shard")


def _unpack_query_blocks(blocks: Batches) -> Batches:
    """Flatten query blocks into batches of ``vec_id``, ``embedding`` and ``detour``."""
    queries = (pc.list_flatten(batch["queries"]) for batch in blocks)
    return arrays.rebatch_by_rows(
        map(pa.RecordBatch.from_struct_array, queries), ROWS_PER_BATCH
    )


class _Shard:
    """A shard's vectors grouped by inverted list, with each list's offsets and centroid."""

    def __init__(self, rows: pa.Table, rotation: np.ndarray):
        rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        self.rows = _to_column_blocks(rows, rotation)
        self.bounds = arrays.find_run_offsets(rows["list"].to_numpy())
        sums = np.add.reduceat(l2_normalise(self.rows.vectors), self.bounds[:-1])
        self.centroids = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]

    def probes(
        self, queries: pa.RecordBatch, k: int, margin: float
    ) -> tuple[np.ndarray, ...]:
        """Return the list index, query index and detour of each probe, ordered by list."""
        points = _to_unit_vectors(queries, self.centroids.shape[1])
        parent_detours = queries["detour"].to_numpy()
        return route_queries(
            points, parent_detours, self.centroids, np.diff(self.bounds), k, margin
        )


@dataclass(frozen=True)
class VectorIndex:
    """A centroid tree and its indexed ``rows``, assigned to a shard (``node``) and a ``list``."""

    rows: DataFrame
    levels: list[DataFrame]
    rotation: np.ndarray
    max_k: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        max_k: int = 100,
        shard_rows: int | None = None,
        max_sample_values: int = MAX_SAMPLE_VALUES,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index every row that has a ``vec_id`` and a valid ``embedding``.

        The index supports searches for up to ``max_k`` neighbours. Ties go to the smaller id, so
        duplicates of a vector beyond the first ``max_k + 1`` can never be returned and are not
        assigned to a list. ``shard_rows`` defaults to a size that spreads the table across tasks
        and fits in task memory.

        Vectors that are null, empty or zero, or contain a null or non-finite value, are excluded.
        Shorter vectors are zero-padded, and duplicate rows are separate candidates. Other columns
        are ignored. Empty input produces an index that returns no results.
        """
        rows = materialize(
            _assign_root_node(_filter_valid_embeddings(embeddings), max_k), "vectors"
        )
        num_rows, dimensions = rows.agg(
            F.count("node"), F.max(F.size("embedding"))
        ).first()
        dimensions, num_partitions = dimensions or 1, get_shuffle_partitions(
            embeddings.sparkSession
        )
        target_rows = max(3 * num_rows // num_partitions, _MIN_SHARD_ROWS)
        shard_rows = max(
            shard_rows or min(target_rows, _SHARD_VALUES // dimensions), LIST_ROWS
        )
        max_samples = max(max_sample_values // dimensions, _SAMPLES_PER_CHILD)
        root_rows = rows.filter(F.isnotnull("node"))
        shards, levels = _build_tree(
            root_rows, dimensions, shard_rows, max_samples, seed
        )

        def assign_lists(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            points = _to_unit_vectors(shard, dimensions)
            list_ids = find_nearest_centroids(
                points, fit_centroids(points, len(points) // LIST_ROWS + 1)
            )
            return shard.append_column("list", pa.array(list_ids, pa.int32()))

        schema = shards.withColumn("list", F.lit(None).cast("int")).schema
        indexed_rows = (
            shards.repartition(num_partitions, "node")
            .groupBy("node")
            .applyInArrow(assign_lists, schema)
        )
        all_rows = indexed_rows.unionByName(
            rows.filter(F.isnull("node")), allowMissingColumns=True
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions,) * 2)
        )[0]
        return cls(materialize(all_rows, "vector-index"), levels, rotation, max_k)

    def search(
        self, queries: DataFrame, k: int, margin: float, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in the lists within ``margin``.

        More lists are probed if those hold too few vectors. Returns ``query_id``, a 1-based
        ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Ties go to the smaller
        id, and rows with the query's own id are excluded. Queries are deduplicated by id; those
        that are invalid or have more dimensions than the index return no rows.
        """
        if k > self.max_k:
            raise ValueError(f"the index was built for at most {self.max_k} neighbours")
        rotation = self.rotation

        def scan_shard(rows: pa.Table, blocks: Batches) -> Batches:
            shard = _Shard(rows, rotation)
            for query_batch in _unpack_query_blocks(blocks):
                top_k = TopKNeighbours(_to_column_blocks(query_batch, rotation), k)
                list_ids, query_idx, _ = shard.probes(query_batch, k, margin)
                for start, end in pairwise(arrays.find_run_offsets(list_ids)):
                    row_range = range(
                        *shard.bounds[list_ids[start] : list_ids[start] + 2]
                    )
                    top_k.scan(query_idx[start:end], shard.rows, row_range, confidence)
                yield pa.record_batch(top_k.found())

        blocks = self.route(queries, k, margin)
        return _select_top_k(
            at_nodes(
                self.rows.dropna(),
                blocks,
                scan_shard,
                _RESULT_SCHEMA,
                _SHARD_COST_FACTOR,
            ),
            k,
        )

    def route(self, queries: DataFrame, k: int, margin: float) -> DataFrame:
        """Route ``queries`` down the tree, returning blocks with their target shard as ``node``."""
        dimensions = len(self.rotation)
        block_rows = _BLOCK_VALUES // dimensions + 1

        def route_to_children(children: pa.Table, batches: Batches) -> Batches:
            centroids = _to_unit_vectors(children, dimensions)
            sizes = children["size"].to_numpy()
            for query_batch in _unpack_query_blocks(batches):
                points = _to_unit_vectors(query_batch, dimensions)
                parent_detours = query_batch["detour"].to_numpy()
                child_idx, query_idx, detours = route_queries(
                    points, parent_detours, centroids, sizes, k, margin
                )
                block_offsets = arrays.find_run_offsets(
                    child_idx + np.arange(len(child_idx)) // block_rows
                )
                for block_slice in arrays.slice_by_weight(
                    np.diff(block_offsets), 4 * ROWS_PER_BATCH
                ):
                    bounds = block_offsets[block_slice.start : block_slice.stop + 1]
                    probe_slice = slice(bounds[0], bounds[-1])
                    targets = children.take(child_idx[bounds[:-1]])
                    routed_queries = query_batch.take(
                        query_idx[probe_slice]
                    ).set_column(2, "detour", detours[probe_slice])
                    packed = arrays.to_list_array(
                        routed_queries.to_struct_array(), bounds - bounds[0]
                    )
                    columns = {
                        "node": targets["child"],
                        "is_shard": targets["is_shard"],
                        "queries": packed,
                    }
                    yield from pa.table(columns).to_batches()

        singleton_block = F.array(
            F.struct("vec_id", "embedding", F.lit(0.0).alias("detour"))
        )
        blocks = self._usable_queries(queries).select(singleton_block.alias("queries"))
        shard_blocks = []
        schema = f"node long, is_shard boolean, queries {blocks.dtypes[0][1]}"
        for branches in self.levels:
            apply_at_level = at_nodes if shard_blocks else at_root
            routed_blocks = materialize(
                apply_at_level(branches, blocks, route_to_children, schema),
                "query-blocks",
            )
            shard_blocks.append(routed_blocks.filter("is_shard").drop("is_shard"))
            blocks = routed_blocks.filter("NOT is_shard")
        return reduce(DataFrame.union, shard_blocks)

    def brute_force(
        self,
        queries: DataFrame,
        k: int,
        limit: int = MAX_CHECKED_QUERIES,
        seed: int = 1,
    ) -> DataFrame:
        """Compute ground truth for :meth:`search` on up to ``limit`` queries sampled by hash."""
        sample = (
            self._usable_queries(queries)
            .orderBy(deterministic_uniform("vec_id", seed=seed))
            .limit(limit)
        )
        rotation = self.rotation
        query_batch = _to_column_blocks(sample.toArrow(), rotation)

        def scan_partition(batches: Batches) -> Batches:
            top_k = TopKNeighbours(query_batch, k)
            for batch in arrays.rebatch_by_rows(batches, ROWS_PER_BATCH):
                rows = _to_column_blocks(batch, rotation)
                cosines = (
                    l2_normalise(query_batch.vectors) @ l2_normalise(rows.vectors).T
                )
                cosines[query_batch.ids[:, None] == rows.ids] = -np.inf
                kth_scores = np.sort(cosines, axis=1)[:, -min(k, len(batch)), None]
                query_idx, row_idx = np.nonzero(
                    cosines >= np.maximum(kth_scores, top_k.scores[:, -1:]) - 1e-9
                )
                top_k.offer(query_idx, rows, row_idx)
            yield pa.record_batch(top_k.found())

        candidates = self.rows.select("vec_id", "embedding").mapInArrow(
            scan_partition, _RESULT_SCHEMA
        )
        return materialize(
            in_few_tasks(_select_top_k(candidates, k)), "true-neighbours"
        )

    def margin_for(
        self, queries: DataFrame, ground_truth: DataFrame, recall: float
    ) -> float:
        """Return the smallest margin whose probes cover a ``recall`` fraction of true neighbours."""
        true_pairs = ground_truth.select("query_id", "vec_id").toArrow()
        rotation = self.rotation

        def measure_detours(rows: pa.Table, blocks: Batches) -> Batches:
            shard = _Shard(rows, rotation)
            list_assignments = {
                "vec_id": shard.rows.ids,
                "list": arrays.lengths_to_segment_ids(np.diff(shard.bounds)),
            }
            target_lists = true_pairs.join(
                pa.table(list_assignments), "vec_id", join_type="inner"
            )
            for query_batch in _unpack_query_blocks(blocks):
                list_ids, query_idx, detours = shard.probes(query_batch, 0, np.inf)
                query_ids = query_batch["vec_id"].take(query_idx)
                probes = pa.table(
                    {"query_id": query_ids, "list": list_ids, "detour": detours}
                )
                matched_probes = target_lists.join(
                    probes, ["query_id", "list"], join_type="inner"
                )
                yield from matched_probes.select(["detour"]).to_batches()

        sampled_ids = F.broadcast(
            ground_truth.select(F.col("query_id").alias("vec_id"))
        )
        blocks = self.route(queries.join(sampled_ids, "vec_id", "left_semi"), 0, np.inf)
        target_shards = (
            self.rows.join(F.broadcast(ground_truth), "vec_id", "left_semi")
            .select("node")
            .distinct()
        )
        target_shards = F.broadcast(in_few_tasks(target_shards))
        filtered_inputs = (
            df.join(target_shards, "node", "left_semi") for df in (self.rows, blocks)
        )
        neighbour_detours = at_nodes(
            *filtered_inputs, measure_detours, "detour double", _SHARD_COST_FACTOR
        )
        return (
            neighbour_detours.agg(F.percentile_approx("detour", recall)).first()[0] or 0
        ) + 1e-9

    def probed_share(self, queries: DataFrame, k: int, margin: float) -> float:
        """Return the fraction of (query, indexed vector) pairs that :meth:`search` scans."""
        indexed_rows = self.rows.dropna()
        rotation = self.rotation

        def count_pairs(rows: pa.Table, blocks: Batches) -> Batches:
            shard = _Shard(rows, rotation)
            for query_batch in _unpack_query_blocks(blocks):
                list_sizes = np.diff(shard.bounds)[
                    shard.probes(query_batch, k, margin)[0]
                ]
                yield pa.record_batch({"pairs": [list_sizes.sum()]})

        blocks = self.route(queries, k, margin)
        counts = at_nodes(
            indexed_rows, blocks, count_pairs, "pairs long", _SHARD_COST_FACTOR
        )
        num_probed = counts.agg(F.sum("pairs")).first()[0]
        return (
            num_probed / (indexed_rows.count() * self._usable_queries(queries).count())
            if num_probed
            else 0.0
        )

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") <= len(self.rotation)
        )
        return valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    hits = results.join(
        F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
    ).count()
    return min(hits / total, 1.0) if (total := ground_truth.count()) else 1.0


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> tuple[DataFrame, float]:
    """Index ``embeddings``, search at the target ``recall``, and return results and measured recall.

    The margin is tuned on one sample of the queries and recall is measured on another. See
    :meth:`VectorIndex.build` and :meth:`VectorIndex.search` for the output schema and edge cases.
    """
    index = VectorIndex.build(embeddings, k)
    margin = index.margin_for(queries, index.brute_force(queries, k, seed=1), recall)
    results = materialize(index.search(queries, k, margin), "neighbours")
    return results, compute_recall(results, index.brute_force(queries, k, seed=2))
