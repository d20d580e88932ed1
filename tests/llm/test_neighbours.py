"""Tests for nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pullscribe.llm.dimension_scan import (
    CONFIDENCE,
    ColumnBlocks,
    TopKNeighbours,
    l2_normalise,
)
from pullscribe.llm.neighbours import LIST_ROWS, VectorIndex, find_nearest_neighbours
from pullscribe.llm.queries import embedding_neighbours, load
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors: np.ndarray, query_ids: np.ndarray) -> set[tuple]:
    similarities = l2_normalise(vectors[query_ids]) @ l2_normalise(vectors).T
    similarities[np.arange(len(query_ids)), query_ids] = -2
    nearest_ids = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, nearest_ids)
        for vec_id in row
    }


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dimensions))
    return centroids[rng.integers(40, size=count)] + rng.normal(
        0, 0.5, (count, dimensions)
    )


def test_scan_prunes_most_candidates_early_with_high_recall():
    vectors = generate_clustered_vectors(5000, 256)
    query_ids = np.arange(0, 5000, 10)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(256, 256)))[0]
    top_k = TopKNeighbours(ColumnBlocks(query_ids, vectors[query_ids], rotation), k=5)
    candidates = ColumnBlocks(np.arange(5000), vectors, rotation)
    top_k.scan(np.arange(len(query_ids)), candidates, range(5000), CONFIDENCE)
    result = top_k.found()
    hits = set(zip(result["query_id"], result["vec_id"])) & find_exact_neighbours(
        vectors, query_ids
    )
    assert len(hits) > 0.99 * 5 * len(query_ids)
    assert top_k.blocks_read < 0.25 * len(query_ids) * 5000 * len(candidates.blocks)


def test_clustered_search_probes_few_lists_and_breaks_ties_by_id(spark):
    vectors = generate_clustered_vectors(6000, 48)
    query_ids = np.arange(0, 6000, 50)
    vectors[::3] = vectors[0]
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    ground_truth_df = index.brute_force(queries_df, 5)
    assert set(
        collect_sorted_rows(ground_truth_df, "query_id", "vec_id")
    ) == find_exact_neighbours(vectors, query_ids)
    margin = index.margin_for(queries_df, ground_truth_df, recall=0.97)
    assert (
        index.rows.count() == 6000 and index.probed_share(queries_df, 5, margin) < 0.5
    )
    pairs = set(
        collect_sorted_rows(index.search(queries_df, 5, margin), "query_id", "vec_id")
    )
    assert len(pairs & find_exact_neighbours(vectors, query_ids)) > 0.95 * 5 * len(
        query_ids
    )
    assert {vec_id for query_id, vec_id in pairs if query_id == 150} == {0, 3, 6, 9, 12}


def test_list_count_scales_with_rows_and_queries_route_to_few_shards(spark):
    vectors = generate_clustered_vectors(12_000, 32)
    query_ids = np.arange(0, 12_000, 50)
    # Centroids cannot separate scalar multiples of the same vector.
    vectors[1:1000:2] = -vectors.mean(axis=0) * np.arange(1, 501)[:, None]
    # Separating near-duplicate vectors has no benefit either.
    vectors[1001:3000:2] = vectors[1001] + vectors[1001:3000:2] / 100
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    index = VectorIndex.build(embeddings_df, shard_rows=400, max_sample_values=100 * 32)
    shards = (
        index.rows.groupBy("node").agg(F.count("*"), F.countDistinct("list")).collect()
    )
    _, row_counts, list_counts = zip(*shards)
    assert (
        1 < len(index.levels) <= 3
        and max(row_counts) <= 400
        and sum(row_counts) == 12_000
    )
    assert sum(list_counts) >= 12_000 / LIST_ROWS

    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    margin = index.margin_for(queries_df, index.brute_force(queries_df, 5), recall=0.95)
    total_fanout = (
        index.route(queries_df, 5, margin).agg(F.sum(F.size("queries"))).first()[0]
    )
    assert total_fanout < 0.15 * len(query_ids) * len(shards)
    pairs = set(
        collect_sorted_rows(index.search(queries_df, 5, margin), "query_id", "vec_id")
    )
    assert len(pairs & find_exact_neighbours(vectors, query_ids)) > 0.93 * 5 * len(
        query_ids
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    result_df, recall = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert (collect_sorted_rows(result_df), recall) == (
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)],
        1.0,
    )
    result_df, recall = find_nearest_neighbours(embeddings_df.limit(0), embeddings_df)
    assert (collect_sorted_rows(result_df), recall) == ([], 1.0)


def test_ranks_scores_and_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embedding_rows = collect_sorted_rows(
        load(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in embedding_rows])
    expected_query_ids = np.arange(0, len(vectors), 50)
    result_rows = collect_sorted_rows(embedding_neighbours(spark, data_dir))
    query_ids, ranks, vec_ids, scores, recalls = map(list, zip(*result_rows))
    assert list(zip(query_ids, ranks)) == [
        (q, r) for q in expected_query_ids for r in range(1, 6)
    ]
    assert scores == pytest.approx(
        (l2_normalise(vectors)[query_ids] * l2_normalise(vectors)[vec_ids]).sum(axis=1),
        1e-12,
    )
    assert (np.diff(np.reshape(scores, (-1, 5))) <= 0).all()
    measured_recall = len(
        set(zip(query_ids, vec_ids))
        & find_exact_neighbours(vectors, expected_query_ids)
    ) / len(query_ids)
    assert measured_recall == pytest.approx(recalls[0]) and measured_recall >= 0.9
