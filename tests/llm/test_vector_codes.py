"""Tests for product quantisation against brute-force k-means that evaluates every distance."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from pullscribe.llm.pivots import choose_pivots, nearest_entries, pivot_distances
from pullscribe.llm.queries import embedding_codes, load
from pullscribe.llm.vector_codes import (
    QuantiserConfig,
    quantise_embeddings,
    with_label_errors,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def quantize_brute_force(
    vectors: list[list[float]], entries: int = 256
) -> tuple[list, list, list]:
    """Return the codes, squared errors and codebooks. ``vectors`` must be sorted by ID."""
    fixed_point = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors]
    )
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(fixed_point, 4):
        codebook = points[:entries].copy()
        for _ in range(4):
            nearest = compute_squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codes.append(
            compute_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += compute_squared_distances(points, codebook).min(axis=1)
        codebooks.append(codebook.tolist())
    return [bytes(code) for code in zip(*codes)], errors.tolist(), codebooks


def assign(points: np.ndarray, entries: np.ndarray):
    pivots = choose_pivots(entries, 16)
    point_distances, entry_distances = (
        pivot_distances(rows, pivots) for rows in (points, entries)
    )
    return nearest_entries(points, point_distances, entries, entry_distances)


@pytest.mark.parametrize(
    ("spread", "width"), [(3, 2), (4, 5), (600, 16), (2**20, 3), (2**53, 4)]
)
def test_pruned_search_matches_brute_force_including_ties(spread, width):
    points = np.random.default_rng(width).integers(-spread, spread, (700, width))
    entries = points[:256]
    result = assign(points, entries)
    distances = compute_squared_distances(points.astype(object), entries)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.errors.tolist() == distances.min(axis=1).tolist()


def test_pruning_skips_most_distance_evaluations_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (50, 16))
    points = centres[rng.integers(50, size=3000)] + rng.integers(-40, 40, (3000, 16))
    assert assign(points, points[:256]).evaluations < 0.05 * 3000 * 256


def test_handles_edge_case_vectors_duplicates_and_null_labels(spark):
    vectors = (np.random.default_rng(1).integers(-9, 9, (90, 8)) / 3000).tolist()
    vectors[::3] = [vectors[0]] * 30
    input_vectors = [*vectors[:-2], vectors[-2][:3], []]
    vectors[-2:] = [vectors[-2][:3] + [0] * 5, [0] * 8]
    labels = [None if n % 4 else n % 3 for n in range(90)]
    invalid_vectors = [None, [1.0, None], [1.0, math.nan] * 9, [-math.inf]]
    rows = [
        *zip(range(90), input_vectors, labels),
        *((-1, vector, 0) for vector in invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows[::-1])
    )
    encoded_df, codebooks = quantise_embeddings(
        embeddings_df, QuantiserConfig(entries=12)
    )

    codes, errors, expected_codebooks = quantize_brute_force(vectors, entries=12)
    label_errors = Counter()
    for label, error in zip(labels, errors):
        label_errors[label] += error
    assert codebooks.entries.tolist() == expected_codebooks
    assert collect_sorted_rows(with_label_errors(encoded_df)) == [
        (n, labels[n], codes[n], errors[n], label_errors[labels[n]]) for n in range(90)
    ]
    assert collect_sorted_rows(codebooks.encode(embeddings_df)) == collect_sorted_rows(
        encoded_df
    )
    decoded = np.array(
        [vector for _, vector in collect_sorted_rows(codebooks.decode(encoded_df))]
    )
    assert ((1024 * decoded - np.floor(1024 * np.array(vectors))) ** 2).sum(
        1
    ).tolist() == errors


def test_handles_extreme_values_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, [1e300], 1), (5, [-1e300], 1), (5, [-1e300], 2)]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    encoded_df, codebooks = quantise_embeddings(
        embeddings_df, QuantiserConfig(rounds=1)
    )
    assert codebooks.entries[0].tolist() == [[-(2**53)], [-(2**53)], [2**53]]
    assert collect_sorted_rows(encoded_df, "vec_id", "code", "error") == [
        (None, b"\2\0\0\0", 0),
        *[(5, b"\0\0\0\0", 0)] * 2,
    ]
    overflow_df = with_label_errors(
        codebooks.encode(create_df(spark, EMBEDDINGS_SCHEMA, [(1, [0.0], 1), rows[1]]))
    )
    assert collect_sorted_rows(overflow_df, "error", "label_error") == [
        (None, None),
        (0, None),
    ]
    encoded_df, codebooks = quantise_embeddings(
        embeddings_df.limit(0), QuantiserConfig(rounds=1)
    )
    assert (
        with_label_errors(encoded_df).isEmpty()
        and codebooks.encode(embeddings_df).isEmpty()
    )


def test_sample_embeddings_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *collect_sorted_rows(load(spark, data_dir, "embeddings"), "vec_id", "embedding")
    )
    codes, errors, codebooks = quantize_brute_force(vectors)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    actual = collect_sorted_rows(embedding_codes(spark, data_dir).drop("label_error"))
    assert actual == [
        (n, code.hex(), error, digest) for n, code, error in zip(ids, codes, errors)
    ]
