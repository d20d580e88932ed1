"""Tests that the Jaccard join finds the same pairs and components as a brute-force comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from pullscribe.llm import jaccard
from pullscribe.llm.components import connected_components
from pullscribe.llm.crowd_search import Buckets, HotBucketSearch
from pullscribe.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from pullscribe.llm.partenum import PartEnum
from pullscribe.llm.queries import near_duplicate_groups
from pullscribe.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    query_corpus_rows,
    words,
)
from tests.support import create_df, collect_sorted_rows


def shingles(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)) if tokens}


def meets_jaccard_threshold(a: set, b: set, percent: int = 75) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def cluster_brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingle_sets[n]), label) for n, label in enumerate(labels)]


def generate_edge_case_texts(rng: Random) -> list[str | None]:
    """Generate truncated, edited, sliding-window and boilerplate texts on both sides of the threshold."""
    token_lists = []
    for size in (4, 8, 16, 32, 36, 128, 3000):
        base = words(rng, size + 4)
        token_lists += [base, base[: size * 3 // 4 + 4], base[-(size * 3 // 4 + 3) :]]
    for length in (30, 70, 120):
        base = words(rng, length)
        for _ in range(40):
            edit_positions = rng.sample(range(length), rng.randrange(1, 5))
            token_lists.append(
                [
                    rng.choice("xy") if n in edit_positions else w
                    for n, w in enumerate(base)
                ]
            )
    window_source = words(rng, 400)
    boilerplate = words(rng, 40)
    token_lists += [window_source[start : start + 74] for start in range(0, 300, 10)]
    token_lists += [boilerplate + words(rng, rng.randrange(2, 25)) for _ in range(60)]
    token_lists += [rng.choices("ab", k=rng.randrange(1, 30)) for _ in range(80)]
    texts = [" ".join(tokens) for tokens in token_lists]
    texts += rng.sample(texts, 30)
    texts += [None, None, "", " \n", "É é", "é É", "É\té", "X  y", "x Y"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "scheme": PartEnum(parts=4, errors=2),
            "bucket_postings": 60,
            "block_shingles": 400,
        },
    ],
    ids=["default", "hot shingles and small blocks"],
)
def test_components_match_brute_force(spark, monkeypatch, options):
    if options:
        monkeypatch.setattr(jaccard, "REACH_GROWTH", 4)
    texts = generate_edge_case_texts(Random(len(options)))
    assert collect_sorted_rows(
        jaccard_components(create_documents_df(spark, texts), **options)
    ) == cluster_brute_force(texts)


def generate_templated_texts(count: int) -> tuple[list[str], np.ndarray]:
    """Return 200-word texts and their 12 slot values. Texts sharing 7 or more are near-duplicates."""
    base = words(Random(0), 200)
    slot_values = np.random.default_rng(0).integers(10, size=(count, 12))
    slots = [
        {8 + 16 * slot: f"{slot}x{value}" for slot, value in enumerate(row)}
        for row in slot_values
    ]
    return [
        " ".join(doc_slots.get(n, word) for n, word in enumerate(base))
        for doc_slots in slots
    ], slot_values


def test_prunes_candidates_for_templated_texts_without_losing_matches(spark):
    texts, slot_values = generate_templated_texts(4000)
    adjacency, labels = (slot_values[:, None] == slot_values).sum(
        axis=2
    ) >= 7, np.arange(4000)
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, 4000).min(axis=1)
    ):
        labels = min_labels
    comparisons = spark.sparkContext.accumulator(0)
    result_df = jaccard_components(
        create_documents_df(spark, texts), bucket_postings=300_000, compared=comparisons
    )
    assert collect_sorted_rows(result_df) == [
        (n, 196, label) for n, label in enumerate(labels)
    ]
    assert len(set(labels)) < 3800 and 0 < comparisons.value < 0.05 * 4000 * 3999 / 2


@pytest.mark.parametrize("seed", range(4))
def test_hot_bucket_search_finds_all_pairs_and_overlaps(seed):
    rng = Random(seed)
    base = words(Random(seed), 150)
    shingle_sets = []
    for _ in range(400):
        edits = {
            position: str(rng.randrange(3 + 3 * seed)) for position in range(6, 150, 15)
        }
        edits |= {rng.randrange(150): "noise" for _ in range(rng.randrange(3))}
        tokens = [edits.get(n, word) for n, word in enumerate(base)]
        shingle_sets.append(
            shingles(" ".join(tokens[: rng.choice([150, 150, 140, 110])]))
        )
    hashes = {
        shingle: rng.getrandbits(63) for shingle in sorted(set().union(*shingle_sets))
    }
    sizes = np.array([*map(len, shingle_sets)])
    rows = np.arange(400)
    buckets = Buckets(
        np.ones(400, np.uint64), rows, 0 * rows, np.cumsum(sizes) - sizes, sizes
    )
    flat_hashes = np.array([hashes[shingle] for doc in shingle_sets for shingle in doc])
    overlaps = Counter()
    for links in HotBucketSearch(sizes, rows, 75).links(buckets, flat_hashes):
        for a, b, overlap in zip(*links):
            overlaps[min(a, b), max(a, b)] = max(
                overlap, overlaps[min(a, b), max(a, b)]
            )
    pairs = [
        (a, b)
        for a, b in combinations(rows, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    assert pairs and overlaps == {
        (a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in pairs
    }


@pytest.mark.parametrize("crowded", [False, True], ids=["tiles", "crowds"])
def test_pairs_and_link_counts_match_brute_force(spark, monkeypatch, crowded):
    texts, options = generate_edge_case_texts(Random(5)), {}
    if crowded:
        monkeypatch.setattr(jaccard, "CROWD_SETS", 12)
        texts, options = texts + generate_templated_texts(300)[0], {
            "bucket_postings": 2500
        }
    shingle_sets = [shingles(text) for text in texts]
    set_ids = [
        shingle_sets.index(doc) if doc else n for n, doc in enumerate(shingle_sets)
    ]
    expected_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(set_ids)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    expected_counts = [
        (
            n,
            len(doc),
            set_ids[n],
            sum(meets_jaccard_threshold(doc, other) for other in shingle_sets)
            - bool(doc),
        )
        for n, doc in enumerate(shingle_sets)
    ]
    null_id_df = create_df(spark, DOCUMENTS_SCHEMA, [(None, "x y")])
    docs_df = create_documents_df(spark, texts).select("doc_id", "text", "size")
    docs_df = docs_df.unionByName(null_id_df, allowMissingColumns=True)
    result = jaccard_join(docs_df, block_shingles=1500, **options)
    assert collect_sorted_rows(result.pairs) == expected_pairs
    assert collect_sorted_rows(result.count_links()) == expected_counts


def test_empty_input_produces_no_pairs(spark):
    result = jaccard_join(create_documents_df(spark, []))
    assert result.pairs.isEmpty() and result.count_links().isEmpty()


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(70, 5, 2), PartEnum(90, 2, 0)], ids=str
)
def test_sets_at_threshold_always_share_a_signature(spark, scheme):
    rng, shingle_sets = Random(1), []
    for overlap in [*range(1, 200), 767, 768, 1024]:
        differences = overlap * (100 - scheme.percent) // scheme.percent
        hashes = [rng.getrandbits(63) for _ in range(overlap + differences)]
        split_index = overlap + rng.choice([0, differences // 2, differences])
        shingle_sets += [hashes[:split_index], hashes[:overlap] + hashes[split_index:]]
        assert meets_jaccard_threshold(
            set(shingle_sets[-2]), set(shingle_sets[-1]), scheme.percent
        )
    rows = [
        (n, len(core), core, bytes(x % 3 + 1 for x in core))
        for n, core in enumerate(shingle_sets)
    ]
    cores_df = create_df(
        spark, "set_id long, size int, core array<long>, frequencies binary", rows
    )
    signatures = [set() for _ in shingle_sets]
    for signature, set_id in collect_sorted_rows(
        scheme.sign(cores_df), "signature", "set_id"
    ):
        signatures[set_id].add(signature)
    assert all(a & b for a, b in zip(signatures[::2], signatures[1::2]))
    assert sum(bool(a & b) for a, b in zip(signatures[1::2], signatures[2::2])) <= 5


def test_rejects_threshold_too_low_to_prune_candidates():
    with pytest.raises(ValueError, match="percent"):
        PartEnum(50)


def test_connected_components_handles_path_and_star_graphs(spark):
    rng = Random(2)
    path, star = ([rng.getrandbits(63) for _ in range(size)] for size in (40, 500))
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star)]
    expected = [
        (node, min(nodes))
        for nodes in (path, star)
        for node in nodes
        if node > min(nodes)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    ) == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "a b"), (7, "a b"), (7, "a b"), (None, "c"), (9, None)],
    )
    expected = [(None, 1, None), (None, 1, 7), (7, 1, 7), (7, 1, 7), (9, 0, 9)]
    assert collect_sorted_rows(jaccard_components(docs_df)) == expected
    assert jaccard_components(docs_df.limit(0)).isEmpty()


def test_dedup_keeps_first_document_per_group_and_all_blank_texts(spark):
    text = " ".join(words(Random(3), 60))
    docs_df = create_documents_df(
        spark, [None, None, "", " ", text, f"{text} more", text.upper(), "other"]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "size") == [
        (n, "size") for n in (0, 1, 2, 3, 4, 7)
    ]


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    result_df = near_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert Counter(collect_sorted_rows(result_df)) == query_corpus_rows(
        data_root / "sf0.01", NEAR_DUPLICATE_GROUPS
    )
