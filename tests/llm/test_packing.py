"""Tests that packing places each token once, without gaps, in a near-minimal number of sequences."""

import zlib
from collections import Counter
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pullscribe.llm.bpe import BpeTokenizer, get_vocabulary_path
from pullscribe.llm.configurations import (
    plan_sequences,
    price_configurations,
    solve_fractional,
)
from pullscribe.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from pullscribe.llm.queries import WORD_VOCABULARY, packed_chunks
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    query_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long, sequence_id string"


def count_gapless_sequences(packed_df, capacity: int) -> int:
    rows = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    for _, chunks in groupby(rows, itemgetter(0)):
        _, offsets, lengths = zip(*chunks)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len({row[0] for row in rows})


def test_pricing_matches_exhaustive_search():
    values = np.full(13, -np.inf)
    values[[2, 3, 5, 7, 12]] = [1.1, 2.3, 3.1, -1.0, 0.5]
    lengths = np.flatnonzero(np.isfinite(values)).tolist()
    feasible_configs = [
        c
        for n in range(7)
        for c in combinations_with_replacement(lengths, n)
        if sum(c) <= 12
    ]
    for seed_length, config in zip(lengths, price_configurations(values), strict=True):
        best_value = max(
            values[list(c)].sum() for c in feasible_configs if seed_length in c
        )
        assert seed_length in config and sum(config) <= 12
        assert values[list(config)].sum() == pytest.approx(best_value)


def test_linear_program_finds_optimum_on_best_fit_worst_case():
    histogram = np.zeros(2049, np.int64)
    histogram[[1030, 530, 520, 490]] = np.array([6, 6, 6, 12]) * 10**9
    assert sum(plan_sequences(histogram).values()) == pytest.approx(9 * 10**9, rel=1e-3)


def test_linear_program_approaches_lower_bound_on_hard_to_pack_lengths():
    histogram = np.bincount(
        np.random.default_rng(0).integers(110, 225, 50_000), minlength=513
    )
    lower_bound = histogram @ np.arange(513) / 512
    assert sum(solve_fractional(histogram).values()) == pytest.approx(
        lower_bound, rel=0.005
    )
    assert sum(plan_sequences(histogram).values()) < 1.01 * lower_bound


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=24))
def test_plan_assigns_every_chunk_exactly_once(counts):
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(lengths) <= len(counts)
        planned_counts.update(
            {length: lengths.count(length) * num_sequences for length in lengths}
        )
    assert planned_counts == +Counter(dict(enumerate(counts, 1)))


def test_chunks_and_assembles_edge_case_documents_without_token_loss(spark):
    rows = [(1, None), (2, ""), (3, "a " * 7), (4, "a " * 8), (None, "a " * 500)] + [
        (6, "a")
    ] * 2
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    packed_df = pack_chunks(
        chunk_documents(docs_df, BpeTokenizer(get_vocabulary_path(WORD_VOCABULARY)), 8),
        8,
    )
    chunks = collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length")
    assert chunks[:63] == [(None, n, 8 * n, 8) for n in range(62)] + [
        (None, 62, 496, 5)
    ]
    assert chunks[63:67] == [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 8), (4, 0, 0, 8)]
    assert chunks[67:] == [(4, 1, 8, 1), (6, 0, 0, 2), (6, 0, 0, 2)]
    assert count_gapless_sequences(packed_df, 8) == 66
    sequences = assemble_sequences(packed_df).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert (
        sorted(Counter(token_ids).values()) == [7, 517] and (token_ids == 0).sum() == 7
    )


def test_chunks_with_invalid_length_are_kept_unassigned(spark):
    rows = [(n, 0, length, "old") for n, length in enumerate([None, 0, 9, 8])]
    packed_df = pack_chunks(
        with_conflicting_columns(create_df(spark, PIECES_SCHEMA, rows)), 8
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "sequence_id", "offset", "position"
    ) == [
        *[(n, None, None, "position") for n in range(3)],
        (3, 0, 0, "position"),
    ]
    assert pack_chunks(create_df(spark, PIECES_SCHEMA, []), 8).isEmpty()


def test_sample_corpus_matches_reference_tokenizer_and_packs_tightly(spark, data_root):
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(WORD_VOCABULARY))
    expected = []
    for doc_id, text in query_corpus_rows(
        data_root / "sf0.001", "SELECT doc_id, text FROM documents"
    ):
        token_ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    packed_df = packed_chunks(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )
