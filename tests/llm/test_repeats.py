"""Tests for repeated substring removal against a brute-force count of all substrings."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pullscribe.llm import repeats
from pullscribe.llm.queries import load, repeated_passages
from pullscribe.llm.repeats import remove_repeated_substrings
from pullscribe.llm.suffixes import (
    compute_bucket_pointers,
    find_window_runs,
    get_anchor_range,
)
from tests.llm.support import DOCUMENTS_SCHEMA, create_documents_df, generate_prose
from tests.support import create_df, collect_sorted_rows

SHORT_BYTES = st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes)
REPETITIVE_BYTES = st.tuples(SHORT_BYTES, SHORT_BYTES).map(
    lambda pair: pair[0] * 3 + pair[1] + pair[0]
)


def remove_repeats_brute_force(texts: list[str | None], length: int) -> list[tuple]:
    """Return the byte length, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(text) - length + 1) for text in encoded]
    counts = Counter(
        hash(text[n : n + length])
        for text, starts in zip(encoded, window_starts)
        for n in starts
    )
    results = []
    for text, starts in zip(encoded, window_starts):
        mask = bytearray(len(text))
        for start in starts:
            if counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        remaining = bytes(value for value, masked in zip(text, mask) if not masked)
        results.append(
            (len(text), [match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 70))
def test_bucket_pointers_match_sorted_suffix_ranks(data, depth):
    pointers = compute_bucket_pointers(np.frombuffer(data + b"$", np.uint8), depth)
    prefixes = [(data + b"$")[n : n + depth] for n in range(len(data) + 1)]
    assert pointers.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=3),
    st.integers(1, 40),
    st.integers(0, 2),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, length, splits
):
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    width = max(get_anchor_range(length) // 4**splits, 1)
    covered = []
    buckets = {}
    for runs in find_window_runs(np.frombuffer(data, np.uint8), bounds, length, width):
        for start, end, bucket, _ in zip(*runs):
            covered += range(start, end)
            for offset in range(start, end):
                assert (
                    buckets.setdefault(data[offset : offset + length], bucket) == bucket
                )
    assert covered == [
        n for a, b in zip(bounds, bounds[1:]) for n in range(a, b - length + 1)
    ]


def generate_edge_case_texts(rng: Random, length: int) -> list[str | None]:
    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size))

    texts = [None, "", "\0" * length, "a" * (length + 1), "b" * length, "é😀" * length]
    for size in (length - 1, length, length + 1, 3 * length):
        passage = random_text(size)
        texts += [
            f"{random_text(700)}1{passage}2{random_text(30)}",
            f"{passage}3",
            f"4{passage}",
        ]
    repeated = random_text(length + 9)
    split_text = random_text(length + 20)
    common = random_text(2 * length)
    texts += [
        f"{repeated}5{repeated}",
        split_text,
        split_text[:30],
        split_text[30:],
        f"é{repeated}",
        f"©{repeated}",
    ]
    texts += [
        random_text(length) + common[rng.randrange(9) :] + random_text(length)
        for _ in range(60)
    ]
    return texts + [random_text(900)] * 3


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 2**17), (30, 300), (1, 2**17)]
)
def test_removed_spans_match_brute_force(spark, length, bucket_bytes):
    texts = generate_edge_case_texts(Random(length), length)
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts), length, bucket_bytes
    )
    assert [
        row[1:4] for row in collect_sorted_rows(result_df)
    ] == remove_repeats_brute_force(texts, length)


def test_buckets_stay_within_size_limit_when_all_texts_share_a_passage(spark):
    rng = Random(1)
    passage = generate_prose(rng, 8)
    texts = [
        (generate_prose(rng, 6) + passage + generate_prose(rng, 6)).encode()
        for _ in range(300)
    ]
    rows = [
        (n, n, text, [{"start": 0, "end": len(text) - 399}])
        for n, text in enumerate(texts)
    ]
    schema = (
        "id long, digest long, bytes binary, open array<struct<start: int, end: int>>"
    )
    candidates_df = repeats._bucket_candidates(
        create_df(spark, schema, rows), 400, 40_000
    )
    bucket_sizes_df = candidates_df.groupBy("bucket").agg(
        F.sum(F.length("bytes")).alias("load")
    )
    assert bucket_sizes_df.agg(F.max("load")).first()[0] <= 40_000
    window_count = candidates_df.agg(
        F.sum(F.col("copies") * (F.length("bytes") - 399))
    ).first()[0]
    assert window_count == sum(len(text) - 399 for text in texts)


def test_handles_long_texts_split_characters_duplicate_rows_and_empty_input(spark):
    long_text = Random(2).randbytes(600_000).hex()
    duplicate_text = Random(3).randbytes(300).hex()
    # The repeat crosses a chunk boundary of the long text and starts inside a multibyte character.
    middle = long_text[524_000:524_600]
    rows = [
        (None, long_text),
        (None, f"é{middle}"),
        (1, f"©{middle}"),
        (2, "ab" * 400_000),
    ]
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, [*rows, (3, duplicate_text), (3, duplicate_text)]
    )
    assert collect_sorted_rows(
        remove_repeated_substrings(documents_df), "doc_id", "removed", "text"
    ) == [
        (None, [(1, 602)], "�"),
        (None, [(524_000, 524_600)], long_text.replace(middle, "")),
        (1, [(1, 602)], "�"),
        (2, [(0, 800_000)], ""),
        *[(3, [(0, 600)], "")] * 2,
    ]
    assert remove_repeated_substrings(documents_df.limit(0)).isEmpty()


def test_query_applies_threshold_in_bytes_and_reports_input_size(spark, out):
    # Synthetic passages: 80 words in 399 bytes, 80 words in 400 bytes, and 40 words in 400 bytes.
    below_threshold = " ".join(f"a{n:03}" for n in range(80))
    at_threshold = " ".join(f"b{n:03}" for n in range(80)) + "."
    multibyte = " ".join(f"ééé{n:03}" for n in range(40)) + "."
    texts = [
        f"{a}{passage}{b}"
        for passage in (below_threshold, at_threshold, multibyte)
        for a, b in ("<>", "[]")
    ]
    create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).write.parquet(
        f"{out}/documents.parquet"
    )
    expected_counts = [(401, 0, 0)] * 2 + [(402, 400, 1)] * 4
    expected_texts = [*texts[:2], "<>", "[]", "<>", "[]"]
    assert collect_sorted_rows(repeated_passages(spark, out)) == [
        (n, *expected_counts[n], hashlib.sha256(expected_texts[n].encode()).hexdigest())
        for n in range(6)
    ]


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *collect_sorted_rows(load(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            ids, remove_repeats_brute_force(texts, 400)
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, data_dir)) == expected
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected)
