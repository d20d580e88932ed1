"""Tests for spelling variant grouping against a brute-force comparison of all word pairs."""

import re
from collections import Counter
from itertools import product
from os.path import commonprefix
from random import Random

import pytest

from pullscribe.llm.queries import load, spelling_variants
from pullscribe.llm.spelling import ReducedWords, group_spelling_variants, extract_words
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(commonprefix([a, b]))
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def correct_spelling_brute_force(counts: Counter, min_length: int = 6) -> list[tuple]:
    words = sorted(
        word for word, n in counts.items() if len(word) >= min_length and n >= 5
    )
    neighbours = {
        word: [other for other in words if is_within_one_edit(word, other)]
        for word in words
    }
    top_neighbour = {
        word: max(neighbours[word], key=counts.get, default=word) for word in words
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in words
    ]


def runs_of(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def test_neighbourhood_contains_each_reduced_word_within_one_edit_once():
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["", "a", "aab", "banana"]
    codes_by_word = [[] for _ in words]
    for word_indices, codes in ReducedWords(words, 3).neighbourhoods():
        for word_index, code in zip(word_indices, codes):
            codes_by_word[word_index].append(code)
    for word, codes in zip(words, codes_by_word):
        edits = product(range(len(word) + 1), ["", *letters], (0, 1))
        variants = [
            word[:offset] + inserted + word[offset + num_deleted :]
            for offset, inserted, num_deleted in edits
        ]
        assert sorted(codes) == sorted(set(ReducedWords(variants, 3).codes))


@pytest.mark.parametrize(
    "options", [{}, {"symbols": 2, "words_per_bucket": 8}], ids=str
)
def test_dense_vocabulary_with_ties_and_chains_matches_brute_force(spark, options):
    rng = Random(0)
    words = ("".join(rng.choices("abé😀￮", k=rng.randint(1, 5))) for _ in range(700))
    counts = Counter({word: rng.choice([4, 5, 5, 24, 25, 25, 125]) for word in words})
    counts |= {"x" * (8 + n): 5 ** (n + 1) for n in range(5)}
    rows = [(word,) for word in counts.elements()] + [(None,), ("",)] * 5
    result_df = group_spelling_variants(
        with_conflicting_columns(create_df(spark, "word string", rows)), 2, **options
    )
    assert collect_sorted_rows(result_df) == correct_spelling_brute_force(counts, 2)
    assert ("x" * 8, "x" * 9, "x" * 12, 5, 1, 25) in collect_sorted_rows(result_df)


def test_handles_edge_case_texts_long_words_and_empty_input(spark):
    long_word = "".join(Random(1).choices("abc", k=100_000))
    texts = (
        [None, "", "ÉCOLES, Écoles-écoles3short"] * 5
        + [long_word] * 25
        + [long_word[1:]] * 5
    )
    documents_df = create_documents_df(spark, texts)
    assert set(
        collect_sorted_rows(group_spelling_variants(extract_words(documents_df)))
    ) == {
        ("Écoles", None, "Écoles", 10, 1, None),
        ("écoles", None, "écoles", 5, 1, None),
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    }
    assert group_spelling_variants(extract_words(documents_df.limit(0))).isEmpty()


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_sorted_rows(load(spark, data_dir, "documents"), "text")
    counts = Counter(word for (text,) in texts for word in runs_of(text))
    assert collect_sorted_rows(
        spelling_variants(spark, data_dir)
    ) == correct_spelling_brute_force(counts)
