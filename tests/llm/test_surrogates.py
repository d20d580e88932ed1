"""Tests for replacing PII with surrogates. All names, numbers and keys here are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from pullscribe.llm.formats import SLOTS, get_cardinality, get_permuted_value
from pullscribe.llm.name_cues import GIVEN_NAMES, HAN_FAMILY_NAMES
from pullscribe.llm.queries import (
    SURROGATE_KEY_SETTING,
    pseudonymised_texts,
    get_surrogate_key,
)
from pullscribe.llm.surrogates import replace_personal_data
from pullscribe.session import session_settings
from tests.llm.support import create_documents_df, query_corpus_rows
from tests.support import collect_sorted_rows

# Maps each input text to the regex that its pseudonymised output must match.
EXPECTED_SURROGATE_PATTERNS = {
    "To jo.ann+x7@mail.example.org.": r"To [a-z]{2}\.[a-z]{3}\+[a-z]\d@\w{4}\.\w{7}\.org\.",
    "иван@почта.рф": r"[а-я]{4}@[а-я]{5}\.рф",
    "+44 20 7946 0958!": r"\+44 \d\d \d{4} \d{4}!",
    "or 020 7946 0958": r"or 0\d\d \d{4} \d{4}",
    "to 12 Elm Street.": r"to [1-9]\d [AEIOU][a-z]{2} Street\.",
    "at 192.0.2.17:80": r"at [12]\d\d\.\d\.\d\.\d\d:80",
    "[2001:DB8::8A2E]": r"\[\d{4}:[A-F]{2}\d::(\d[A-F]){2}\]",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "SSN 000-12-3456": r"SSN \d{3}-\d\d-\d{4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    'TOKEN = "00FF00FF00FF00FF00FF"': r'TOKEN = "(\d\d[A-F]{2}){5}"',
    "use ghp_a1B2a1B2a1B2a1B2a1B2": r"use ghp_([a-z]\d[A-Z]\d){5}",
    "Dr. O'Neil-Marsh": r"Dr\. [A-Z]'[A-Z][a-z]{3}-[A-Z][a-z]{4}",
    "请找王先生，电话415-555-0142。": rf"请找[{''.join(HAN_FAMILY_NAMES)}]先生，电话\d{{3}}-\d{{3}}-\d{{4}}。",
}
TEXTS_WITHOUT_PII = [
    None,
    "",
    "Version 1.2.3.4.5 of 2025-03-09 costs 3.1415926535897932 in New York.",
]
TEXTS_WITHOUT_PII += [
    "At 2025:12 or 12:30:45 call std::abs",
    "Herr Dr. med. kommt",
    "a" * 10**5,
]
TEXTS_WITHOUT_PII += [
    "Pick plan A. Nobody liked what he said. Nobody.",
    "Go Go Go! Go, he shouted.",
]
NARRATIVE_TEXTS = [
    "Mary Quill met Peter Quill. Later Ms. Quill said that Mary and Quill, not Quills, agree.",
    "Mr Quill has (415) 555-0100, +1 415.555.0100 "
    "and jo@example.org, JO@EXAMPLE.ORG, al@example.org",
    "Анна Белова и Иван Белов",
    "filler " * 30_000 + "4111111111111111",
]
TEXTS = [
    *EXPECTED_SURROGATE_PATTERNS,
    *TEXTS_WITHOUT_PII,
    *NARRATIVE_TEXTS,
    NARRATIVE_TEXTS[0],
]


def apply_surrogates(spark, texts: list, key: str = "one key") -> list:
    result_df = replace_personal_data(create_documents_df(spark, texts), key)
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def rewritten(session) -> dict:
    results = apply_surrogates(session, TEXTS)
    assert len(set(zip(TEXTS, results, strict=True))) == len(set(TEXTS))
    return dict(zip(TEXTS, results))


@pytest.mark.parametrize(
    "text", EXPECTED_SURROGATE_PATTERNS, ids=range(len(EXPECTED_SURROGATE_PATTERNS))
)
def test_preserves_format_and_script(rewritten, text):
    assert (
        re.fullmatch(EXPECTED_SURROGATE_PATTERNS[text], rewritten[text])
        and rewritten[text] != text
    )


def test_texts_without_pii_are_unchanged(rewritten):
    assert [rewritten[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII


def test_names_preserve_gender_and_coreference(rewritten):
    pattern = r"(\w+) (\w{5}) met (\w+) \2\. Later Ms\. \2 said that \1 and \2, not Quills, agree\."
    female_name, surname, male_name = re.fullmatch(
        pattern, rewritten[NARRATIVE_TEXTS[0]]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, surname, male_name} & {"Mary", "Quill", "Peter"}
    assert rewritten[NARRATIVE_TEXTS[1]].startswith(f"Mr {surname} has")
    female_name, stem, male_name = re.fullmatch(
        r"(\w+) (\w+)ова и (\w+) \2ов", rewritten[NARRATIVE_TEXTS[2]]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{2}", stem) and stem != "Бел"


def test_entity_gets_same_surrogate_across_formats(rewritten):
    pattern = (
        r"has \((\d+)\) (\d+)-(\d+), \+1 \1\.\2\.\3 and (\w+)(@\S+), (\S+), (\w+)\5$"
    )
    *_, mailbox, domain, uppercase_email, other_mailbox = re.search(
        pattern, rewritten[NARRATIVE_TEXTS[1]]
    ).groups()
    assert uppercase_email == (mailbox + domain).upper() and other_mailbox != mailbox
    assert rewritten["or 020 7946 0958"][4:] == rewritten["+44 20 7946 0958!"][4:-1]
    card_number = rewritten["4111 1111 1111 1111"].replace(" ", "")
    assert rewritten[NARRATIVE_TEXTS[3]] == "filler " * 30_000 + card_number
    luhn_terms = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(card_number))
    ]
    assert sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0


def test_iban_surrogate_has_valid_check_digits(rewritten):
    iban = rewritten["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_depend_on_key_not_on_other_documents(spark, rewritten):
    assert apply_surrogates(spark, list(EXPECTED_SURROGATE_PATTERNS)) == [
        rewritten[text] for text in EXPECTED_SURROGATE_PATTERNS
    ]
    assert not set(
        apply_surrogates(spark, list(EXPECTED_SURROGATE_PATTERNS), "another key")
    ) & set(rewritten.values())


def test_surrogates_stay_unique_in_dense_and_exhausted_formats(spark):
    dense_values = [".".join(str(number)) for number in range(1111, 2611)]
    exhausted_values = [
        f"Mr. {first}{second}" for first in "AEIOU" for second in "aeiou"
    ]
    results = apply_surrogates(spark, dense_values + exhausted_values)
    assert len({*results, *dense_values, *exhausted_values}) == 2 * len(results)
    assert all(
        re.fullmatch(r"\d(\.\d){3}", address)
        for address in results[: len(dense_values)]
    )


def test_seeded_permutation_covers_every_value_of_format(spark):
    format_col = F.lit(f"{SLOTS['octet 2']}-{SLOTS['latin vowel']}{SLOTS['digit']}")
    permuted_cols = [
        get_permuted_value(format_col, F.lit(seed), F.col("id"))
        for seed in ("one", "another")
    ]
    _, cardinalities, permutation_a, permutation_b = zip(
        *spark.range(4500)
        .select("id", get_cardinality(format_col), *permuted_cols)
        .collect()
    )
    expected = [
        "{}-{}{}".format(*parts)
        for parts in product(range(10, 100), "aeiou", range(10))
    ]
    assert (
        sorted(permutation_a) == sorted(permutation_b) == expected
        and permutation_a != permutation_b
        and set(cardinalities) == {4500}
    )


@pytest.mark.parametrize("count", [3000, 5000, 5003])
def test_preserves_format_until_its_values_are_exhausted(spark, count):
    addresses = [".".join(f"{number:04}") for number in range(count)]
    results = apply_surrogates(spark, addresses)
    assert len({*results, *addresses}) == 2 * count
    assert sum(len(address) == 7 for address in results) == min(count, 10_000 - count)
    assert all(re.fullmatch(r"\d\d?(\.\d){3}", address) for address in results)


def test_warns_when_using_default_key(spark):
    with pytest.warns(UserWarning, match=SURROGATE_KEY_SETTING):
        get_surrogate_key(spark)
    with session_settings(spark, {SURROGATE_KEY_SETTING: "made up"}):
        assert get_surrogate_key(spark) == "made up"


def test_preserves_other_columns_and_handles_empty_input(spark):
    documents_df = create_documents_df(spark, ["a@example.org b@example.org", "clean"])
    result_df = replace_personal_data(documents_df, "key")
    assert sorted(result_df.columns) == sorted(documents_df.columns)
    assert collect_sorted_rows(result_df, "doc_id", "n_entities", "row") == [
        (0, 2, "row"),
        (1, 0, "row"),
    ]
    assert replace_personal_data(documents_df.limit(0), "key").isEmpty()


def test_replaces_pii_in_sample_documents(spark, data_root):
    pii_pattern = re.compile(
        r'\w+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+|\b\d{16}\b|\w{40}(?=")'
    )
    original_texts = dict(
        list(
            query_corpus_rows(
                data_root / "sf0.01", "SELECT doc_id, text FROM documents"
            )
        )
    )
    results = collect_sorted_rows(pseudonymised_texts(spark, str(data_root / "sf0.01")))
    assert len(results) == len(original_texts) and sum(row[2] for row in results) > 50
    for doc_id, text, count in results:
        pii_values = pii_pattern.findall(original_texts[doc_id])
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert len(text) == len(original_texts[doc_id]) and (
            count or text == original_texts[doc_id]
        )
