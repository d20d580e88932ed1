"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import re
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pullscribe.llm import language
from pullscribe.llm.language import (
    LandmarkKernel,
    LanguageModel,
    build_character_classes,
    compute_spectra,
)
from pullscribe.llm.queries import document_languages, load
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (1, "the weather is fine and the children are playing with their friends", "en"),
    (2, "der Hund schläft und die Kinder spielen nicht mit ihren Freunden", "de"),
    (3, "сегодня хорошая погода и дети играют со своими друзьями", "ru"),
    (None, "they think that this is the right thing", "en"),
    (4, "unlabelled", None),
    (5, None, "xx"),
    (6, "123", "xx"),
]


def compute_reference_kernel(
    left_texts: list[str], right_texts: list[str]
) -> np.ndarray:
    def extract_ngrams(text: str) -> set:
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return {
            normalised[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalised) - n + 1)
        }

    left_ngrams = [*map(extract_ngrams, left_texts)]
    right_ngrams = [*map(extract_ngrams, right_texts)]
    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.mark.parametrize("step", [2**19, 3], ids=["at once", "in steps"])
def test_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch, step):
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", step)
    texts = ["Banana band", "bandana!!", "a", "", "ана, 12 ab"]
    expected = compute_reference_kernel(texts, texts)
    char_classes = build_character_classes()
    spectra, has_letter = compute_spectra(texts, char_classes)
    assert LandmarkKernel.of(spectra, char_classes).against(spectra) == pytest.approx(
        np.array(expected)
    )
    assert has_letter.tolist() == [True, True, True, False, True]


def generate_synthetic_language_rows(
    alphabets: dict[str, str], docs_per_lang: int, num_words: int, seed: int
) -> list[tuple]:
    """Generate labelled rows of random words drawn from each synthetic language's alphabet."""
    rng = Random(seed)
    labels = [lang for lang in alphabets for _ in range(docs_per_lang)]
    return [
        (n, " ".join(words(rng, num_words, alphabets[lang])), lang)
        for n, lang in enumerate(labels)
    ]


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    alphabets = {"a": "abcdef", "b": "bcdefg", "c": "cdefgh"}
    train_rows = generate_synthetic_language_rows(alphabets, 10, 12, 0)
    test_texts = [
        row[1] for row in generate_synthetic_language_rows(alphabets, 15, 2, 1)
    ]
    _, train_texts, labels = zip(*train_rows)
    targets = np.array(labels)[:, None] == np.array([*alphabets])
    weights = np.linalg.solve(
        compute_reference_kernel(train_texts, train_texts) + 0.01 * np.eye(30), targets
    )
    outputs = np.maximum(compute_reference_kernel(test_texts, train_texts) @ weights, 0)

    model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, train_rows))
    _, predicted, scores = zip(
        *collect_sorted_rows(model.predict(create_documents_df(spark, test_texts)))
    )
    assert predicted == tuple(
        "abc"[class_index] for class_index in outputs.argmax(axis=1)
    )
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1))


def test_identifies_language_of_long_texts_with_large_vocabularies(spark):
    scripts = {
        "la": (0x61, 26),
        "ru": (0x430, 32),
        "ko": (0xAC00, 2000),
        "zh": (0x4E00, 3000),
    }
    alphabets = {
        lang: "".join(map(chr, range(start, start + size)))
        for lang, (start, size) in scripts.items()
    }
    long_rows = generate_synthetic_language_rows(alphabets, 1, 200_000, 1)
    model = LanguageModel.fit(
        create_df(
            spark,
            LABELLED_SCHEMA,
            generate_synthetic_language_rows(alphabets, 40, 200, 0),
        )
    )
    predicted = collect_sorted_rows(
        model.predict(create_df(spark, LABELLED_SCHEMA, long_rows))
    )
    assert [row[1] for row in predicted] == [*scripts] and all(
        row[2] > 0.95 for row in predicted
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    model = LanguageModel.fit(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, EXAMPLES * 2))
    )
    assert model.languages == ["de", "en", "ru"]
    texts = [None, "", "12 ?! \u0301", "THEIR THING", "Kinderspiel"]
    texts.append("1 " * 500_000 + "хорошие дети")
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (None, None), (None, None)]
        )
    )
    rows = collect_sorted_rows(model.predict(docs_df))
    assert [row[1] for row in rows] == ["und"] * 5 + ["en", "de", "ru"]
    assert all(row[2] == 0 for row in rows[:5]) and all(
        0.5 < row[2] <= 1 for row in rows[5:]
    )
    assert model.predict(docs_df.limit(0)).isEmpty()

    untrained_model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, []))
    assert set(
        collect_sorted_rows(untrained_model.predict(docs_df), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_classifies_held_out_documents_without_label_leakage(spark, out, data_root):
    docs_df = load(spark, str(data_root / "sf0.01"), "documents")
    true_labels = dict(collect_sorted_rows(docs_df, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(f"{out}/documents.parquet")
    rows = document_languages(spark, out).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sorted(row.doc_id for row in rows if row.held_out) == held_out_ids
    assert {row.lang_pred for row in rows} <= set(true_labels.values())
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
