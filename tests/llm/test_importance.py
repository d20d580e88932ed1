"""Tests for importance resampling: held-out accuracy, sampling distribution and edge cases."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pullscribe.llm.importance import (
    ImportanceModel,
    hash_ngrams,
    filter_resampled,
    sample_target_documents,
    resample,
)
from pullscribe.llm.queries import load, quality_selection
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def indifferent(session) -> ImportanceModel:
    empty_df = create_df(session, DOCUMENTS_SCHEMA, [])
    return ImportanceModel.fit(empty_df, empty_df)


def test_log_weights_match_reference_ngram_models(spark):
    def extract_features(text: str) -> list[int]:
        # Hash each word separately with its two preceding words to rule out batching effects.
        tokens = text.split()
        windows = [" ".join(tokens[max(n - 2, 0) : n + 1]) for n in range(len(tokens))]
        return [
            bucket
            for window in windows
            for bucket in hash_ngrams(pa.array([window]))[0][:, -1]
        ]

    rng = Random(4)
    target_texts = [generate_prose(rng, 5) for _ in range(20)]
    texts = (
        target_texts
        + [text.upper().replace(" ", "!! ") for text in target_texts[:8]]
        + ["so so so", ""]
    )
    model = ImportanceModel.fit(
        create_documents_df(spark, texts), create_documents_df(spark, target_texts)
    )
    raw, target = (
        Counter(f for text in corpus for f in extract_features(text))
        for corpus in (texts, target_texts)
    )

    def compute_log_ratio(feature: int) -> float:
        raw_prob = (raw[feature] + 1) / (raw.total() + len(model.log_ratios))
        return np.log(
            (target[feature] + 100_000 * raw_prob)
            / (target.total() + 100_000)
            / raw_prob
        )

    log_ratios = {feature: compute_log_ratio(feature) for feature in raw}
    expected = [sum(map(log_ratios.get, extract_features(text))) for text in texts]
    _, weights = zip(
        *collect_sorted_rows(
            resample(create_documents_df(spark, texts), model), "doc_id", "log_weight"
        )
    )
    assert weights == pytest.approx(expected, abs=1e-4) and min(weights[:20]) > max(
        weights[20:28]
    )


def test_predicts_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        load(spark, str(data_root / "sf0.01"), name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    model = ImportanceModel.fit(
        docs_df, sample_target_documents(docs_df, labels_df.filter(~is_held_out))
    )
    scored_df = resample(docs_df, model).join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_drops_short_corrupted_text_and_keeps_short_clean_text(spark, data_root):
    docs_df, labels_df = (
        load(spark, str(data_root / "sf0.01"), name) for name in ("documents", "labels")
    )
    model = ImportanceModel.fit(docs_df, sample_target_documents(docs_df, labels_df))
    # Both the corrupted and the clean texts are synthetic.
    corrupted = [
        " ".join("That*** the### and%%% of&&& to*** in###".split()[:n])
        for n in range(2, 7)
    ]
    clean = ["That is.", "It is the one.", "And that is in the one.", "", None]
    short_docs_df = create_documents_df(spark, clean + corrupted)
    expected = [(n,) for n in range(len(clean))]
    assert (
        collect_sorted_rows(resample(short_docs_df, model).filter("kept"), "doc_id")
        == expected
    )
    assert (
        collect_sorted_rows(filter_resampled(short_docs_df, model), "doc_id")
        == expected
    )


def test_short_corrupted_text_does_not_displace_lower_weight_long_text(
    spark, indifferent
):
    # Synthetic texts: the long one has a log weight of -30 and the corrupted one -15.
    long_text, corrupted_text = "word " * 1000, "That*** atly.###"
    log_ratios = np.full(indifferent.log_ratios.shape, -0.01)
    log_ratios[hash_ngrams(pa.array([corrupted_text]))[0]] = -2.5
    scored_df = resample(
        create_documents_df(spark, [long_text, corrupted_text]),
        ImportanceModel(log_ratios),
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_target_sample_respects_limit_and_quality_labels(spark):
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, n % 3 or None) for n in range(90)] * 2
    )
    target = collect_sorted_rows(
        sample_target_documents(
            create_documents_df(spark, ["text"] * 90), labels_df, limit=10
        ),
        "doc_id",
    )
    assert 5 <= len(target) <= 10 and all(doc_id % 3 == 1 for (doc_id,) in target)


@pytest.mark.parametrize("k", [0, 7, 1000])
def test_keeps_top_k_by_perturbed_weight(spark, indifferent, k):
    model = ImportanceModel(
        np.random.default_rng(0).normal(0, 0.1, indifferent.log_ratios.shape)
    )
    rng = Random(1)
    docs_df = create_documents_df(
        spark, [None, *(generate_prose(rng, size) for size in [0, 5000] + [2] * 40)]
    )
    rows = sorted(resample(docs_df, model, k).collect(), key=lambda row: -row.perturbed)
    assert [row.kept for row in rows] == [rank < k for rank in range(43)]
    assert [row.log_weight for row in rows if row.doc_id < 2] == [0.0, 0.0]
    sampled_df = filter_resampled(docs_df.repartition(3), model, k)
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_rows(sampled_df, "doc_id") == sorted(
        (row.doc_id,) for row in rows[:k]
    )


def test_small_sample_is_proportional_to_weights(spark, indifferent):
    # Each word ends three n-grams, so a one-word text has three times the weight of an empty one.
    model = ImportanceModel(np.full(indifferent.log_ratios.shape, np.log(3) / 3))
    sampled_df = resample(
        create_documents_df(spark, ["word", ""] * 10_000), model, k=600
    ).filter("kept")
    assert sampled_df.filter("doc_id % 2 = 0").count() / 600 == pytest.approx(
        0.75, abs=0.05
    )


def test_duplicates_are_sampled_together_and_empty_target_keeps_all_rows(
    spark, indifferent
):
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(None, "a"), (None, "a"), (1, None), (1, None)]
        )
    )
    assert [row.kept for row in resample(docs_df, indifferent).collect()] == [True] * 4
    assert (
        len(set(sampled_rows := filter_resampled(docs_df, indifferent, k=1).collect()))
        == 1
        < len(sampled_rows)
    )
    assert resample(docs_df.limit(0), indifferent).isEmpty()


def test_quality_selection_covers_every_document(spark, data_root):
    rows = collect_sorted_rows(
        quality_selection(spark, str(data_root / "sf0.001")), "doc_id", "kept"
    )
    assert [doc_id for doc_id, _ in rows] == list(range(200))
    assert 150 < sum(kept for _, kept in rows) < 195
