"""Quality selection by importance resampling (Xie et al., "Data selection for language models via
importance resampling", 2023).

Two bag-of-n-grams models over hashed features are fitted, one to target text and one to the whole
raw corpus. A document's importance weight is the ratio of its likelihoods. Adding Gumbel noise to
the log weights and keeping the top k samples k documents by weight, without replacement.

The features are word unigrams, and unigrams and bigrams of word *shapes*. A shape encodes how a
word begins and ends and whether it repeats the previous word, which generalises to words and
languages that do not occur in the target.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import text_or_empty, deterministic_uniform
from pullscribe.operators.ordered import add_row_numbers
from pullscribe.sources.scratch import materialize

# Maximum number of documents labelled as high quality that are used to fit the target model.
MAX_TARGET_DOCUMENTS = 50_000
# A log weight is a sum over n words, so for good texts its spread grows with sqrt(n).
# A text below the threshold (``floor``) of -NOISE_SCALE * sqrt(n) is clearly not target text.
NOISE_SCALE = 2.0

_BUCKETS_PER_KIND = 2**13
_NUM_NGRAM_KINDS = 3
# Target counts are smoothed towards the raw model with a prior of this many n-grams, so a small
# target sample only weakly penalises unseen n-grams.
_PRIOR_NGRAMS = 100_000
# Log ratios are summed as fixed-point integers so that weights are deterministic across tasks.
_FIXED_POINT_UNIT = 2**-20


def _build_byte_shape_table() -> np.ndarray:
    """Build a byte lookup table with one shape each for capitals, other letters and digits."""
    shapes = np.minimum(np.arange(256), 0x80).astype(np.uint8)
    for first, last, shape in (
        ("A", "Z", ord("A")),
        ("a", "z", 0x80),
        ("0", "9", ord("0")),
    ):
        shapes[ord(first) : ord(last) + 1] = shape
    return shapes


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram buckets (a row per kind, a column per end word) and each text's word count."""
    words = arrays.split_words(texts)
    starts = words.starts
    last_bytes = words.ends - 1
    shape_table = _build_byte_shape_table()
    edge_offsets = [
        starts,
        np.minimum(starts + 1, last_bytes),
        np.maximum(last_bytes - 1, starts),
        last_bytes,
    ]
    shapes = np.column_stack(
        [shape_table[words.data[offsets]] for offsets in edge_offsets]
    ).view("<u4")

    word_hashes = arrays.hash_words(words)
    first_word_indices = arrays.lengths_to_offsets(words.counts)[:-1][words.counts > 0]
    is_repeat = word_hashes == np.roll(word_hashes, 1)
    is_repeat[first_word_indices] = False
    shapes = arrays.mix64(shapes.ravel() * np.uint64(2) + is_repeat)
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[first_word_indices] = 0
    hashes = np.array(
        [word_hashes, shapes, arrays.mix64(prev_shapes * np.uint64(3) + shapes)]
    )
    buckets = hashes.view(np.int64) & (_BUCKETS_PER_KIND - 1)
    return (
        buckets + np.arange(_NUM_NGRAM_KINDS)[:, None] * _BUCKETS_PER_KIND,
        words.counts,
    )


def _count_ngrams(documents: DataFrame) -> np.ndarray:
    num_buckets = _NUM_NGRAM_KINDS * _BUCKETS_PER_KIND

    def count_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
        for batch in arrays.rebatch_by_bytes(
            batches, limit=arrays.CACHE_SIZED_BATCH_BYTES
        ):
            yield np.bincount(
                hash_ngrams(batch["text"])[0].ravel(), minlength=num_buckets
            )

    return arrays.sum_vectors(
        documents.select(text_or_empty("text").alias("text")),
        count_by_bucket,
        num_buckets,
    )


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, raw: DataFrame, target: DataFrame) -> "ImportanceModel":
        """Fit on the ``text`` n-gram counts of both tables. An empty target gives weights of 1."""
        raw_counts = _count_ngrams(raw) + 1
        target_counts = _count_ngrams(target)
        raw_probs = raw_counts / raw_counts.sum()
        ratios = (target_counts / raw_probs + _PRIOR_NGRAMS) / (
            target_counts.sum() + _PRIOR_NGRAMS
        )
        return cls(np.log(ratios))

    def log_weight(self) -> Column:
        """Return the log importance weight of the full ``text``; 0 if null or without words."""
        return self._weighed()["log_weight"]

    def weight_and_floor(self) -> tuple[Column, Column]:
        """Return the log weight of ``text`` and its threshold, which assumes at least one word."""
        scores = self._weighed()
        return scores["log_weight"], -NOISE_SCALE * F.sqrt(
            F.greatest(scores["words"], F.lit(1))
        )

    def _weighed(self) -> Column:
        quantised_log_ratios = np.rint(self.log_ratios / _FIXED_POINT_UNIT).astype(
            np.int64
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            log_weights = [np.empty(0)]
            word_counts = [np.empty(0, np.int64)]
            batches = [pa.record_batch({"text": texts})]
            for batch in arrays.rebatch_by_bytes(
                batches, limit=arrays.CACHE_SIZED_BATCH_BYTES
            ):
                buckets, counts = hash_ngrams(batch["text"])
                prefix_sums = arrays.lengths_to_offsets(
                    quantised_log_ratios[buckets].sum(axis=0)
                )
                log_weights.append(
                    np.diff(prefix_sums[arrays.lengths_to_offsets(counts)])
                    * _FIXED_POINT_UNIT
                )
                word_counts.append(counts)
            columns = [np.concatenate(log_weights), np.concatenate(word_counts)]
            return pa.StructArray.from_arrays(columns, ["log_weight", "words"])

        return F.arrow_udf(score_texts, "struct<log_weight: double, words: long>")(
            text_or_empty("text")
        )


def sample_target_documents(
    documents: DataFrame, labels: DataFrame, limit: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return a hash-based sample of up to ``limit`` documents whose ``quality`` label is 1."""
    positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    sample_key = deterministic_uniform("doc_id", seed=-1)
    candidate_ids = positive_ids.filter(
        sample_key * positive_ids.count() <= 2 * limit
    ).distinct()
    sampled_ids = F.broadcast(candidate_ids.orderBy(sample_key, "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")


def _gumbel_noise(seed: int) -> Column:
    return -F.log(-F.log(deterministic_uniform("doc_id", seed=seed)))


def _rank_key(perturbed_weight: Column, threshold: Column, k: int | None) -> Column:
    """Build the ascending sort key used to rank documents.

    When ``k`` is derived from the thresholds, weights are ranked relative to them. Otherwise a
    short low-quality text could displace a long high-quality text with a smaller weight.
    """
    deficit = threshold - perturbed_weight if k is None else -perturbed_weight
    return F.struct(
        deficit.alias("deficit"), F.col("doc_id").cast("bigint").alias("doc_id")
    )


def _score_with_cutoff(
    documents: DataFrame, model: ImportanceModel, k: int | None, seed: int
) -> tuple[DataFrame, Column]:
    """Return all weights and rank keys, and the k-th key, found by a distributed ranking."""
    log_weight, threshold = model.weight_and_floor()
    weights = documents.select(
        "doc_id", log_weight.alias("log_weight"), threshold.alias("floor")
    )
    weights = weights.withColumn("perturbed", F.col("log_weight") + _gumbel_noise(seed))
    weights = materialize(weights, "weights")
    weights = weights.withColumn("at", _rank_key(F.col("perturbed"), F.col("floor"), k))
    meets_threshold = F.col("log_weight") >= F.col("floor")
    total_count, passing_count = weights.agg(
        F.count("*"), F.count_if(meets_threshold)
    ).first()
    k = passing_count if k is None else min(k, total_count)
    rank_keys = weights.select(F.lit(0).alias("corpus"), "at")
    cutoff_rows = (
        add_row_numbers(rank_keys, ["corpus"], ["at"])
        .filter(F.col("position") == k)
        .collect()
    )
    deficit, doc_id = cutoff_rows[0].at if cutoff_rows else (float("-inf"), None)
    cutoff = F.struct(
        F.lit(deficit).alias("deficit"), F.lit(doc_id).cast("bigint").alias("doc_id")
    )
    return weights, cutoff


def resample(
    documents: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, ``perturbed`` log weight and ``kept`` flag.

    The top ``k`` perturbed weights are kept. By default ``k`` is the number of documents whose log
    weight meets the threshold for their length (see :data:`NOISE_SCALE`), and perturbed weights are
    ranked relative to that threshold, so the sample is as large as the part of the corpus that may
    be target text. Noise depends only on ``seed`` and ``doc_id``. Ties go to the smaller id, nulls
    first, and duplicate rows are kept or dropped together, even if that exceeds ``k``. A null or
    empty text has weight 1. Other columns are ignored, and empty input gives an empty result.
    """
    weights, cutoff = _score_with_cutoff(documents, model, k, seed)
    return weights.select(
        "doc_id", "log_weight", "perturbed", (F.col("at") <= cutoff).alias("kept")
    )


def filter_resampled(
    documents: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`resample` keeps, with all their columns.

    Weights are recomputed rather than joined back, to avoid shuffling the text.
    """
    _, cutoff = _score_with_cutoff(documents, model, k, seed)
    log_weight, threshold = model.weight_and_floor()
    return documents.filter(
        _rank_key(log_weight + _gumbel_noise(seed), threshold, k) <= cutoff
    )
