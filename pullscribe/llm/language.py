"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams, of all lengths
up to four, that occur in both, normalised by how many occur in each. A text is represented by its
kernel values against some *landmark* texts (the Nyström approximation), and a one-vs-rest kernel
ridge regression per language is fitted on those features. Scoring takes two matrix products per
batch of documents and requires no shuffle.

N-grams are stored as sorted sets of wide hashes, which avoids false matches with a landmark from
hash collisions, however long the text is.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import (
    select_id_and_text,
    text_or_empty,
    deterministic_uniform,
)
from pullscribe.sources.scratch import materialize

UNDETERMINED = "und"
# Maximum number of labelled training texts per language, sampled by hash.
MAX_TEXTS_PER_LANGUAGE = 2_000
# Landmarks are split evenly across languages, with at least one per language.
LANDMARKS = 256
# Each landmark keeps at most this many of its most frequent n-grams, which bounds the model size.
LANDMARK_NGRAMS = 4096

_MAX_NGRAM_LENGTH = 4
# Low bits of a 64-bit n-gram hash reserved for the row index, so one sort orders by both.
_ROW_BITS = 7
_TEXTS_PER_MATMUL = 2**_ROW_BITS
_NGRAMS_PER_MATMUL = 8192
_CHARACTERS_PER_STEP = 2**19
_RIDGE_PENALTY = 1e-2
_OTHER, _MARK, _LETTER = range(3)


def build_character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark or other."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (class_by_category.get(category, _OTHER) for category in categories), np.uint8
    )


class NgramSpectra(NamedTuple):
    """Each text's distinct n-grams in one sorted array, with row indices and per-row counts."""

    ngrams: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


def _to_normalised_code_points(
    texts: list[str], char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower-cased code points, their row indices, and whether each text has a letter.

    Each run of characters other than letters and marks is collapsed to a single space.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = arrays.lengths_to_offsets([len(text) for text in padded])[:-1]
    categories = char_classes[code_points]
    keep_mask = (categories | np.roll(categories, 1)) != _OTHER
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint8), lengths)
    has_letter = np.maximum.reduceat(categories, starts) == _LETTER
    return (
        np.where(categories == _OTHER, ord(" "), code_points)[keep_mask],
        rows,
        has_letter,
    )


def _iter_ngram_keys(code_points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of n-gram hashes, each hash with its row index packed into the low bits."""
    for chunk_start in range(0, len(code_points), _CHARACTERS_PER_STEP):
        hashes = np.zeros(_CHARACTERS_PER_STEP, np.uint64)
        keys = []
        for start in range(chunk_start, chunk_start + _MAX_NGRAM_LENGTH):
            end_chars, end_rows = (
                values[start : start + _CHARACTERS_PER_STEP]
                for values in (code_points, rows)
            )
            hashes = (hashes[: len(end_chars)] ^ end_chars) * np.uint64(
                0xBF58476D1CE4E5B9
            )
            keys.append(
                (hashes >> _ROW_BITS << _ROW_BITS | end_rows)[
                    end_rows == rows[chunk_start:][: len(end_rows)]
                ]
            )
        yield np.concatenate(keys)


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def compute_spectra(
    texts: list[str], char_classes: np.ndarray
) -> tuple[NgramSpectra, np.ndarray]:
    """Return the distinct n-grams of each of up to 128 texts, and whether each has a letter."""
    code_points, rows, has_letter = _to_normalised_code_points(texts, char_classes)
    chunks = [_deduplicate_sorted(keys) for keys in _iter_ngram_keys(code_points, rows)]
    keys = _deduplicate_sorted(np.concatenate(chunks)) if chunks[1:] else chunks[0]
    rows = (keys & (_TEXTS_PER_MATMUL - 1)).view(np.int64)
    return NgramSpectra(keys >> _ROW_BITS, rows, np.bincount(rows)), has_letter


@dataclass(frozen=True)
class LandmarkKernel:
    """A kernel against fixed landmarks, stored as sorted ``ngrams`` and a presence bitmap."""

    classes: np.ndarray
    ngrams: np.ndarray
    packed_presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: NgramSpectra, char_classes: np.ndarray) -> "LandmarkKernel":
        """Build the kernel from the spectra of the landmark texts."""
        ngrams, ngram_indices = np.unique(spectra.ngrams, return_inverse=True)
        presence = np.zeros((len(ngrams), len(spectra.sizes) // 8 + 1), np.uint8)
        np.add.at(
            presence,
            (ngram_indices, spectra.rows // 8),
            (128 >> spectra.rows % 8).astype(np.uint8),
        )
        return cls(char_classes, ngrams, presence, spectra.sizes)

    def against(self, spectra: NgramSpectra) -> np.ndarray:
        """Compute the kernel matrix, with one row per spectrum and one column per landmark."""
        offsets = arrays.find_run_offsets(spectra.ngrams)
        unique_ngrams = spectra.ngrams[offsets[:-1]]
        doc_freqs = np.diff(offsets)
        ngram_indices = np.searchsorted(self.ngrams[:-1], unique_ngrams)
        matches = np.flatnonzero(self.ngrams[ngram_indices] == unique_ngrams)
        shared_counts = np.zeros((len(spectra.sizes), len(self.sizes)))
        for start, end in pairwise(
            [*range(0, len(matches), _NGRAMS_PER_MATMUL), len(matches)]
        ):
            chunk = matches[start:end]
            text_presence = np.zeros((len(chunk), len(spectra.sizes)), np.float32)
            rows = spectra.rows[arrays.concat_ranges(offsets[chunk], doc_freqs[chunk])]
            text_presence[arrays.lengths_to_segment_ids(doc_freqs[chunk]), rows] = 1
            landmark_presence = np.unpackbits(
                self.packed_presence[ngram_indices[chunk]], 1, len(self.sizes)
            )
            shared_counts += text_presence.T @ landmark_presence.astype(np.float32)
        return shared_counts / np.sqrt(np.outer(spectra.sizes, self.sizes))

    def over(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches, each with its kernel matrix and a mask of texts with a letter."""
        sized_batches = arrays.rebatch_by_bytes(
            batches, limit=arrays.CACHE_SIZED_BATCH_BYTES
        )
        for batch in arrays.rebatch_by_rows(sized_batches, _TEXTS_PER_MATMUL):
            spectra, has_letter = compute_spectra(
                batch["text"].to_pylist(), self.classes
            )
            yield batch, self.against(spectra), has_letter


def _sample_per_language(
    labelled: DataFrame, limit: int
) -> tuple[DataFrame, list[str]]:
    """Return up to ``limit`` texts per language, numbered from 1 in ``turn``, and the languages."""
    valid_df = labelled.select(
        "doc_id", "lang", text_or_empty("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(valid_df.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return valid_df, languages
    fractions = F.map_from_arrays(
        F.lit(languages), F.lit([2 * limit / counts[lang] for lang in languages])
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        valid_df.withColumn(
            "draw", deterministic_uniform("doc_id", F.octet_length("text"))
        )
        .filter(F.col("draw") <= fractions[F.col("lang")])
        .select("lang", "text", row_number.alias("turn"))
        .filter(F.col("turn") <= limit)
    )
    return materialize(sample, "language-sample"), languages


def _compute_landmark_spectra(
    landmarks_df: DataFrame, char_classes: np.ndarray
) -> NgramSpectra:
    def extract_top_ngrams(batches: Batches) -> Batches:
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            keys = np.concatenate(
                [
                    *_iter_ngram_keys(
                        *_to_normalised_code_points([text], char_classes)[:2]
                    )
                ]
            )
            ngrams, counts = np.unique(keys >> _ROW_BITS, return_counts=True)
            top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:LANDMARK_NGRAMS]]
            yield pa.record_batch({"ngrams": [top_ngrams.tobytes()]})

    packed_rows = (
        landmarks_df.select("text")
        .mapInArrow(extract_top_ngrams, "ngrams binary")
        .collect()
    )
    ngram_sets = [np.frombuffer(ngrams, np.uint64) for (ngrams,) in sorted(packed_rows)]
    ngrams = np.concatenate(ngram_sets)
    sizes = np.array([*map(len, ngram_sets)])
    order = np.argsort(ngrams)
    return NgramSpectra(
        ngrams[order], arrays.lengths_to_segment_ids(sizes)[order], sizes
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with dual ``weights``: a row per landmark, a column per language."""

    languages: list[str]
    kernel: LandmarkKernel | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
        num_landmarks: int = LANDMARKS,
    ) -> "LanguageModel":
        """Fit on the rows with a non-null ``lang`` and a ``text`` that contains a letter.

        ``doc_id`` is used only for sampling. If no rows qualify, the model has no languages.
        """
        sample, languages = _sample_per_language(labelled, max_texts_per_language)
        if not languages:
            return cls(languages)
        char_classes = build_character_classes()
        landmarks_df = sample.filter(
            F.col("turn") <= max(num_landmarks // len(languages), 1)
        )
        spectra = _compute_landmark_spectra(landmarks_df, char_classes)
        kernel = LandmarkKernel.of(spectra, char_classes)
        dim = len(spectra.sizes)

        def compute_moments(batches: Batches) -> Iterator[np.ndarray]:
            for batch, kernel_matrix, _ in kernel.over(batches):
                targets = batch["lang"].to_numpy(False)[:, None] == np.array(
                    languages, object
                )
                yield (kernel_matrix.T @ np.hstack([kernel_matrix, targets])).ravel()

        moments = arrays.sum_vectors(
            sample, compute_moments, dim * (dim + len(languages))
        ).reshape(dim, -1)
        # Build the Nyström feature map, dropping near-zero eigenvalues from duplicate landmarks.
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.against(spectra))
        is_significant = eigenvalues > eigenvalues[-1] * 1e-8
        projection = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        gram = projection.T @ moments[:, :dim] @ projection + _RIDGE_PENALTY * np.eye(
            is_significant.sum()
        )
        weights = projection @ np.linalg.solve(gram, projection.T @ moments[:, dim:])
        return cls(languages, kernel, weights)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` in [0, 1].

        The score is the top language's share of the positive regression outputs, and ties go to the
        language that sorts first. Texts are never truncated. A text that is null or has no letters
        gets ``und`` and a score of 0, as does every text if the model has no languages. Null ids
        and duplicate rows pass through, other columns are ignored, and empty input gives an empty
        result.
        """
        texts = select_id_and_text(documents)
        if not self.languages:
            defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            return texts.select("doc_id").withColumns(defaults)
        kernel, weights = self.kernel, self.weights
        labels = pa.array([*self.languages, UNDETERMINED])

        def classify(batches: Batches) -> Batches:
            for batch, kernel_matrix, has_letter in kernel.over(batches):
                outputs = kernel_matrix @ weights
                label_indices = np.where(
                    has_letter, outputs.argmax(axis=1), len(labels) - 1
                )
                clipped_outputs = np.maximum(outputs, 1e-9)
                scores = (
                    has_letter
                    * clipped_outputs.max(axis=1)
                    / clipped_outputs.sum(axis=1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(label_indices),
                        "score": scores,
                    }
                )

        return texts.mapInArrow(classify, "doc_id long, lang_pred string, score double")
