"""Group spelling variants in a vocabulary: words one edit away from a much more frequent word.

Letters are hashed to a small alphabet of *symbols*. This keeps the full one-edit neighbourhood of
a *reduced* word small in any script, and words one edit apart always have reduced forms at most one
edit apart (Boytsov, "Indexing methods for approximate dictionary searching", 2011). Neighbourhoods
are joined with the reduced vocabulary, and the candidate pairs are verified on the original
strings. When too many words share a reduced form, they are rehashed with a larger alphabet to avoid
enumerating all of their pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import ascii_lower, select_id_and_text
from pullscribe.operators.chains import find_chain_ends
from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
# A neighbour must be this many times as frequent as a word to be its canonical form.
DOMINANCE_RATIO = 5
ALPHABET_SIZE = 8
# If more words than this share a reduced form, they are rehashed with a larger alphabet.
WORDS_PER_BUCKET = 32

_REFINEMENT_FACTOR = 4
_SHORT_WORD_LENGTH = 64


def extract_words(
    documents_df: DataFrame,
    min_length: int = MIN_LENGTH,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Texts are never truncated, null or empty texts yield no words,
    duplicate rows yield duplicate words, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words_df = select_id_and_text(documents_df).select(
        "doc_id", F.explode(matches).alias("word")
    )
    word = F.col("word")
    # The built-in lower() is several times faster and gives the same result for ASCII words.
    is_ascii = F.octet_length(word) == F.length(word)
    return words_df.withColumn(
        "word", F.when(is_ascii, F.lower(word)).otherwise(ascii_lower(word))
    )


def group_spelling_variants(
    occurrences_df: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    symbols: int = ALPHABET_SIZE,
    words_per_bucket: int = WORDS_PER_BUCKET,
) -> DataFrame:
    """Map each word to its canonical form and its group of spelling variants.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its occurrence count, and ``n_near`` is the number of neighbours that
    differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbour (ties broken by code-point order), provided it is at least ``dominance`` times as
    frequent; otherwise ``form`` and ``form_n`` are null. Following ``form`` transitively leads to
    the ``root``, which identifies the group.

    Null words are dropped, there is no maximum word length, and each duplicate row counts as an
    occurrence. Other columns are ignored, and empty input gives an empty result. ``symbols`` and
    ``words_per_bucket`` tune performance and do not affect the result.
    """
    if dominance <= 1 or min(symbols, words_per_bucket) < 1:
        raise ValueError(
            "need a dominance above 1, and at least one symbol and word per bucket"
        )
    counts_df = (
        occurrences_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    words_df = materialize(
        counts_df.withColumn("id", F.monotonically_increasing_id()), "vocabulary"
    )
    neighbours_df = _find_similar_words(words_df, symbols, words_per_bucket)
    most_frequent = F.min_by("near", F.struct(-F.col("near.n"), "near.word"))
    best_match_df = neighbours_df.groupBy("id").agg(
        F.count("*").alias("n_near"), most_frequent.alias("form")
    )
    form = F.when(F.col("form.n") >= dominance * F.col("n"), F.col("form"))
    forms_df = materialize(
        words_df.join(best_match_df, "id", "left").withColumn("form", form), "forms"
    )
    edges_df = forms_df.select(
        F.col("word").alias("node"), F.col("form.word").alias("successor")
    )
    roots_df = find_chain_ends(edges_df).select(
        F.col("node").alias("word"), "last_node"
    )
    return forms_df.join(roots_df, "word").select(
        "word",
        F.col("form.word").alias("form"),
        F.col("last_node").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.col("form.n").alias("form_n"),
    )


class ReducedWords:
    """Words over a reduced alphabet. A word's *code* is the sum of its (position, symbol) hashes.

    An edit changes one term and shifts the later ones, so each neighbour's code is computed in
    constant time. Every word ends with a blank sentinel, where symbols can be appended.
    """

    def __init__(self, words: list[str], alphabet_size: int):
        code_points = np.frombuffer(
            "".join(f"{word} " for word in words).encode("utf-32-le"), np.uint32
        )
        lengths = np.array([len(word) + 1 for word in words])
        self.alphabet = alphabet_size
        self.owners = arrays.lengths_to_segment_ids(lengths)
        self.bounds = arrays.lengths_to_offsets(lengths)
        self.places = (np.arange(len(code_points)) - self.bounds[self.owners]).astype(
            np.uint64
        )
        self.symbols = arrays.mix64(code_points.astype(np.uint64)) % alphabet_size + 1
        self.symbols[self.bounds[1:] - 1] = 0
        self.codes = self._tails(self.places)[self.bounds[:-1]]

    @staticmethod
    def _terms(positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return arrays.mix64(positions << 32 | symbols) * (symbols > 0)

    def _tails(self, positions: np.ndarray) -> np.ndarray:
        """Return the suffix sums of each word's hash terms, with the symbols at ``positions``."""
        prefix_sums = np.insert(np.cumsum(self._terms(positions, self.symbols)), 0, 0)
        return prefix_sums[self.bounds[1:]][self.owners] - prefix_sums[:-1]

    def neighbourhoods(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and the codes of the distinct reduced words within one edit of each."""
        positions = self.places
        symbols = self.symbols
        word_indices = self.owners
        yield np.arange(len(self.codes)), self.codes
        # Edits anywhere in a run of one symbol are equivalent, so only edit the start of the run.
        previous = np.roll(symbols, 1)
        prefix_codes = self.codes[word_indices] - self._tails(positions)
        can_delete = (symbols > 0) & (symbols != previous)
        yield word_indices[can_delete], (
            prefix_codes + np.roll(self._tails(positions - 1), -1)
        )[can_delete]
        substitution_base = self.codes[word_indices] - self._terms(positions, symbols)
        insertion_base = prefix_codes + self._tails(positions + 1)
        for symbol in np.arange(1, self.alphabet + 1, dtype=np.uint64):
            term = self._terms(positions, symbol)
            can_substitute = (symbols > 0) & (symbols != symbol)
            can_insert = previous != symbol
            yield word_indices[can_substitute], (substitution_base + term)[
                can_substitute
            ]
            yield word_indices[can_insert], (insertion_base + term)[can_insert]


def _iter_reduced_batches(
    batches: Batches, symbols: int
) -> Iterator[tuple[pa.RecordBatch, ReducedWords]]:
    for batch in arrays.rebatch_by_bytes(
        batches, "word", arrays.CACHE_SIZED_BATCH_BYTES
    ):
        yield batch, ReducedWords(batch["word"].to_pylist(), symbols)


def _add_hash_codes(words: DataFrame, symbols: int) -> DataFrame:
    def add_codes(batches: Batches) -> Batches:
        for batch, reduced in _iter_reduced_batches(batches, symbols):
            yield batch.append_column("code", pa.array(reduced.codes.view(np.int64)))

    hashed_df = words.mapInArrow(add_codes, "word string, n long, id long, code long")
    return materialize(hashed_df, "reduced-words")


def _generate_probe_codes(
    queries_df: DataFrame, targets_df: DataFrame, symbols: int
) -> DataFrame:
    """Return each query word's ``id`` with every neighbourhood ``code`` that may match a target."""
    may_exist = arrays.build_bitmap(targets_df, "code")

    def emit_probes(batches: Batches) -> Batches:
        for batch, reduced in _iter_reduced_batches(batches, symbols):
            for word_indices, codes in reduced.neighbourhoods():
                probes = {
                    "id": batch["id"].take(word_indices),
                    "code": codes.view(np.int64),
                }
                yield pa.record_batch(probes).filter(may_exist(probes["code"]))

    # Repartition explicitly: generating neighbourhoods costs far more than the input size suggests.
    partitioned_df = queries_df.select("id", "word").repartition(
        get_shuffle_partitions(queries_df.sparkSession), "id"
    )
    return materialize(
        partitioned_df.mapInArrow(emit_probes, "id long, code long"), "neighbourhoods"
    )


def _find_similar_words(
    words: DataFrame, symbols: int, words_per_bucket: int
) -> DataFrame:
    """Pair each word's ``id`` with every word one edit away, returned as ``near``."""
    queries_df = words
    targets_df = words
    candidate_dfs = []
    while True:
        hashed_df = _add_hash_codes(targets_df.select(words.columns), symbols)
        sizes_df = hashed_df.groupBy("code").count()
        hot_codes_df = materialize(
            sizes_df.filter(F.col("count") > words_per_bucket), "crowded-codes"
        )
        buckets_df = (
            look_up(hashed_df, hot_codes_df, ["code"], "left_anti")
            .groupBy("code")
            .agg(F.collect_list(F.struct("word", "n")).alias("bucket"))
        )
        probes_df = _generate_probe_codes(queries_df, hashed_df, symbols)
        candidate_dfs.append(
            look_up(probes_df, buckets_df, ["code"], "inner").select("id", "bucket")
        )
        if hot_codes_df.isEmpty():
            break
        queries_df = words.join(
            look_up(probes_df, hot_codes_df, ["code"], "left_semi"), "id", "left_semi"
        )
        targets_df = look_up(hashed_df, hot_codes_df, ["code"], "left_semi")
        symbols = symbols * _REFINEMENT_FACTOR
    return (
        reduce(DataFrame.union, candidate_dfs)
        .join(words, "id")
        .select("id", "word", F.explode("bucket").alias("near"))
        .filter(_is_one_edit_apart(F.col("word"), F.col("near.word")))
        .drop("word")
    )


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check for an edit distance of 1, avoiding the quadratic-time built-in for long words."""
    chars_match = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)
    )
    edit_position = F.array_position(chars_match, False).cast("int")

    def get_suffix(word: Column, other: Column) -> Column:
        return F.substr(
            word, edit_position + (F.length(word) >= F.length(other)).cast("int")
        )

    linear_check = (edit_position > 0) & (get_suffix(a, b) == get_suffix(b, a))
    return F.when(
        F.length(a) <= _SHORT_WORD_LENGTH, F.levenshtein(a, b, 1) == 1
    ).otherwise(linear_check)
