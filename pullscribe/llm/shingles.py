"""Build word-shingle sets and find the shingles that each set shares with other sets.

Shingles are 64-bit hashes, and a set is identified by a 64-bit digest of its shingles, so duplicate
texts map to a single set. Most shingles are unique to one set and cannot contribute to any
intersection. A similarity join therefore needs only a set's size and its *core* of shared shingles,
and a set whose core is too small to match is pruned before candidate pairs are generated.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

# Target number of (shingle, set) postings per bucket. Each bucket is counted in memory.
BUCKET_POSTINGS = 1_000_000

# The shingle hash space is processed in this many waves, each freeing its shuffle for the next.
_TASK_WAVES = 2
# A shingle is a hot key if sampling suggests that it alone would fill this fraction of a bucket.
_HOT_SHARE, _HOT_SIGHTINGS = 1 / 4, 8
_HOT_FREQUENCY = 64
# A heavily duplicated set holds at least 1/N of all postings, so there are at most N such sets.
_MAX_HOT_BUCKETS = 2**20
_COLUMNS_PER_MATMUL = 8192
_CORE_SCHEMA = "set_id long, size int, core array<long>, frequencies binary"


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts: concatenated shingles, plus each set's size and digest."""

    shingles: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct shingles of ``width`` consecutive words for each text.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle, and a text with no words yields the empty set.
    """
    batch = pa.record_batch({"text": texts})
    chunks = arrays.rebatch_by_bytes([batch], limit=arrays.CACHE_SIZED_BATCH_BYTES)
    chunk_sets = [_shingle_batch(chunk["text"], width) for chunk in chunks]
    return ShingleSets(*map(np.concatenate, zip(*chunk_sets)))


def _shingle_batch(texts: pa.Array, width: int) -> ShingleSets:
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = arrays.hash_words(words)
    counts = words.counts
    # Zero padding keeps shingles from spanning two texts and fills out the shingles of short texts.
    padded = np.insert(
        hashes, np.repeat(np.append(np.cumsum(counts), len(hashes)), width), 0
    )
    factors = arrays.mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    window_hashes = sum(
        padded[i : i - width] * factor for i, factor in enumerate(factors)
    )

    starts = arrays.lengths_to_offsets(counts + width)[:-1]
    lengths = np.maximum(counts - width + 1, counts > 0)
    shingles = np.concatenate(
        [np.sort(window_hashes[i : i + n]) for i, n in zip(starts, lengths)]
    )
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    offsets = arrays.lengths_to_offsets(lengths)
    is_first[offsets[:-1][lengths > 0]] = True
    shingles = arrays.mix64(shingles[is_first])
    offsets = arrays.lengths_to_offsets(is_first)[offsets]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    digests = arrays.mix64(np.diff(prefix_sums[offsets]))
    return ShingleSets(
        shingles.view(np.int64), np.diff(offsets), digests.view(np.int64)
    )


def count_shared_shingles(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, given concatenated shingles."""
    order = np.argsort(shingles)
    set_counts = np.diff(arrays.find_run_offsets(shingles[order]))
    rows = arrays.lengths_to_segment_ids(lengths)[
        order[np.repeat(set_counts > 1, set_counts)]
    ]
    columns = arrays.lengths_to_segment_ids(set_counts[set_counts > 1])
    intersection_sizes = np.zeros((len(lengths), len(lengths)), np.int64)
    block_offsets = arrays.find_run_offsets(columns // _COLUMNS_PER_MATMUL)
    for start, end in zip(block_offsets, block_offsets[1:]):
        block_columns = columns[start:end] % _COLUMNS_PER_MATMUL
        incidence = np.zeros((len(lengths), block_columns[-1] + 1), np.float32)
        incidence[rows[start:end], block_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def assign_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the ``set_id`` and ``size`` of its shingle set."""

    def compute_set_ids(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches):
            _, sizes, digests = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "set_id": digests, "size": sizes}
            )

    return texts_df.mapInArrow(compute_set_ids, "doc_id long, set_id long, size long")


def _build_hot_shingle_bitmap(
    texts_df: DataFrame, width: int, bucket_postings: int
) -> arrays.HashBitmap:
    """Build a bitmap of shingles likely to skew their bucket. Errors affect only performance."""
    sample_stride = max(int(bucket_postings * _HOT_SHARE / _HOT_SIGHTINGS), 1)

    def emit_shingles(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches):
            yield pa.record_batch(
                {"shingle": build_shingle_sets(batch["text"], width).shingles}
            )

    hot_shingles_df = (
        texts_df.filter(F.xxhash64("text") % sample_stride == 0)
        .mapInArrow(emit_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= _HOT_SIGHTINGS)
    )
    return arrays.build_bitmap(hot_shingles_df, "shingle")


def _build_duplicate_set_predicate(
    sets_df: DataFrame, limit: int
) -> Callable[[np.ndarray, pa.Array], np.ndarray]:
    """Build a predicate that flags rows whose set's postings are emitted by another row.

    Within a batch, all but the first row of each set are flagged. Sets whose duplicates total more
    than ``limit`` postings are also deduplicated across the corpus, keeping the smallest ID.
    """
    hot_sets = (
        sets_df.groupBy("set_id")
        .agg(
            F.sum("size").alias("postings"),
            F.min(F.coalesce("doc_id", F.lit(0))).alias("first"),
        )
        .filter(F.col("postings") > limit)
        .toArrow()
        .sort_by("set_id")
    )
    hot_set_ids = hot_sets["set_id"].to_numpy()
    min_doc_ids = hot_sets["first"].to_numpy()

    def is_duplicate(digests: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
        indices = np.searchsorted(hot_set_ids, digests)
        skip = np.searchsorted(hot_set_ids, digests, "right") > indices
        skip[skip] = doc_ids.fill_null(0).to_numpy()[skip] != min_doc_ids[indices[skip]]
        candidates = np.flatnonzero(~skip)
        duplicate_mask = np.ones(len(digests), bool)
        duplicate_mask[
            candidates[np.unique(digests[candidates], return_index=True)[1]]
        ] = False
        return duplicate_mask

    return is_duplicate


def _pack_postings_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack postings into one row of lists per bucket, which is much cheaper to shuffle."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = arrays.find_run_offsets(downcast_ids[order])
    lists = {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **lists}
    )


def _apply_per_bucket(
    postings_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    partitioned_df = postings_df.repartitionById(
        get_shuffle_partitions(postings_df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(func, schema)


def _distinct_pair_indices(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return one index per distinct pair of values, sorted by pair."""
    order = np.lexsort((second, first))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    return order[is_first]


def find_shared_shingles(
    texts_df: DataFrame,
    sets_df: DataFrame,
    width: int,
    min_percent: int,
    bucket_postings: int,
) -> DataFrame:
    """Return one row per set that shares at least ``min_percent`` of its shingles with other sets.

    The result has ``set_id``, ``size``, ``core`` (the shared shingles) and ``frequencies`` (one byte
    per shared shingle: the log of the number of sets containing it). ``sets_df`` holds the set
    assignments for ``texts_df``. All shingles are counted exactly, except that hot shingles are
    assumed to be shared and are spread across all buckets.
    """
    num_postings = sets_df.agg(F.sum("size")).first()[0] or 0
    is_duplicate = _build_duplicate_set_predicate(
        sets_df, max(bucket_postings, num_postings // _MAX_HOT_BUCKETS)
    )
    num_buckets = max(
        get_shuffle_partitions(texts_df.sparkSession),
        num_postings // _TASK_WAVES // bucket_postings + 1,
    )
    is_hot = _build_hot_shingle_bitmap(texts_df, width, bucket_postings)
    postings_schema = (
        "bucket int, shingles array<long>, sets array<long>, sizes array<int>"
    )

    def emit_postings(batches: Batches, wave: int) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches):
            shingles, sizes, digests = build_shingle_sets(batch["text"], width)
            should_emit = ~is_duplicate(digests, batch["doc_id"])
            mask = np.repeat(should_emit, sizes) & (
                (shingles >> 56) % _TASK_WAVES == wave
            )
            shingles = shingles[mask]
            row_indices = arrays.lengths_to_segment_ids(sizes)[mask]
            set_ids = digests[row_indices]
            sizes = sizes.astype(np.int32)[row_indices]
            bucket_ids = np.where(is_hot(shingles), set_ids, shingles) % num_buckets
            yield from _pack_postings_by_bucket(
                bucket_ids, shingles=shingles, sets=set_ids, sizes=sizes
            ).to_batches()
        arrays.release_memory()

    def filter_shared_postings(postings: pa.Table) -> pa.Table:
        shingles, set_ids, sizes = map(arrays.flat, postings.columns[1:])
        order = np.argsort(shingles)
        posting_counts = np.diff(arrays.find_run_offsets(shingles[order]))
        candidates = order[
            np.repeat(posting_counts > 1, posting_counts) | is_hot(shingles)[order]
        ]
        candidates = candidates[
            _distinct_pair_indices(shingles[candidates], set_ids[candidates])
        ]
        set_counts = np.diff(arrays.find_run_offsets(shingles[candidates]))
        frequencies = np.zeros(len(shingles), np.int8)
        frequencies[candidates] = np.where(
            is_hot(shingles[candidates]),
            _HOT_FREQUENCY,
            np.repeat(np.log2(set_counts), set_counts),
        )
        is_shared = frequencies > 0
        columns = {
            "shingles": shingles,
            "sets": set_ids,
            "sizes": sizes,
            "frequencies": frequencies,
        }
        bucket_ids = set_ids[is_shared] % (num_buckets * _TASK_WAVES)
        return _pack_postings_by_bucket(
            bucket_ids, **{name: values[is_shared] for name, values in columns.items()}
        )

    def build_cores(postings: pa.Table) -> pa.Table:
        shingles, set_ids, sizes, frequencies = map(arrays.flat, postings.columns[1:])
        order = np.argsort(set_ids, kind="stable")
        offsets = arrays.find_run_offsets(set_ids[order])
        first_indices = order[offsets[:-1]]
        cores = {
            "set_id": set_ids[first_indices],
            "size": sizes[first_indices],
            "core": arrays.to_list_array(shingles[order], offsets),
            "frequencies": arrays.to_binary_array(frequencies[order], offsets).cast(
                pa.binary()
            ),
        }
        return pa.table(cores).filter(
            100 * np.diff(offsets) >= np.int64(min_percent) * sizes[first_indices]
        )

    def process_wave(wave: int) -> DataFrame:
        postings_df = texts_df.mapInArrow(
            lambda batches: emit_postings(batches, wave), postings_schema
        )
        shared_df = _apply_per_bucket(
            postings_df,
            filter_shared_postings,
            f"{postings_schema}, frequencies array<tinyint>",
        )
        return materialize(shared_df, "shared-shingles")

    shared_df = reduce(DataFrame.union, map(process_wave, range(_TASK_WAVES)))
    return materialize(_apply_per_bucket(shared_df, build_cores, _CORE_SCHEMA), "cores")
