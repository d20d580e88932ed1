"""Vectorised Arrow and NumPy utilities for use inside Spark tasks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Target batch size for text processing, which bounds a task's working memory.
BATCH_BYTES = 4 * 2**20
# Operations that do not benefit from large batches run faster on ones that fit in the CPU cache.
CACHE_SIZED_BATCH_BYTES = 2**18

_MAX_VECTORISED_LENGTH = 64
# Fixed bitmap size in 64-bit words, independent of the number of hashes.
_BITMAP_WORDS = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total weight of about ``limit``. Oversized rows are not split."""
    for start, end in pairwise(
        find_run_offsets(np.cumsum(weights, dtype=np.int64) // limit)
    ):
        yield slice(int(start), int(end))


def rebatch_by_bytes(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each has about ``limit`` bytes in a string or binary column."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split batches so that each has at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def rebatch_by_group(
    batches: Batches, key: str, weight_column: str, limit: int
) -> Batches:
    """Rebatch rows sorted by ``key`` to a weight of about ``limit``, without splitting groups."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(rows[key].to_numpy())
        weights = np.add.reduceat(
            rows[weight_column].to_numpy(), offsets[:-1], dtype=np.int64
        )
        *complete, last = (
            rows[offsets[s.start] : offsets[s.stop]]
            for s in slice_by_weight(weights, limit)
        )
        yield from complete
        pending = [last]
    yield from pending


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def pad_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert numeric lists to the rows of a zero-padded float64 matrix."""
    has_value = np.arange(dimensions) < get_list_lengths(vectors)[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = flat(vectors)
    return matrix


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
    )
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute an unsigned 64-bit hash per word, vectorised across words eight bytes at a time."""
    data, starts, ends, _ = words
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & masks.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
        remaining = lengths[pending] - offset
        next_blocks = blocks[starts[pending] + offset] & masks.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] + next_blocks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes + lengths.view(np.uint64)


def release_memory() -> None:
    """Release freed memory to the OS so idle workers do not hold it during later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def sum_vectors(
    df: DataFrame, compute_vectors: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_vectors`` yields for each partition.

    Each task emits one partial sum and Spark aggregates these by position, so at most ``size``
    values are collected to the driver regardless of the number of tasks.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(compute_vectors(batches), np.zeros(size))
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total[positions]})

    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total


@dataclass(frozen=True)
class HashBitmap:
    """Membership filter for 64-bit hashes, with few false positives and no false negatives.

    Only the non-zero words are serialised; the dense bitmap is built on first use.
    """

    words: np.ndarray
    bits: np.ndarray

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(_BITMAP_WORDS, np.int64)
        dense[self.words] = self.bits
        return dense

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._dense[(hashes >> 6) & (_BITMAP_WORDS - 1)] >> (hashes & 63) & 1
        ).astype(bool)


def build_bitmap(df: DataFrame, column: str) -> HashBitmap:
    """Build a bitmap of the hashes in a column, collecting at most ``_BITMAP_WORDS`` words."""
    bitmap_words = df.groupBy(
        F.pmod(F.shiftright(column, 6), F.lit(_BITMAP_WORDS))
    ).agg(F.expr(f"bit_or(shiftleft(1L, int({column} & 63)))"))
    return HashBitmap(*(values.to_numpy() for values in bitmap_words.toArrow().columns))
