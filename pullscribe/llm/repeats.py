"""Exact substring deduplication: remove long repeated substrings from a corpus by suffix sorting.

1. Bucket each suffix by the q-gram at its :mod:`anchor <pullscribe.llm.suffixes>` and count the
   buckets. Most contain a single run of suffixes and are resolved without shuffling their bytes.
2. Shuffle the remaining runs to their buckets as deduplicated text chunks. Buckets too large for
   one task are split on longer q-grams until they fit.
3. Apply bucket-pointer refinement in each task until the suffixes in a bucket match over the full
   window length. Suffixes that do not end up in a singleton bucket are duplicates.

Q-gram hashes are used only for partitioning; equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.suffixes import (
    SPLIT_FACTOR,
    find_window_runs,
    find_singleton_windows,
    get_anchor_range,
)
from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

MIN_REPEAT_BYTES = 400
# Split a bucket when its distinct chunks total more than this many bytes.
BUCKET_BYTES = 2**17

_MAX_LENGTH = 2**16
# Rows with the same composite key have the same text, so ids may be null or duplicated.
_SOURCE_KEY = ["id", "digest"]
_SPAN_SCHEMA = "id long, digest long, start int, end int"


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its UTF-8 bytes
    (``start`` inclusive, ``end`` exclusive), the ``kept`` bytes, and their decoded ``text``, where
    partial characters become U+FFFD. All occurrences are removed, even if they overlap or are in
    the same document. Matches are found in the original input and never span documents.

    Null text is treated as empty, and long text is never truncated. Duplicate rows count as repeats
    of each other, null ids pass through, other columns are ignored, and empty input gives an empty
    result. ``bucket_bytes`` controls the work per task and does not affect the result.
    """
    if not (1 <= length <= _MAX_LENGTH and 1 <= bucket_bytes <= 4 * BUCKET_BYTES):
        raise ValueError(
            f"need a length of 1 to {_MAX_LENGTH} and buckets that fit one sort"
        )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_bytes.alias("bytes")
    ).withColumns({"id": F.coalesce("doc_id", F.lit(0)), "digest": F.xxhash64("bytes")})
    has_candidates = F.size("open") > 0
    # Store texts without candidates in a separate column so they are not read again until the end.
    prefiltered_df = (
        texts.join(
            _group_spans_by_source(_find_unique_runs(texts, length)),
            _SOURCE_KEY,
            "left",
        )
        .withColumn(
            "open", _find_gaps(_unique_spans_or_empty(), F.length("bytes") - length + 1)
        )
        .withColumn("finished", F.when(~has_candidates, F.col("bytes")))
        .withColumn("bytes", F.when(has_candidates, F.col("bytes")))
        .drop("lone")
    )
    prefiltered_df = materialize(prefiltered_df, "sifted-texts")
    candidates = prefiltered_df.filter(has_candidates).drop("finished")
    unique_spans = _group_spans_by_source(
        _refine_buckets(_bucket_candidates(candidates, length, bucket_bytes), length)
    )

    deduplicated_df = _remove_duplicate_spans(
        candidates.join(unique_spans, _SOURCE_KEY, "left"), length
    )
    unchanged_df = prefiltered_df.filter(~has_candidates).select(
        "doc_id", F.length("finished"), "open", "finished"
    )
    return deduplicated_df.union(unchanged_df).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _group_spans_by_source(spans: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy(_SOURCE_KEY).agg(sorted_spans.alias("lone"))


def _unique_spans_or_empty() -> Column:
    return F.coalesce("lone", F.array())


def _find_gaps(spans: Column, total: Column) -> Column:
    """Return the complement of ``spans`` in ``[0, total)``. Starts and ends must both be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], total)
    return F.filter(
        F.arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda gap: gap.start < gap.end,
    )


def _locate_source_spans(
    chunks: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Map spans in the chunks' concatenated bytes to positions in their source documents."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = (chunks["start"].to_numpy() - offsets[:-1])[rows]
    positions = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return {name: chunks[name].to_numpy()[rows] for name in _SOURCE_KEY} | positions


def _extract_window_chunks(
    chunks: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
    **extra_columns: np.ndarray,
) -> Batches:
    """Extract each run of windows from ``starts`` to ``ends`` (exclusive) as a separate chunk."""
    data, offsets = arrays.get_bytes_and_offsets(chunks["bytes"])
    columns = _locate_source_spans(chunks, offsets, starts, ends) | extra_columns
    for row_slice in arrays.slice_by_weight(
        ends - starts + length, arrays.CACHE_SIZED_BATCH_BYTES
    ):
        chunk_bytes = [
            data[start : end + length - 1].tobytes()
            for start, end in zip(starts[row_slice], ends[row_slice])
        ]
        yield pa.record_batch(
            {name: values[row_slice] for name, values in columns.items()}
            | {"bytes": chunk_bytes}
        )


def _find_unique_runs(texts: DataFrame, length: int) -> DataFrame:
    """Find the window runs that are the only occurrence in their initial bucket."""

    def emit_runs(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(
            batches, "bytes", arrays.CACHE_SIZED_BATCH_BYTES
        ):
            data, offsets = arrays.get_bytes_and_offsets(batch["bytes"])
            for runs in find_window_runs(
                data, offsets, length, get_anchor_range(length)
            ):
                spans = _locate_source_spans(batch, offsets, runs.starts, runs.ends)
                yield pa.record_batch(
                    {**spans, "bucket": runs.buckets, "seen": runs.sightings}
                )

    runs_df = texts.select(*_SOURCE_KEY, F.lit(0).alias("start"), "bytes").mapInArrow(
        emit_runs, f"{_SPAN_SCHEMA}, bucket long, seen long"
    )
    position_aggs = [F.min(name).alias(name) for name in (*_SOURCE_KEY, "start", "end")]
    return (
        runs_df.groupBy("bucket")
        .agg(F.sum("seen").alias("seen"), *position_aggs)
        .filter("seen = 1")
    )


def _extract_candidate_spans(batches: Batches, length: int) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, "bytes"):
        spans, offsets = (
            pc.list_flatten(batch["open"]),
            arrays.get_bytes_and_offsets(batch["bytes"])[1],
        )
        shift = np.repeat(offsets[:-1], arrays.get_list_lengths(batch["open"]))
        starts, ends = (
            spans.field(name).to_numpy() + shift for name in ("start", "end")
        )
        yield from _extract_window_chunks(
            batch, starts, ends, length, copies=np.ones(len(starts), np.int64)
        )


def _bucket_windows(chunks: DataFrame, length: int, anchor_range: int) -> DataFrame:
    """Split chunks, or the ``open`` spans of full texts, into runs and count identical runs."""
    is_full_text = "open" in chunks.columns

    def split_into_runs(batches: Batches) -> Batches:
        chunk_batches = (
            _extract_candidate_spans(batches, length) if is_full_text else batches
        )
        for batch in arrays.rebatch_by_bytes(
            chunk_batches, "bytes", arrays.CACHE_SIZED_BATCH_BYTES
        ):
            data, offsets = arrays.get_bytes_and_offsets(batch["bytes"])
            for starts, ends, buckets, _ in find_window_runs(
                data, offsets, length, anchor_range
            ):
                copies = batch["copies"].to_numpy()[
                    np.searchsorted(offsets, starts, "right") - 1
                ]
                yield from _extract_window_chunks(
                    batch, starts, ends, length, bucket=buckets, copies=copies
                )

    runs_df = chunks.mapInArrow(
        split_into_runs, f"{_SPAN_SCHEMA}, bucket long, copies long, bytes binary"
    )
    # A chunk's source position matters only when it has no duplicates.
    position_aggs = [F.min(name).alias(name) for name in (*_SOURCE_KEY, "start")]
    chunk_counts = runs_df.groupBy("bucket", "bytes").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    return materialize(chunk_counts, "pieces")


def _bucket_candidates(
    candidates: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Chunk candidate windows into size-bounded buckets. A single-window bucket has one chunk."""
    chunks = candidates.select(*_SOURCE_KEY, F.lit(0).alias("start"), "bytes", "open")
    anchor_range = get_anchor_range(length)
    completed_dfs = []
    while True:
        chunks = _bucket_windows(chunks, length, anchor_range)
        bucket_sizes = chunks.groupBy("bucket").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        oversized_df = materialize(
            bucket_sizes.filter(F.col("load") > bucket_bytes), "crowded-buckets"
        )
        if anchor_range == 1 or oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, chunks)
        completed_dfs.append(look_up(chunks, oversized_df, ["bucket"], "left_anti"))
        chunks = look_up(chunks, oversized_df, ["bucket"], "left_semi")
        anchor_range = anchor_range // SPLIT_FACTOR


def _refine_buckets(chunks: DataFrame, length: int) -> DataFrame:
    """Refine the buckets and return the spans of windows that end up in singleton buckets."""

    def find_unique_spans(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(batches, "bucket", "load", BUCKET_BYTES):
            data, offsets = arrays.get_bytes_and_offsets(batch["bytes"])
            singletons = find_singleton_windows(
                data, offsets, batch["copies"].to_numpy(), length
            )
            # Gaps and islands: the key is constant only across consecutive windows in one chunk.
            run_keys = (
                singletons
                - np.arange(len(singletons))
                + offsets.searchsorted(singletons, "right")
            )
            run_offsets = arrays.find_run_offsets(run_keys)
            yield pa.record_batch(
                _locate_source_spans(
                    batch,
                    offsets,
                    singletons[run_offsets[:-1]],
                    singletons[run_offsets[1:] - 1] + 1,
                )
            )

    partitioned_df = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "bucket"
    )
    sorted_df = partitioned_df.sortWithinPartitions("bucket").withColumn(
        "load", F.length("bytes")
    )
    return sorted_df.mapInArrow(find_unique_spans, _SPAN_SCHEMA)


def _remove_duplicate_spans(candidates: DataFrame, length: int) -> DataFrame:
    """Remove the bytes covered by candidate (``open``) windows that are not unique (``lone``)."""

    @F.arrow_udf("binary")
    def concat_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = zip((text.as_py() for text in texts), spans.to_pylist())
            kept_bytes = (
                b"".join(text[span["start"] : span["end"]] for span in row_spans)
                for text, row_spans in rows
            )
            yield pa.array(kept_bytes, pa.binary())

    def to_byte_span(window_span: Column) -> Column:
        return window_span.withField("end", window_span.end + length - 1)

    num_bytes = F.length("bytes")
    num_windows = num_bytes - length + 1
    return (
        candidates.withColumn(
            "lone",
            F.sort_array(
                F.concat(
                    _find_gaps(F.col("open"), num_windows), _unique_spans_or_empty()
                )
            ),
        )
        .withColumn(
            "covered", F.transform(_find_gaps(F.col("lone"), num_windows), to_byte_span)
        )
        .withColumn("left", _find_gaps(F.col("covered"), num_bytes))
        .select(
            "doc_id",
            num_bytes.cast("bigint").alias("n_bytes"),
            _find_gaps(F.col("left"), num_bytes).alias("removed"),
            concat_spans("bytes", "left").alias("kept"),
        )
    )
