"""Rate-limit comments to at most one per interval for each pull request.

Each decision depends on the previous one, so a window function cannot express it. Requests are
range-partitioned into slices that are scanned in parallel. When a subject spans a slice boundary,
the next slice is seeded with the last request accepted before it, which is found without a
sequential scan. Most slices determine that request locally; the rest are resolved by traversing
a chain of candidates across slices.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pullscribe.functions.times import MICROSECOND, epoch_micros
from pullscribe.operators.chains import find_reachable_nodes
from pullscribe.operators.keyed import keep_first
from pullscribe.operators.ordered import as_of_join
from pullscribe.operators.slices import SLICE_COLUMN, RangeSlicer, repartition_by_slice
from pullscribe.schemas import BIGINT, build_schema
from pullscribe.sources.scratch import materialize

_SUBJECT_KEY = ["subject_id"]
_SORT_COLUMNS = ["at", "request_id"]


def throttle(
    comments: DataFrame, interval: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Accept a comment only if ``interval`` has passed since its subject's last accepted one.

    Throttled comments do not reset the interval, and reference the accepted request in
    ``held_by``. Request IDs must be unique.
    """
    if interval <= timedelta(0):
        raise ValueError("the interval must be positive")
    interval_us = interval // MICROSECOND
    timestamp_us = epoch_micros(F.col("created_at")).alias("at")
    requests = materialize(
        comments.select("subject_id", timestamp_us, "request_id"), "throttle"
    )
    slicer = RangeSlicer(requests, _SUBJECT_KEY, _SORT_COLUMNS)
    labelled = slicer.label(requests)
    boundary_rows = labelled.filter(slicer.continues()).withColumn(
        "opens", slicer.opens()
    )
    seeds = _build_slice_seeds(boundary_rows, interval_us).withColumn(
        "is_seed", F.lit(True)
    )
    with_last_accepted = _add_last_accepted(
        labelled.unionByName(seeds, allowMissingColumns=True), interval_us
    )
    return with_last_accepted.filter(F.col("is_seed").isNull()).select(
        "request_id",
        "subject_id",
        (F.col("leader") == F.col("request_id")).alias("accepted"),
        F.nullif("leader", "request_id").alias("held_by"),
    )


def _sort_requests(table: pa.Table) -> pa.Table:
    return table.sort_by(
        [(name, "ascending") for name in (*_SUBJECT_KEY, *_SORT_COLUMNS)]
    )


def _add_last_accepted(labelled: DataFrame, interval_us: int) -> DataFrame:
    """Add ``leader``: the subject's last accepted request, up to and including the current row."""

    def scan_slice(table: pa.Table) -> pa.Table:
        table = _sort_requests(table)
        subject_codes = (
            table["subject_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        # Space subjects a full interval apart on one timeline so accepted requests form one chain.
        gaps = np.where(
            np.diff(subject_codes),
            interval_us,
            np.minimum(np.diff(table["at"].to_numpy()), interval_us),
        )
        timeline = np.concatenate([[0], np.cumsum(gaps)])
        successors = np.append(
            np.searchsorted(timeline, timeline + interval_us), len(table)
        )
        accepted = np.array([0])
        while accepted[-1] < len(table):
            accepted = np.append(accepted, successors[accepted])
            successors = successors[successors]
        last_accepted = np.repeat(accepted[:-1], np.diff(accepted))
        return table.append_column("leader", table["request_id"].take(last_accepted))

    slices = repartition_by_slice(labelled).groupBy(SLICE_COLUMN)
    return slices.applyInArrow(scan_slice, build_schema(labelled.schema, leader=BIGINT))


def _build_slice_seeds(boundary_rows: DataFrame, interval_us: int) -> DataFrame:
    """Seed each slice that continues a subject with the last request accepted before it."""
    unresolved_metric = Observation()
    candidates = _find_boundary_candidates(boundary_rows, interval_us).observe(
        unresolved_metric, F.count_if(~F.col("taken")).alias("n")
    )
    candidates = materialize(candidates, "throttle")
    if unresolved_metric.get["n"]:
        candidates = _resolve_boundary_candidates(candidates, interval_us)
    return (
        candidates.groupBy(*_SUBJECT_KEY, SLICE_COLUMN)
        .agg(F.max(F.when(F.col("taken"), F.struct(*_SORT_COLUMNS))).alias("exit"))
        .withColumn(
            "seed",
            F.max("exit").over(Window.partitionBy(*_SUBJECT_KEY).orderBy(SLICE_COLUMN)),
        )
        .select(*_SUBJECT_KEY, (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN), "seed.*")
    )


def _find_boundary_candidates(boundary_rows: DataFrame, interval_us: int) -> DataFrame:
    """Find every request that could be the last accepted in its slice, for any prior state.

    A slice's first accepted request is either within its first interval or the next request after
    that, and determines all the others. ``entered_by`` is the time of the latest such request that
    leads to this candidate. A candidate is known to be accepted (``taken``) if its subject starts
    in this slice, or if the slice spans at least one interval and has no other candidate.
    """

    def find_slice_candidates(table: pa.Table) -> pa.Table:
        table = _sort_requests(table)
        times, first_rows = np.unique(table["at"].to_numpy(), return_index=True)
        successors = np.searchsorted(times, times + interval_us)
        chain_ends = np.where(
            successors < len(times), successors, np.arange(len(times))
        )
        while not np.array_equal(chain_ends, chain_ends[chain_ends]):
            chain_ends = chain_ends[chain_ends]
        is_first_slice = table["opens"][0].as_py()
        reachable_ends = chain_ends[: 1 if is_first_slice else successors[0] + 1]
        entry_indices = np.flatnonzero(np.diff(reachable_ends, append=-1))
        is_accepted = np.full(
            len(entry_indices),
            is_first_slice or (len(entry_indices) == 1 and successors[0] < len(times)),
        )
        candidates = table.drop_columns("opens").take(
            first_rows[reachable_ends[entry_indices]]
        )
        return candidates.append_column("taken", [is_accepted]).append_column(
            "entered_by", [times[entry_indices]]
        )

    schema = build_schema(
        boundary_rows.drop("opens").schema, taken=BooleanType(), entered_by=BIGINT
    )
    return (
        repartition_by_slice(boundary_rows)
        .groupBy(SLICE_COLUMN)
        .applyInArrow(find_slice_candidates, schema)
    )


def _resolve_boundary_candidates(candidates: DataFrame, interval_us: int) -> DataFrame:
    """Mark each subject's first candidate and its chain of earliest eligible successors ``taken``."""
    candidates = candidates.drop("taken").withColumn("node", F.col("request_id"))
    # Negate times and slice IDs so the as-of join searches forward for the next candidate.
    interval_ends = candidates.select(
        *_SUBJECT_KEY, (-F.col("at") - interval_us).alias("time"), "node"
    )
    entry_times = candidates.select(
        *_SUBJECT_KEY,
        (-F.col("entered_by")).alias("time"),
        (-F.col(SLICE_COLUMN)).alias("tie"),
        "node"
    )
    edges = as_of_join(interval_ends, entry_times, _SUBJECT_KEY, "time")
    start_nodes = keep_first(candidates, _SUBJECT_KEY, ["entered_by", SLICE_COLUMN])
    reachable = find_reachable_nodes(
        edges.withColumn("successor", F.col("match.node")), start_nodes
    )
    return candidates.join(reachable.withColumn("taken", F.lit(True)), "node", "left")
