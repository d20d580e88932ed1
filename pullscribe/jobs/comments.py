"""Append to and maintain the comments table.

Rewrite jobs never modify their source table. They publish a new table atomically at a different
path, so an interrupted run loses no data and can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.operators.changes import merge_changes
from pullscribe.operators.comments import (
    deduplicate_comments,
    mark_orphans,
    find_new_comments,
)
from pullscribe.operators.outcomes import annotate, successes
from pullscribe.operators.requests import DEFAULT_BODY
from pullscribe.operators.sketches import (
    DAILY_SKETCHES_SCHEMA,
    merge_daily_sketches,
    sketch_subjects_by_day,
)
from pullscribe.schemas import CHANGES, COMMENTS, STRING, build_schema
from pullscribe.sources.comments import (
    append_comments,
    is_partitioned_by_day,
    read_comments,
    read_comments_with_copies,
    write_comments,
)
from pullscribe.sources.folders import publish
from pullscribe.sources.scratch import cached, materialize
from pullscribe.sources.snapshots import (
    read_checked_snapshot,
    read_key_states,
    read_snapshot,
)
from pullscribe.sources.tables import (
    append_table,
    read_requests,
    read_table,
    read_table_or_empty,
)
from pullscribe.sources.upserts import UpsertTable

ARCHIVED_COMMENTS = build_schema(COMMENTS, reason=STRING)


def _build_outcomes(
    spark: SparkSession, requests_path: str, snapshot_path: str, default: str
) -> DataFrame:
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    return annotate(read_requests(spark, requests_path), pull_requests, default)


def append_batch(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    comments_path: str,
    default: str = DEFAULT_BODY,
) -> int:
    """Append a comment for every successful request, without deduplication; return the count."""
    return append_comments(
        _build_outcomes(spark, requests_path, snapshot_path, default), comments_path
    )


def append_unseen(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    comments_path: str,
    default: str = DEFAULT_BODY,
) -> DataFrame:
    """Append and return only the comments whose body is not already on their pull request.

    Comments written by an earlier or interrupted run are skipped, so reruns are idempotent.
    """
    candidates = successes(
        _build_outcomes(spark, requests_path, snapshot_path, default)
    )
    existing = read_table_or_empty(spark, comments_path, COMMENTS)
    # Materialize first, because the append modifies the table the result is derived from.
    new_comments = materialize(find_new_comments(candidates, existing), "unseen")
    write_comments(new_comments, comments_path)
    return new_comments


def compact(spark: SparkSession, comments_path: str, target_path: str) -> int:
    """Rewrite a comments table, deduplicated and partitioned by day, and return the row count."""
    comments = read_comments_with_copies(spark, comments_path)
    with publish(spark, target_path) as staging:
        return write_comments(deduplicate_comments(comments), staging, by_day=True)


def purge_orphans(
    spark: SparkSession,
    comments_path: str,
    snapshot_path: str,
    changes_path: str,
    target_path: str,
) -> int:
    """Archive comments whose pull request no longer exists and return their count.

    The remaining rows are written to ``comments`` under the target path, and the full orphan rows
    to ``archive`` with a ``reason``. Both tables are published in one atomic step.
    """
    old_snapshot = read_snapshot(spark, snapshot_path)
    changes = read_table(spark, changes_path, CHANGES)
    new_snapshot = merge_changes(read_key_states(spark, snapshot_path), changes)
    marked = mark_orphans(
        read_comments_with_copies(spark, comments_path), old_snapshot, new_snapshot
    )
    is_orphan = F.col("reason").isNotNull()
    with publish(spark, target_path) as staging, cached(marked):
        valid_comments = marked.filter(~is_orphan).drop("reason")
        write_comments(
            valid_comments,
            f"{staging}/comments",
            by_day=is_partitioned_by_day(spark, comments_path),
        )
        return append_table(marked.filter(is_orphan), f"{staging}/archive")


def read_archive(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the orphaned comments that :func:`purge_orphans` archived under ``target_path``."""
    return read_table(spark, f"{target_path}/archive", ARCHIVED_COMMENTS)


def get_sketches_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of bounded-size daily sketches used to estimate distinct subject counts."""
    return UpsertTable(spark, path, DAILY_SKETCHES_SCHEMA, merge_daily_sketches)


def sketch_subjects(
    spark: SparkSession, comments_path: str, sketches_path: str, batch: int = 0
) -> None:
    """Merge a batch of comments into the stored daily sketches.

    Batches are numbered from 0. Rerunning the latest one after an interruption does not
    double-count it.
    """
    daily_sketches = sketch_subjects_by_day(read_comments(spark, comments_path))
    get_sketches_table(spark, sketches_path).upsert(
        daily_sketches, version=batch, unique=True
    )
