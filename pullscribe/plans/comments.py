"""Named queries that append to, rewrite and report on the comments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.jobs.annotation import annotate_batch
from pullscribe.jobs.comments import (
    append_batch,
    append_unseen,
    compact,
    purge_orphans,
    read_archive,
)
from pullscribe.operators.comments import (
    build_threads,
    summarize_orphaned_subjects,
    find_duplicate_texts,
    compute_repository_coverage,
)
from pullscribe.operators.outcomes import successes, to_outcomes
from pullscribe.operators.throttle import throttle
from pullscribe.plans.inputs import load_resolved_requests
from pullscribe.sources.comments import (
    COMPACTED_COMMENTS,
    read_comments,
    write_comments,
)
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import load_table, read_table, table_path


def _create_writable_comments_table(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "comments")
    write_comments(load_table(spark, data_dir, "stored_comments"), path)
    return path


def append_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests' comments to a copy of the comments table and read it back."""
    comments_path = _create_writable_comments_table(spark, data_dir)
    requests_path = table_path(data_dir, "comment_requests")
    append_batch(
        spark, requests_path, table_path(data_dir, "pull_requests"), comments_path
    )
    return read_comments(spark, comments_path)


def run_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with ``fail_on_error`` and return its receipts, messages and exit status."""
    run = annotate_batch(
        spark,
        table_path(data_dir, "comment_requests"),
        table_path(data_dir, "pull_requests"),
        _create_writable_comments_table(spark, data_dir),
        new_scratch_path(spark, "failures"),
        fail_on_error=True,
    )
    return run.receipts.withColumn("exit_status", F.lit(run.exit_status))


def append_unseen_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append comments not yet posted to their pull request to a copy of the comments table."""
    comments_path = _create_writable_comments_table(spark, data_dir)
    requests_path = table_path(data_dir, "comment_requests")
    return append_unseen(
        spark, requests_path, table_path(data_dir, "pull_requests"), comments_path
    )


def compact_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored comments, rewrite them partitioned by day, and read the table back."""
    target_path = f"{new_scratch_path(spark, 'compact')}/comments"
    compact(spark, table_path(data_dir, "stored_comments"), target_path)
    return read_table(spark, target_path, COMPACTED_COMMENTS)


def purge_orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive comments with no matching pull request and summarize the archive by subject."""
    target_path = f"{new_scratch_path(spark, 'purge')}/purged"
    purge_orphans(
        spark,
        table_path(data_dir, "stored_comments"),
        table_path(data_dir, "pull_requests"),
        table_path(data_dir, "pull_request_changes"),
        target_path,
    )
    return summarize_orphaned_subjects(read_archive(spark, target_path))


def throttle_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful requests that pass a limit of one comment per pull request per 10 minutes."""
    return throttle(successes(to_outcomes(load_resolved_requests(spark, data_dir))))


def repeated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate comment bodies posted to the same pull request by different runs."""
    return find_duplicate_texts(load_table(spark, data_dir, "stored_comments"))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each pull request's comments chronologically, with the time since the previous one."""
    comments_df = load_table(spark, data_dir, "stored_comments")
    return build_threads(comments_df, load_table(spark, data_dir, "pull_requests"))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pull requests with at least one comment in each repository."""
    comments_df = load_table(spark, data_dir, "stored_comments")
    return compute_repository_coverage(
        load_table(spark, data_dir, "pull_requests"), comments_df
    )
