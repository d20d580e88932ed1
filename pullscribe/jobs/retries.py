"""Annotate requests and retry those with no matching pull request against a newer snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.operators.keyed import keep_last
from pullscribe.operators.outcomes import annotate, resolve_subjects, successes
from pullscribe.operators.requests import DEFAULT_BODY
from pullscribe.schemas import COMMENTS, INT, OUTCOMES, STRING, build_schema
from pullscribe.sources.comments import append_comments
from pullscribe.sources.snapshots import read_checked_snapshot
from pullscribe.sources.tables import read_requests, read_table_or_empty
from pullscribe.sources.upserts import UpsertTable

ATTEMPTED_OUTCOMES = build_schema(OUTCOMES, attempts=INT)


def get_attempts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding each request's latest outcome and its ``attempts`` count."""
    keep_latest_attempt = partial(keep_last, keys=["request_id"], order=["attempts"])
    return UpsertTable(spark, path, ATTEMPTED_OUTCOMES, keep_latest_attempt)


def first_attempt(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    outcomes_path: str,
    comments_path: str,
    default: str = DEFAULT_BODY,
) -> int:
    """Annotate a batch, save its outcomes for retries and return the number of comments appended.

    ``outcomes_path`` must be dedicated to this batch, and request ids must be unique. Rerunning
    resumes an interrupted run.
    """
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    outcomes = annotate(read_requests(spark, requests_path), pull_requests, default)
    return _record_attempt(
        outcomes, 1, get_attempts_table(spark, outcomes_path), comments_path
    )


def retry_not_found(
    spark: SparkSession,
    snapshot_path: str,
    outcomes_path: str,
    comments_path: str,
    attempt: int = 2,
) -> int:
    """Retry lookups for stored ``not_found`` outcomes and return the number of comments appended.

    Other outcomes are unchanged. ``attempt`` identifies the retry: reusing the latest number
    resumes an interrupted run and is otherwise a no-op, while the next number starts a new retry.
    """
    if attempt < 2:
        raise ValueError("retries are numbered from 2")
    table = get_attempts_table(spark, outcomes_path)
    # Every retry rewrites all unmatched rows, so only those from the previous attempt need a retry.
    needs_retry = (F.col("error_code") == "not_found") & (
        F.col("attempts") == attempt - 1
    )
    unmatched = table.uncombined().filter(needs_retry).drop("subject_id")
    retry_requests = unmatched.withColumn("error_code", F.lit(None).cast(STRING))
    outcomes = resolve_subjects(
        retry_requests, read_checked_snapshot(spark, snapshot_path)
    )
    return _record_attempt(outcomes, attempt, table, comments_path)


def _record_attempt(
    outcomes: DataFrame, attempt: int, table: UpsertTable, comments_path: str
) -> int:
    """Upsert an attempt's outcomes idempotently, then append any comments not yet written."""
    attempt_outcomes = outcomes.withColumn("attempts", F.lit(attempt))
    is_new = table.upsert(attempt_outcomes, version=attempt - 1, unique=True)
    pending_comments = successes(
        table.uncombined().filter(F.col("attempts") == attempt)
    )
    if not is_new:
        existing = read_table_or_empty(table.spark, comments_path, COMMENTS)
        pending_comments = pending_comments.join(
            existing.select("request_id").distinct(), "request_id", "left_anti"
        )
    return append_comments(pending_comments, comments_path)
