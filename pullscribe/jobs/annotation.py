"""End-to-end batch annotation jobs for each supported source of requests and subjects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.operators.intake import (
    get_accepted_lines,
    parse_request_lines,
    get_rejected_lines,
    clear_accepted_raw_text,
)
from pullscribe.operators.outcomes import (
    annotate,
    error_message,
    request_failures,
    resolve_from_lookups,
    to_outcomes,
)
from pullscribe.operators.requests import DEFAULT_BODY
from pullscribe.operators.responses import parse_lookup_log, build_receipt_struct
from pullscribe.schemas import RECEIPT, RESPONSES
from pullscribe.sources.comments import append_comments
from pullscribe.sources.scratch import materialize
from pullscribe.sources.snapshots import read_checked_snapshot
from pullscribe.sources.tables import (
    append_table,
    read_request_files,
    read_requests,
    read_table,
)


@dataclass(frozen=True)
class AnnotationRun:
    """Result of a run: counts of comments and failures written, and one outcome per request."""

    posted: int
    failed: int
    outcomes: DataFrame
    fail_on_error: bool = False

    @property
    def ok(self) -> bool:
        """Whether every request succeeded."""
        return self.failed == 0

    @property
    def exit_status(self) -> int:
        """1 if any request failed and ``fail_on_error`` is set, else 0."""
        return int(self.fail_on_error and not self.ok)

    @property
    def receipts(self) -> DataFrame:
        """One row per request, with the ``receipt`` of the comment this run wrote or its error."""
        receipt = F.when(F.col("error_code").isNull(), build_receipt_struct()).cast(
            RECEIPT
        )
        message = error_message().alias("message")
        return self.outcomes.select(
            "request_id", receipt.alias("receipt"), "error_code", message
        )


def store_outcomes(
    outcomes: DataFrame,
    comments_path: str,
    failures_path: str,
    fail_on_error: bool = False,
) -> AnnotationRun:
    """Append the successes to the comments table and the rest to the failures table.

    The outcomes are materialized before either append to keep the two tables consistent.
    """
    outcomes = materialize(outcomes, "outcomes")
    posted_count = append_comments(outcomes, comments_path)
    failed_count = append_table(request_failures(outcomes), failures_path)
    return AnnotationRun(posted_count, failed_count, outcomes, fail_on_error)


def annotate_batch(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    comments_path: str,
    failures_path: str,
    default: str = DEFAULT_BODY,
    format: str = "parquet",
    fail_on_error: bool = False,
) -> AnnotationRun:
    """Write a comment or a failure for every request.

    Nothing is written if the snapshot has duplicate lookup keys. Not idempotent: a rerun appends
    the rows again.
    """
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    outcomes = annotate(
        read_requests(spark, requests_path, format), pull_requests, default
    )
    return store_outcomes(outcomes, comments_path, failures_path, fail_on_error)


def annotate_fixed(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    comments_path: str,
    failures_path: str,
) -> AnnotationRun:
    """Annotate each requested pull request with the default body, ignoring the request's body."""
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    requests = read_requests(spark, requests_path).withColumn(
        "body", F.lit(DEFAULT_BODY)
    )
    outcomes = annotate(requests, pull_requests)
    return store_outcomes(outcomes, comments_path, failures_path, fail_on_error=True)


def annotate_files(
    spark: SparkSession,
    files_path: str,
    snapshot_path: str,
    comments_path: str,
    failures_path: str,
    quarantine_path: str,
    default: str = DEFAULT_BODY,
    fail_on_error: bool = False,
) -> AnnotationRun:
    """Annotate from a directory of raw JSON Lines files, quarantining malformed lines."""
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    parsed = parse_request_lines(read_request_files(spark, files_path))
    lines = materialize(clear_accepted_raw_text(parsed), "lines")
    append_table(get_rejected_lines(lines), quarantine_path)
    outcomes = annotate(get_accepted_lines(lines), pull_requests, default)
    return store_outcomes(outcomes, comments_path, failures_path, fail_on_error)


def annotate_logged(
    spark: SparkSession,
    requests_path: str,
    lookups_path: str,
    comments_path: str,
    failures_path: str,
    default: str = DEFAULT_BODY,
    fail_on_error: bool = False,
) -> AnnotationRun:
    """Annotate without a snapshot, resolving subjects from logged lookup responses."""
    lookups = parse_lookup_log(read_table(spark, lookups_path, RESPONSES))
    resolved = resolve_from_lookups(read_requests(spark, requests_path), lookups)
    outcomes = to_outcomes(resolved, default)
    return store_outcomes(outcomes, comments_path, failures_path, fail_on_error)
