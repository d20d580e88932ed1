"""Ingest raw request lines, export payloads for the sender, and load its logged receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.functions.strict_json import get_string
from pullscribe.operators.intake import (
    get_accepted_lines,
    parse_request_lines,
    get_rejected_lines,
    clear_accepted_raw_text,
)
from pullscribe.operators.outcomes import annotate, successes
from pullscribe.operators.requests import DEFAULT_BODY
from pullscribe.operators.responses import parse_post_responses, build_post_payloads
from pullscribe.schemas import COMMENTS, REQUEST_LINES, RESPONSES
from pullscribe.sources.comments import write_comments
from pullscribe.sources.folders import publish
from pullscribe.sources.scratch import materialize
from pullscribe.sources.snapshots import read_checked_snapshot
from pullscribe.sources.tables import append_table, read_requests, read_table


def load_lines(
    spark: SparkSession, lines_path: str, requests_path: str, quarantine_path: str
) -> DataFrame:
    """Parse raw lines, append valid ones to a typed request table and quarantine the rest.

    Returns every line with its request fields or its ``reject_reason``.
    """
    parsed = parse_request_lines(read_table(spark, lines_path, REQUEST_LINES))
    lines = materialize(clear_accepted_raw_text(parsed), "lines")
    append_table(get_accepted_lines(lines), requests_path)
    append_table(get_rejected_lines(lines), quarantine_path)
    return lines.drop("raw_line")


def export_payloads(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    outbox_path: str,
    default: str = DEFAULT_BODY,
) -> None:
    """Write the post payload of every successful request to a new JSON Lines directory.

    Each line has the form ``{"request_id": 1, "payload": {"subjectId": "...", "body": "..."}}``.
    Sending is left to a process outside the cluster, because posting is not idempotent and Spark
    retries tasks when an executor is lost. The directory is published atomically.
    """
    pull_requests = read_checked_snapshot(spark, snapshot_path)
    outcomes = annotate(read_requests(spark, requests_path), pull_requests, default)
    with publish(spark, outbox_path) as staging:
        build_post_payloads(successes(outcomes)).write.json(staging)


def read_payloads(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Read each exported ``payload`` as a JSON string, with its decoded subject id and body."""
    lines = spark.read.json(
        outbox_path, "request_id bigint, payload variant", mode="FAILFAST"
    )
    payload = F.col("payload")
    return lines.select(
        "request_id",
        F.to_json(payload).alias("payload"),
        get_string(payload, "$.subjectId").alias("subject_id"),
        get_string(payload, "$.body").alias("body"),
    )


def load_receipts(
    spark: SparkSession, responses_path: str, comments_path: str, quarantine_path: str
) -> DataFrame:
    """Rebuild a comments table from logged post responses and return the status of each.

    Complete receipts become comments. Malformed responses and receipts missing a body or timestamp
    are quarantined with the raw response. Refused posts appear only in the returned DataFrame.
    """
    status = F.col("status")
    is_complete = (
        (status == "posted")
        & F.col("body").isNotNull()
        & F.col("created_at").isNotNull()
    )
    is_malformed = ~is_complete & (status != "refused")
    responses = materialize(
        parse_post_responses(read_table(spark, responses_path, RESPONSES))
        .withColumn("response", F.when(is_malformed, F.col("response")))
        .distinct(),
        "receipts",
    )
    write_comments(responses.filter(is_complete).select(COMMENTS.names), comments_path)
    append_table(
        responses.filter(is_malformed).select(*RESPONSES.names, "status"),
        quarantine_path,
    )
    return responses.select(
        "request_id", "status", "subject_id", "body", "created_at", "error_type"
    )
