"""Named queries for raw line ingestion, payload export and hosting service log audits."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe.jobs.exchange import (
    export_payloads,
    load_lines,
    load_receipts,
    read_payloads,
)
from pullscribe.operators import audits, responses
from pullscribe.plans.inputs import load_resolved_requests
from pullscribe.sources import tables
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import load_table, table_path


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requests as JSON Lines and read them back as a typed table."""
    export_dir = new_scratch_path(spark, "requests")
    tables.write_requests(
        load_table(spark, data_dir, "comment_requests"), export_dir, "json"
    )
    return tables.read_requests(spark, export_dir, "json")


def load_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into a typed table, recording a reason for each rejected line."""
    output_dir = new_scratch_path(spark, "load-lines")
    lines_path = table_path(data_dir, "request_lines")
    return load_lines(
        spark, lines_path, f"{output_dir}/requests", f"{output_dir}/quarantine"
    )


def export_post_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post payload of every successful request and read the files back."""
    outbox_path = f"{new_scratch_path(spark, 'export')}/outbox"
    requests_path = table_path(data_dir, "comment_requests")
    export_payloads(
        spark, requests_path, table_path(data_dir, "pull_requests"), outbox_path
    )
    return read_payloads(spark, outbox_path)


def extract_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pull request ID from each logged lookup response."""
    lookups_df = responses.extract_subject_ids(
        load_table(spark, data_dir, "lookup_responses")
    )
    return lookups_df.select("request_id", "subject_id")


def comment_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested receipt struct for each stored comment."""
    return responses.comment_receipts(load_table(spark, data_dir, "stored_comments"))


def load_logged_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a comments table from the post log and return each run's status."""
    output_dir = new_scratch_path(spark, "load-receipts")
    log_path = table_path(data_dir, "post_responses")
    return load_receipts(
        spark, log_path, f"{output_dir}/comments", f"{output_dir}/quarantine"
    )


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose subject ID differs between the snapshot and the logged live lookup."""
    lookups_df = responses.parse_lookup_log(
        load_table(spark, data_dir, "lookup_responses")
    )
    return audits.find_drift(load_resolved_requests(spark, data_dir), lookups_df)


def reconcile_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check against the logs whether each run's comment was posted to the correct pull request."""
    return audits.trace_runs(
        load_table(spark, data_dir, "comment_requests"),
        load_table(spark, data_dir, "lookup_responses"),
        load_table(spark, data_dir, "post_responses"),
    )


def _load_requests_lookups_and_snapshot(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, "comment_requests"),
        responses.parse_lookup_log(load_table(spark, data_dir, "lookup_responses")),
        load_table(spark, data_dir, "pull_requests"),
    ]


def snapshot_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts needed to sync the snapshot with the latest logged lookups."""
    return audits.propose_patches(*_load_requests_lookups_and_snapshot(spark, data_dir))


def snapshot_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case-mismatched and outdated keys that workflows still use to their canonical keys."""
    return audits.find_aliases(*_load_requests_lookups_and_snapshot(spark, data_dir))


def posts_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that failed to post only because of rate limiting."""
    return audits.find_retryable_comments(
        load_table(spark, data_dir, "comment_requests"),
        responses.parse_lookup_log(load_table(spark, data_dir, "lookup_responses")),
        load_table(spark, data_dir, "post_responses"),
    )
