"""Named queries for the batch annotation jobs and their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.jobs.annotation import (
    annotate_batch,
    annotate_files,
    annotate_fixed,
    annotate_logged,
)
from pullscribe.jobs.daily import annotate_daily, count_by_day, read_daily_outcomes
from pullscribe.jobs.retries import get_attempts_table, first_attempt, retry_not_found
from pullscribe.operators import outcomes, requests
from pullscribe.operators.changes import apply_changes, changes_to_key_states
from pullscribe.plans.inputs import load_resolved_requests
from pullscribe.schemas import LOOKUP_KEY, OUTCOMES, RESOLVED
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import load_table, table_path


def split_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's repository slug into owner and repo."""
    split_df = requests.split_repository(
        load_table(spark, data_dir, "comment_requests")
    )
    return split_df.select("request_id", "repository", "owner", "repo")


def parse_pull_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pull number from each request's ref."""
    parsed_df = requests.parse_pull_number(
        load_table(spark, data_dir, "comment_requests")
    )
    return parsed_df.select("request_id", "ref", "pull_number")


def bind_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment body that each request would post."""
    with_body_df = requests.bind_body(load_table(spark, data_dir, "comment_requests"))
    return with_body_df.select("request_id", "body")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's lookup key, body and first validation error, without a snapshot."""
    keyed_df = requests.add_lookup_keys(load_table(spark, data_dir, "comment_requests"))
    return requests.bind_body(keyed_df).select(
        "request_id", *LOOKUP_KEY, "body", "error_code"
    )


def resolve_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request against the snapshot and return its subject ID or error code."""
    return load_resolved_requests(spark, data_dir).select(
        "request_id", "subject_id", "error_code"
    )


def annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's outcome without writing any output."""
    return outcomes.to_outcomes(load_resolved_requests(spark, data_dir)).select(
        OUTCOMES.names
    )


def request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error code and message per failed request."""
    return outcomes.request_failures(load_resolved_requests(spark, data_dir))


def annotate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job, writing comments and failures, and return each request's outcome."""
    output_dir = new_scratch_path(spark, "annotate")
    run = annotate_batch(
        spark,
        table_path(data_dir, "comment_requests"),
        table_path(data_dir, "pull_requests"),
        f"{output_dir}/comments",
        f"{output_dir}/failures",
    )
    return run.outcomes.select(OUTCOMES.names)


def annotate_fixed_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a fixed comment body for every request and mark each run as posted or failed."""
    output_dir = new_scratch_path(spark, "annotate-fixed")
    run = annotate_fixed(
        spark,
        table_path(data_dir, "comment_requests"),
        table_path(data_dir, "pull_requests"),
        f"{output_dir}/comments",
        f"{output_dir}/failures",
    )
    return outcomes.derive_run_statuses(run.outcomes)


def annotate_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw request lines as JSON Lines files and run the full job on them."""
    work_dir = new_scratch_path(spark, "annotate-files")
    load_table(spark, data_dir, "request_lines").select("raw_line").write.text(
        f"{work_dir}/inbox"
    )
    run = annotate_files(
        spark,
        f"{work_dir}/inbox",
        table_path(data_dir, "pull_requests"),
        f"{work_dir}/comments",
        f"{work_dir}/failures",
        f"{work_dir}/quarantine",
    )
    return run.outcomes.select(OUTCOMES.names)


def annotate_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job, resolving subjects from the lookup log instead of the snapshot."""
    output_dir = new_scratch_path(spark, "annotate-logged")
    run = annotate_logged(
        spark,
        table_path(data_dir, "comment_requests"),
        table_path(data_dir, "lookup_responses"),
        f"{output_dir}/comments",
        f"{output_dir}/failures",
    )
    return run.outcomes.select(OUTCOMES.names)


def annotate_daily_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job up to the midpoint arrival day, resume it, and count outcomes by day."""
    output_dir = new_scratch_path(spark, "annotate-daily")
    min_day = F.to_date(F.min("received_at"))
    max_day = F.to_date(F.max("received_at"))
    midpoint_expr = F.date_add(min_day, (F.datediff(max_day, min_day) / 2).cast("int"))
    midpoint_day = (
        load_table(spark, data_dir, "comment_requests").agg(midpoint_expr).first()[0]
    )
    for last_day in (midpoint_day, None):
        annotate_daily(
            spark,
            table_path(data_dir, "comment_requests"),
            table_path(data_dir, "pull_requests"),
            f"{output_dir}/outcomes",
            f"{output_dir}/finished_days",
            last_day,
        )
    return count_by_day(read_daily_outcomes(spark, f"{output_dir}/outcomes"))


def annotate_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request against the pull request state as of its request time."""
    keyed_df = requests.add_lookup_keys(load_table(spark, data_dir, "comment_requests"))
    return outcomes.resolve_as_of_request(
        keyed_df.select("request_id", *LOOKUP_KEY, "requested_at", "error_code"),
        load_table(spark, data_dir, "pull_requests"),
        changes_to_key_states(load_table(spark, data_dir, "pull_request_changes")),
    ).select(RESOLVED.names)


def resubmit_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate, retry ``not_found`` requests on the refreshed snapshot, and return the outcomes."""
    output_dir = new_scratch_path(spark, "resubmit")
    outcomes_path = f"{output_dir}/outcomes"
    comments_path = f"{output_dir}/comments"
    snapshot_path = table_path(data_dir, "pull_requests")
    first_attempt(
        spark,
        table_path(data_dir, "comment_requests"),
        snapshot_path,
        outcomes_path,
        comments_path,
    )
    changes_df = load_table(spark, data_dir, "pull_request_changes")
    refreshed_df = apply_changes(
        load_table(spark, data_dir, "pull_requests"), changes_df
    )
    refreshed_df.write.parquet(f"{output_dir}/snapshot")
    retry_not_found(spark, f"{output_dir}/snapshot", outcomes_path, comments_path)
    latest_attempts_df = get_attempts_table(spark, outcomes_path).read()
    return latest_attempts_df.select(
        "request_id", "subject_id", "error_code", "attempts"
    )
