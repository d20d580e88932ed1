"""Named queries that replay stored tables through the streaming jobs, restarting them halfway."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.schemas import OUTCOMES, RESOLVED
from pullscribe.sources.replay import replay
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.snapshots import (
    ensure_indexed,
    read_snapshot,
    initialize_snapshot,
)
from pullscribe.sources.tables import load_table
from pullscribe.streaming import annotation, bursts, changes, intake, lookups, monitors

# The column that defines arrival order for each table.
_ARRIVAL_COLUMNS = {
    "comment_requests": "received_at",
    "request_lines": "line_id",
    "pull_request_changes": "change_id",
    "lookup_responses": "logged_at",
}


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> Iterator[DataFrame]:
    return replay(load_table(spark, data_dir, name), _ARRIVAL_COLUMNS[name])


def _replay_annotation_stream(
    spark: SparkSession, data_dir: str, with_texts: bool = True
) -> Iterator[str]:
    """Run the annotation stream to completion for each replay chunk and yield the outcomes path."""
    output_dir = new_scratch_path(spark, "annotate-stream")
    pull_requests = ensure_indexed(load_table(spark, data_dir, "pull_requests"))
    for requests_df in _replay_table(spark, data_dir, "comment_requests"):
        if not with_texts:
            requests_df = requests_df.withColumn("body", F.lit(None).cast("string"))
        annotation.annotate_stream(
            requests_df,
            pull_requests,
            f"{output_dir}/outcomes",
            f"{output_dir}/progress",
        ).awaitTermination()
        yield f"{output_dir}/outcomes"


def _replay_outcomes(
    spark: SparkSession, data_dir: str, with_texts: bool
) -> Iterator[DataFrame]:
    for outcomes_path in _replay_annotation_stream(spark, data_dir, with_texts):
        yield annotation.follow_outcomes(spark, outcomes_path)


def annotate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on a request stream and return the stored outcomes."""
    *_, outcomes_path = _replay_annotation_stream(spark, data_dir)
    return annotation.read_outcomes(spark, outcomes_path).select(OUTCOMES.names)


def annotate_stream_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a request stream while applying pull request changes from a second stream."""
    output_dir = new_scratch_path(spark, "annotate-with-changes")
    pull_requests = ensure_indexed(load_table(spark, data_dir, "pull_requests"))
    for requests_df, changes_df in zip(
        _replay_table(spark, data_dir, "comment_requests"),
        _replay_table(spark, data_dir, "pull_request_changes"),
    ):
        changes.resolve_with_changes(
            requests_df, changes_df, pull_requests, output_dir
        ).awaitTermination()
    return (
        changes.get_resolutions_table(spark, output_dir).read().select(RESOLVED.names)
    )


def stream_refresh_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to the snapshot and return the updated snapshot."""
    output_dir = new_scratch_path(spark, "stream-refresh")
    snapshot_path = f"{output_dir}/snapshot"
    initialize_snapshot(load_table(spark, data_dir, "pull_requests"), snapshot_path)
    for changes_df in _replay_table(spark, data_dir, "pull_request_changes"):
        changes.maintain_snapshot(
            changes_df, snapshot_path, f"{output_dir}/quarantine"
        ).awaitTermination()
    return read_snapshot(spark, snapshot_path)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once stream of raw lines and return one row per request."""
    output_dir = new_scratch_path(spark, "intake")
    for lines_df in _replay_table(spark, data_dir, "request_lines"):
        intake.drop_redeliveries(lines_df, output_dir).awaitTermination()
    requests_df = intake.get_delivered_requests_table(spark, output_dir).read()
    return requests_df.select(
        "request_id", "line_id", "repository", "ref", "body", "requested_at"
    )


def stream_match_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each streaming request received a lookup response within ten minutes."""
    output_dir = new_scratch_path(spark, "matches")
    for requests_df, responses_df in zip(
        _replay_table(spark, data_dir, "comment_requests"),
        _replay_table(spark, data_dir, "lookup_responses"),
    ):
        lookups.match_lookups(requests_df, responses_df, output_dir).awaitTermination()
    matches_df = lookups.get_matches_table(spark, output_dir).read()
    return matches_df.select("request_id", "status", "subject_id", "wait_us")


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming requests into bursts by repository and ref."""
    output_dir = new_scratch_path(spark, "bursts")
    for requests_df in _replay_table(spark, data_dir, "comment_requests"):
        bursts.group_bursts(requests_df, output_dir).awaitTermination()
    return bursts.get_bursts_table(spark, output_dir).read()


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posted, failed and late requests per hour, downstream of the annotation stream."""
    output_dir = new_scratch_path(spark, "hourly")
    for outcomes_df in _replay_outcomes(spark, data_dir, with_texts=False):
        monitors.count_hourly(outcomes_df, output_dir, partitions=2).awaitTermination()
    return monitors.get_hourly_counts_table(spark, output_dir).read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute windows in which most of a repository's streaming requests failed."""
    output_dir = new_scratch_path(spark, "alerts")
    for outcomes_df in _replay_outcomes(spark, data_dir, with_texts=False):
        monitors.raise_alerts(outcomes_df, output_dir).awaitTermination()
    return monitors.read_alerts(spark, output_dir)


def stream_latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's latest comment and comment count after replaying the requests."""
    output_dir = new_scratch_path(spark, "latest-comments")
    comments_df = load_table(spark, data_dir, "stored_comments")
    for outcomes_df in _replay_outcomes(spark, data_dir, with_texts=True):
        monitors.track_latest_comments(
            outcomes_df, comments_df, output_dir
        ).awaitTermination()
    return monitors.get_latest_comments_table(spark, output_dir).read()
