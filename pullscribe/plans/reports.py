"""Named queries that report on request targets, failure causes and traffic volume."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe.operators.reports import (
    diagnose_lookup_misses,
    find_failure_streaks,
    find_misdirected_comments,
    rank_pull_requests,
    roll_up_outcomes,
)
from pullscribe.operators.suggestions import find_nearest_repositories
from pullscribe.operators.traffic import find_call_peaks, find_volume_spikes
from pullscribe.plans.inputs import load_resolved_requests
from pullscribe.sources.tables import load_table


def _load_requests_and_snapshot(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name)
        for name in ("comment_requests", "pull_requests")
    ]


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and each failure type per repository, per owner and overall."""
    return roll_up_outcomes(*_load_requests_and_snapshot(spark, data_dir))


def busiest_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top three pull requests by total stored and new comments."""
    comments_df = load_table(spark, data_dir, "stored_comments")
    return rank_pull_requests(
        *_load_requests_and_snapshot(spark, data_dir), comments_df
    )


def misdirected_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that resolve only because a branch or tag name starts with a number."""
    return find_misdirected_comments(*_load_requests_and_snapshot(spark, data_dir))


def diagnose_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup key missing from the snapshot, with its requests and the likely cause."""
    return diagnose_lookup_misses(*_load_requests_and_snapshot(spark, data_dir))


def suggest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching repository for each slug missing from the snapshot."""
    return find_nearest_repositories(*_load_requests_and_snapshot(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed requests per repository, with their recovery times."""
    return find_failure_streaks(load_resolved_requests(spark, data_dir))


def api_call_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's API calls in total and in the peak rolling one-hour window."""
    return find_call_peaks(load_resolved_requests(spark, data_dir))


def request_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a repository's request volume spiked relative to the preceding week."""
    return find_volume_spikes(load_table(spark, data_dir, "comment_requests"))
