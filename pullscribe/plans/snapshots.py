"""Plans for validating and updating the lookup snapshot and resolving repository moves."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe.jobs import snapshots as jobs
from pullscribe.operators.changes import build_key_history
from pullscribe.operators.moves import resolve_current_names, redirect_moved_requests
from pullscribe.operators.snapshots import diff_snapshot, mark_origins
from pullscribe.schemas import PULL_REQUESTS
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.snapshots import read_snapshot
from pullscribe.sources.tables import load_table, table_path


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in the newer listing that fail snapshot validation, if any."""
    listing_path = table_path(data_dir, "pull_request_listings")
    return jobs.check_listing(
        spark, listing_path, new_scratch_path(spark, "key-check")
    ).report


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshot against the newer listing for the repositories the listing covers."""
    listings = load_table(spark, data_dir, "pull_request_listings")
    return diff_snapshot(load_table(spark, data_dir, "pull_requests"), listings)


def refresh_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored copy of the snapshot, and read it back."""
    output_dir = new_scratch_path(spark, "refresh")
    jobs.start_snapshot(
        spark, table_path(data_dir, "pull_requests"), f"{output_dir}/snapshot"
    )
    changes_path = table_path(data_dir, "pull_request_changes")
    jobs.refresh_snapshot(
        spark, changes_path, f"{output_dir}/snapshot", f"{output_dir}/quarantine"
    )
    return read_snapshot(spark, f"{output_dir}/snapshot")


def adopt_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newer listing to a stored copy of the snapshot and return it with row origins."""
    output_dir = new_scratch_path(spark, "adopt")
    jobs.start_snapshot(
        spark, table_path(data_dir, "pull_requests"), f"{output_dir}/snapshot"
    )
    listing_path = table_path(data_dir, "pull_request_listings")
    validation_results = jobs.adopt_listing(
        spark, listing_path, f"{output_dir}/snapshot", f"{output_dir}/quarantine"
    )
    with_origins = mark_origins(
        read_snapshot(spark, f"{output_dir}/snapshot"), validation_results
    )
    return with_origins.select(*PULL_REQUESTS.names, "origin")


def pull_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each lookup key's subject ID."""
    changes = load_table(spark, data_dir, "pull_request_changes")
    return build_key_history(load_table(spark, data_dir, "pull_requests"), changes)


def resolve_repository_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former repository slug to its current name."""
    return resolve_current_names(load_table(spark, data_dir, "repository_moves"))


def recover_moved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up unmatched requests for moved repositories under their current names."""
    return redirect_moved_requests(
        load_table(spark, data_dir, "comment_requests"),
        load_table(spark, data_dir, "pull_requests"),
        load_table(spark, data_dir, "repository_moves"),
    )
