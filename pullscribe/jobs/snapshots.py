"""Validate, initialize and refresh the lookup snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.operators.changes import changes_to_key_states, drop_tombstones
from pullscribe.operators.snapshots import (
    listings_to_key_states,
    faulty_keys,
    validate_listings,
    mark_origins,
)
from pullscribe.schemas import CHANGES, PULL_REQUESTS, STRING, build_schema
from pullscribe.sources.scratch import materialize
from pullscribe.sources.snapshots import (
    require_snapshot_table,
    quarantine_changes,
    initialize_snapshot,
)
from pullscribe.sources.tables import append_table, read_table, read_table_or_empty

QUARANTINED_LISTINGS = build_schema(PULL_REQUESTS, reason=STRING)


@dataclass(frozen=True)
class KeyValidationResult:
    """Validation result for a candidate snapshot, with one report row per invalid key."""

    faulty_keys: int
    report: DataFrame

    @property
    def ok(self) -> bool:
        """Whether every row is complete and all keys are unique."""
        return self.faulty_keys == 0

    @property
    def exit_status(self) -> int:
        """1 if validation failed, else 0."""
        return int(not self.ok)


def check_listing(
    spark: SparkSession, listing_path: str, report_path: str
) -> KeyValidationResult:
    """Validate a candidate snapshot and write its invalid keys to a new report."""
    invalid_keys = faulty_keys(read_table(spark, listing_path, PULL_REQUESTS))
    invalid_keys.write.parquet(report_path)
    report = read_table(spark, report_path, invalid_keys.schema)
    return KeyValidationResult(report.count(), report)


def start_snapshot(spark: SparkSession, listing_path: str, snapshot_path: str) -> None:
    """Initialize a snapshot that supports upserts from a full listing of pull requests."""
    initialize_snapshot(read_table(spark, listing_path, PULL_REQUESTS), snapshot_path)


def refresh_snapshot(
    spark: SparkSession, changes_path: str, snapshot_path: str, quarantine_path: str
) -> int:
    """Merge a change feed into an initialized snapshot and return the newly quarantined row count.

    The update is atomic for readers, even if interrupted. It is also idempotent: merging the same
    feed again changes neither the snapshot nor the quarantine table.
    """
    table = require_snapshot_table(spark, snapshot_path)
    changes = read_table(spark, changes_path, CHANGES)
    quarantined_count = quarantine_changes(changes, quarantine_path)
    table.upsert(changes_to_key_states(changes))
    table.merge()
    return quarantined_count


def adopt_listing(
    spark: SparkSession, listing_path: str, snapshot_path: str, quarantine_path: str
) -> DataFrame:
    """Replace each repository's rows in an initialized snapshot with its listing, if valid.

    Repositories that fail validation keep their existing rows, and rejected listing rows are
    quarantined with a reason. Returns the validation result for each listed repository. The update
    is atomic for readers, even if interrupted, and applying the same listing again is a no-op.
    """
    table = require_snapshot_table(spark, snapshot_path)
    key_states = table.read()
    listings = read_table(spark, listing_path, PULL_REQUESTS)
    validation_results = materialize(
        validate_listings(drop_tombstones(key_states), listings), "verdicts"
    )
    rejected = (
        mark_origins(listings, validation_results)
        .filter("origin <> 'listing'")
        .withColumn("reason", F.coalesce("fault", F.lit("no_repository")))
        .select(QUARANTINED_LISTINGS.names)
    )
    already_quarantined = read_table_or_empty(
        spark, quarantine_path, QUARANTINED_LISTINGS
    )
    append_table(rejected.subtract(already_quarantined), quarantine_path)
    table.upsert(
        listings_to_key_states(key_states, listings, validation_results), unique=True
    )
    return validation_results
