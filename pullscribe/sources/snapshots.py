"""Lookup snapshot storage: plain, CDC-maintained, or indexed by key hash for streaming."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe import schemas
from pullscribe.operators.changes import (
    snapshot_to_key_states,
    latest_states,
    drop_tombstones,
    get_invalid_changes,
)
from pullscribe.operators.snapshots import require_unique_keys
from pullscribe.sources.by_key import (
    LAYOUT_SCHEMA,
    is_partitioned_by_key,
    read_by_key,
    write_by_key,
)
from pullscribe.sources.folders import publish
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import append_table, read_table, read_table_or_empty
from pullscribe.sources.upserts import UpsertTable


def get_snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return a CDC snapshot table. Tombstones stop older changes from restoring deleted keys."""
    return UpsertTable(spark, path, schemas.KEY_STATES, latest_states)


def require_snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    """Like :func:`get_snapshot_table`, but raise if the snapshot has not been initialized."""
    table = get_snapshot_table(spark, path)
    if not table.next_version():
        raise FileNotFoundError(f"no snapshot has been started at {path}")
    return table


def initialize_snapshot(pull_requests: DataFrame, path: str) -> None:
    """Initialize a CDC snapshot at ``path`` from a full load of pull requests."""
    table = get_snapshot_table(pull_requests.sparkSession, path)
    if table.next_version():
        raise FileExistsError(f"{path} already holds a snapshot")
    require_unique_keys(pull_requests)
    table.upsert(snapshot_to_key_states(pull_requests), unique=True)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the pull requests at ``path``. CDC snapshots also include ``changed_at``."""
    table = get_snapshot_table(spark, path)
    if table.next_version():
        return drop_tombstones(table.read())
    return read_table(spark, path, schemas.PULL_REQUESTS)


def read_key_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the state of each key at ``path``, including tombstones for CDC snapshots."""
    table = get_snapshot_table(spark, path)
    return (
        table.read()
        if table.next_version()
        else snapshot_to_key_states(read_snapshot(spark, path))
    )


def read_checked_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_snapshot`, but raise if a plain table has duplicate lookup keys."""
    pull_requests = read_snapshot(spark, path)
    is_cdc_snapshot = get_snapshot_table(spark, path).next_version() > 0
    if not is_cdc_snapshot:
        require_unique_keys(pull_requests)
    return pull_requests


def index_snapshot(pull_requests: DataFrame, path: str) -> DataFrame:
    """Validate a snapshot and index it by key hash, so streams read only the keys they need.

    Returns the indexed snapshot. It is published atomically, and any number of streams can
    reuse it across restarts without reindexing.
    """
    spark = pull_requests.sparkSession
    df = pull_requests.select(schemas.PULL_REQUESTS.names)
    require_unique_keys(df)
    with publish(spark, path) as staging:
        write_by_key(df.to(schemas.PULL_REQUESTS), staging, df.count())
    return read_by_key(spark, path, schemas.PULL_REQUESTS)


def open_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_snapshot`, but keep the layout columns of an indexed snapshot."""
    if is_partitioned_by_key(spark, path):
        return read_by_key(spark, path, schemas.PULL_REQUESTS)
    return read_snapshot(spark, path)


def ensure_indexed(pull_requests: DataFrame) -> DataFrame:
    """Return the snapshot if it is already indexed, otherwise an indexed copy in scratch space."""
    if set(LAYOUT_SCHEMA.names) <= set(pull_requests.columns):
        return pull_requests
    return index_snapshot(
        pull_requests, new_scratch_path(pull_requests.sparkSession, "snapshot")
    )


def quarantine_changes(changes: DataFrame, path: str) -> int:
    """Append invalid changes that are not already quarantined and return the row count."""
    quarantined_ids = read_table_or_empty(
        changes.sparkSession, path, schemas.CHANGES
    ).select("change_id")
    return append_table(
        get_invalid_changes(changes)
        .distinct()
        .join(quarantined_ids, "change_id", "anti"),
        path,
    )
