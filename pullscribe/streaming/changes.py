"""Jobs on the pull request change stream, whose rows may be duplicated or out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pullscribe.functions.times import MICROSECOND, epoch_micros
from pullscribe.operators.changes import changes_to_key_states
from pullscribe.operators.keyed import keep_last, look_up
from pullscribe.operators.outcomes import resolve_from_states
from pullscribe.operators.requests import add_lookup_keys
from pullscribe.schemas import (
    BIGINT,
    LOOKUP_KEY,
    KEY_STATES,
    RESOLVED,
    TIMESTAMP_NTZ,
    build_schema,
)
from pullscribe.sources.by_key import fetch_by_keys
from pullscribe.sources.scratch import cached, materialize, scratch_scope
from pullscribe.sources.snapshots import (
    require_snapshot_table,
    ensure_indexed,
    quarantine_changes,
)
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming.batches import start_foreach_batch

# Spark does not push TIMESTAMP_NTZ filters down to Parquet, so both tables also store epoch micros.
RESOLUTIONS_SCHEMA = build_schema(
    RESOLVED, requested_at=TIMESTAMP_NTZ, micros=BIGINT, revision=BIGINT
)
SEEN_CHANGES_SCHEMA = build_schema(KEY_STATES, micros=BIGINT)
# Older history is skipped for keys that changed within this window before their requests.
LOOKBACK_WINDOW = timedelta(hours=1)


def maintain_snapshot(
    changes: DataFrame, path: str, quarantine_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming changes into an initialized snapshot and quarantine invalid ones.

    The latest change per key wins regardless of arrival order, so a late or replayed change
    cannot overwrite a newer one or restore a deleted key.
    """
    table = require_snapshot_table(changes.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_changes(batch_df, quarantine_path)
        # Not versioned by batch ID, so that batch refreshes can alternate with the stream.
        table.upsert(changes_to_key_states(batch_df))

    return start_foreach_batch(changes, process_batch, path, interval)


def get_resolutions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of current request outcomes; ``revision`` is the last resolving batch's ID."""
    keep_latest = partial(keep_last, keys=["request_id"], order=["revision"])
    sort_columns = ["micros", "request_id"]
    return UpsertTable(
        spark,
        f"{path}/outcomes",
        RESOLUTIONS_SCHEMA,
        keep_latest,
        key_order=sort_columns,
    )


def get_seen_changes_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of key states set by each valid change processed so far."""
    table_path = f"{path}/changes"
    sort_columns = ["micros", "change_id"]
    return UpsertTable(
        spark,
        table_path,
        SEEN_CHANGES_SCHEMA,
        DataFrame.distinct,
        key_order=sort_columns,
    )


def resolve_with_changes(
    requests: DataFrame,
    changes: DataFrame,
    pull_requests: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Resolve each incoming request against the pull request state as of its request time.

    Requests are resolved immediately from the snapshot and the changes seen so far. A late change
    reprocesses only the requests made at or after its event time, so either stream may run ahead.
    The snapshot, changes and outcomes are all stored by key hash, so a micro-batch reads history
    only for its own keys, and only recent history for frequently updated keys. Pass a snapshot
    built by ``index_snapshot`` to avoid writing a new indexed copy on every start.
    """
    spark = requests.sparkSession
    snapshot = ensure_indexed(pull_requests)
    resolutions_table = get_resolutions_table(spark, path)
    changes_table = get_seen_changes_table(spark, path)
    keyed_requests = add_lookup_keys(requests).select(
        "request_id", *LOOKUP_KEY, "requested_at", "error_code"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), cached(batch_df):
            new_states = _with_epoch_micros(
                batch_df.filter(F.col("change_id").isNotNull()), "changed_at"
            )
            changes_table.upsert(new_states, batch_id)
            new_requests = batch_df.filter(F.col("change_id").isNull()).select(
                keyed_requests.columns
            )
            stale_requests = _reopen_stale_requests(
                resolutions_table, new_states
            ).select(new_requests.columns)
            pending_requests = materialize(
                new_requests.unionByName(stale_requests), "due"
            )
            resolved_df = resolve_from_states(
                pending_requests,
                _get_key_state_history(pending_requests, snapshot, changes_table),
            )
            updates_df = _with_epoch_micros(resolved_df, "requested_at").withColumn(
                "revision", F.lit(batch_id)
            )
            with cached(updates_df):
                resolutions_table.upsert(updates_df, batch_id, unique=True)

    events_df = keyed_requests.unionByName(
        changes_to_key_states(changes), allowMissingColumns=True
    )
    return start_foreach_batch(events_df, process_batch, path, interval)


def _with_epoch_micros(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("micros", epoch_micros(F.col(time_col)))


def _get_key_state_history(
    pending_requests: DataFrame, snapshot: DataFrame, changes_table: UpsertTable
) -> DataFrame:
    """Return the candidate key states for the requests. Snapshot states have no timestamp."""
    requests = _with_epoch_micros(pending_requests, "requested_at")
    changes = changes_table.uncombined()
    lookback_start = F.col("micros") - LOOKBACK_WINDOW // MICROSECOND
    recent_states = fetch_by_keys(
        changes, requests.withColumn("micros", lookback_start), since="micros"
    )
    first_request_micros = F.min(F.when(F.isnull("change_id"), F.col("micros")))
    first_state_micros = F.min(F.when(F.isnotnull("change_id"), F.col("micros")))
    keys_needing_history = (
        requests.unionByName(recent_states, allowMissingColumns=True)
        .groupBy(LOOKUP_KEY)
        .agg(
            F.coalesce(first_request_micros < first_state_micros, F.lit(True)).alias(
                "needs_older"
            )
        )
        .filter("needs_older")
    )
    full_history = changes.unionByName(snapshot, allowMissingColumns=True)
    return recent_states.unionByName(fetch_by_keys(full_history, keys_needing_history))


def _reopen_stale_requests(
    resolutions_table: UpsertTable, new_states: DataFrame
) -> DataFrame:
    """Return stored requests made at or after a new change to their key, with errors cleared."""
    recent_resolutions = fetch_by_keys(
        resolutions_table.uncombined(), new_states, since="micros"
    )
    earliest_changes = new_states.groupBy(*LOOKUP_KEY).agg(
        F.min("changed_at").alias("changed_at")
    )
    joined_df = look_up(recent_resolutions, earliest_changes, LOOKUP_KEY, "inner")
    stale_requests = joined_df.filter("requested_at >= changed_at")
    return resolutions_table.combine(stale_requests).withColumn(
        "error_code", F.lit(None).cast("string")
    )
