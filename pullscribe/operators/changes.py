"""Apply the pull request change feed to the lookup snapshot.

Snapshot rows and changes are both represented as *key states*: as of ``changed_at``, a key maps to
``subject_id``, where null is a tombstone. Snapshot rows have a null ``changed_at``, so they sort
before all changes. The latest state wins, which makes duplicate and out-of-order changes safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe import schemas
from pullscribe.operators.keyed import keep_last
from pullscribe.operators.ordered import collapse_runs
from pullscribe.schemas import LOOKUP_KEY
from pullscribe.sources.scratch import materialize


def _reject_reason() -> Column:
    kind = F.coalesce("change_kind", F.lit(""))
    return F.when(~kind.isin("upsert", "delete"), "unknown_kind").when(
        (kind == "upsert") & F.col("subject_id").isNull(), "missing_subject"
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes other than deletes and upserts with a subject, adding a ``reject_reason``."""
    return changes.withColumn("reject_reason", _reject_reason()).dropna(
        subset=["reject_reason"]
    )


def changes_to_key_states(changes: DataFrame) -> DataFrame:
    """Convert valid changes to key states."""
    subject_id = F.when(F.col("change_kind") == "upsert", F.col("subject_id"))
    valid_changes = changes.filter(_reject_reason().isNull())
    return valid_changes.withColumn("subject_id", subject_id).select(
        schemas.KEY_STATES.names
    )


def snapshot_to_key_states(pull_requests: DataFrame) -> DataFrame:
    """Convert snapshot rows to key states."""
    return pull_requests.select(
        *LOOKUP_KEY,
        "subject_id",
        F.lit(None).cast(schemas.TIMESTAMP_NTZ).alias("changed_at"),
        F.lit(None).cast(schemas.BIGINT).alias("change_id"),
    )


def latest_states(key_states: DataFrame) -> DataFrame:
    """Return the latest state for each key, ordered by ``changed_at``, then ``change_id``."""
    return keep_last(key_states, LOOKUP_KEY, ["changed_at", "change_id"])


def drop_tombstones(key_states: DataFrame) -> DataFrame:
    """Convert the latest key states to a snapshot by dropping deleted keys."""
    return key_states.filter(F.col("subject_id").isNotNull()).drop("change_id")


def apply_changes(pull_requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all valid changes to the snapshot, keeping each key's latest ``changed_at``."""
    return merge_changes(snapshot_to_key_states(pull_requests), changes)


def merge_changes(key_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Like :func:`apply_changes`, but for stored key states, which older changes never overwrite."""
    return drop_tombstones(
        latest_states(key_states.unionByName(changes_to_key_states(changes)))
    )


def build_key_history(pull_requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per continuous period a key mapped to one subject.

    ``valid_from`` is inclusive and null for a period that began in the snapshot; ``valid_to`` is
    exclusive and null for the current period. Among a key's changes with the same timestamp, the
    highest ``change_id`` wins.
    """
    deduplicated = keep_last(
        changes_to_key_states(changes), [*LOOKUP_KEY, "changed_at"], ["change_id"]
    )
    states = snapshot_to_key_states(pull_requests).unionByName(
        materialize(deduplicated, "changes")
    )
    periods = collapse_runs(states, LOOKUP_KEY, ["changed_at"], "subject_id")
    return periods.filter(F.col("subject_id").isNotNull()).select(
        *LOOKUP_KEY,
        F.col("first.changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        "subject_id",
    )
