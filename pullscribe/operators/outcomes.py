"""Resolve each request to its target pull request or to an error code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.keyed import look_up
from pullscribe.operators.ordered import as_of_join
from pullscribe.operators.requests import (
    DEFAULT_BODY,
    ERROR_MESSAGES,
    add_lookup_keys,
    bind_body,
)
from pullscribe.schemas import LOOKUP_KEY
from pullscribe.sources.scratch import materialize

# Sampling 1 in N requests is enough to detect hot keys and avoids parsing the rest twice.
_REQUESTS_PER_SAMPLE = 32


def _not_found_error_code() -> Column:
    return F.when(F.col("subject_id").isNull(), "not_found")


def _look_up_keys(keyed_requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    sample = keyed_requests.filter(F.xxhash64("request_id") % _REQUESTS_PER_SAMPLE == 0)
    return look_up(keyed_requests, lookup_df, LOOKUP_KEY, like=sample)


def resolve_subjects(keyed_requests: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Add ``subject_id`` by exact lookup key and mark unmatched valid requests ``not_found``.

    Snapshot keys must be unique, or the join duplicates requests. The jobs validate this first.
    """
    joined = _look_up_keys(
        keyed_requests, pull_requests.select(*LOOKUP_KEY, "subject_id")
    )
    return joined.withColumn(
        "error_code", F.coalesce("error_code", _not_found_error_code())
    )


def resolve_requests(requests: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Add the lookup key, ``subject_id`` and ``error_code`` to raw requests."""
    return resolve_subjects(add_lookup_keys(requests), pull_requests)


def resolve_from_lookups(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Like :func:`resolve_requests`, but take each subject from the request's logged lookup."""
    responses = lookups.select(
        "request_id", "subject_id", F.lit(True).alias("answered")
    )
    no_response = F.when(F.col("answered").isNull(), "no_response")
    return (
        add_lookup_keys(requests.join(responses, "request_id", "left"))
        .withColumn(
            "error_code", F.coalesce("error_code", no_response, _not_found_error_code())
        )
        .withColumn(
            "subject_id", F.when(F.col("error_code").isNull(), F.col("subject_id"))
        )
        .drop("answered")
    )


def resolve_as_of_request(
    keyed_requests: DataFrame, pull_requests: DataFrame, key_states: DataFrame
) -> DataFrame:
    """Like :func:`resolve_subjects`, but with a point-in-time lookup at ``requested_at``.

    Uses the key's latest change at or before that time, falling back to the snapshot. Most keys
    never change, so the lookup also flags the requests that need the more expensive as-of join.
    """
    first_changes = key_states.groupBy(*LOOKUP_KEY).agg(
        F.min("changed_at").alias("first_change")
    )
    lookup_df = pull_requests.select(*LOOKUP_KEY, "subject_id").join(
        first_changes, LOOKUP_KEY, "full"
    )
    has_changed = F.coalesce(
        F.col("requested_at") >= F.col("first_change"), F.lit(False)
    )
    joined = materialize(
        _look_up_keys(keyed_requests, lookup_df).withColumn("changed", has_changed),
        "found",
    )
    changed = resolve_from_states(
        joined.filter("changed").select(keyed_requests.columns), key_states
    )
    unchanged = joined.filter("not changed").select(changed.columns)
    return unchanged.withColumn(
        "error_code", F.coalesce("error_code", _not_found_error_code())
    ).union(changed)


def resolve_from_states(keyed_requests: DataFrame, key_states: DataFrame) -> DataFrame:
    """Like :func:`resolve_subjects`, but use the latest key state at or before ``requested_at``."""
    key_history = key_states.select(
        *LOOKUP_KEY,
        F.col("changed_at").alias("requested_at"),
        "change_id",
        "subject_id",
    )
    return (
        as_of_join(keyed_requests, key_history, LOOKUP_KEY, "requested_at")
        .withColumn("subject_id", F.col("match.subject_id"))
        .withColumn("error_code", F.coalesce("error_code", _not_found_error_code()))
        .drop("match")
    )


def to_outcomes(resolved: DataFrame, default_body: str = DEFAULT_BODY) -> DataFrame:
    """Fill in null comment bodies and rename ``requested_at`` to ``created_at``."""
    return bind_body(resolved, default_body).withColumnRenamed(
        "requested_at", "created_at"
    )


def annotate(
    requests: DataFrame, pull_requests: DataFrame, default_body: str = DEFAULT_BODY
) -> DataFrame:
    """Return exactly one outcome per batch or streaming request; null ``error_code`` means success.

    Builds one lazy plan without running or persisting anything. Other request columns are kept.
    """
    return to_outcomes(resolve_requests(requests, pull_requests), default_body)


def successes(outcomes: DataFrame) -> DataFrame:
    """Filter outcomes or resolved requests to those without an error."""
    return outcomes.filter(F.col("error_code").isNull())


def error_message() -> Column:
    """Return the message for a row's ``error_code``, or null for a success."""
    messages = F.create_map(
        *[F.lit(text) for entry in ERROR_MESSAGES.items() for text in entry]
    )
    return messages[F.col("error_code")]


def request_failures(outcomes: DataFrame) -> DataFrame:
    """Return each failed request with its raw repository and ref, error code and message."""
    return outcomes.filter(F.col("error_code").isNotNull()).select(
        "request_id",
        "repository",
        "ref",
        "error_code",
        error_message().alias("message"),
    )


def derive_run_statuses(outcomes: DataFrame) -> DataFrame:
    """Mark each run ``posted`` or ``failed``. Comment columns are null for failed runs."""
    is_posted = F.col("error_code").isNull()
    return outcomes.select(
        "request_id",
        F.when(is_posted, "posted").otherwise("failed").alias("status"),
        *[
            F.when(is_posted, F.col(name)).alias(name)
            for name in ("subject_id", "body", "created_at")
        ],
    )
