"""Reconcile requests against the hosting service's logs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.comments import find_new_comments
from pullscribe.operators.keyed import look_up
from pullscribe.operators.outcomes import to_outcomes
from pullscribe.operators.requests import DEFAULT_BODY, add_lookup_keys, bind_body
from pullscribe.operators.responses import extract_subject_ids, parse_post_responses
from pullscribe.schemas import LOOKUP_KEY
from pullscribe.sources.scratch import materialize

# Errors that are unrelated to the request itself, so a retry can succeed.
TRANSIENT_ERRORS = ("TOO_FAST",)


def find_drift(resolved: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return logged requests whose subject differs between the snapshot and the live service.

    ``drift`` is ``log_only``, ``snapshot_only`` or ``different``.
    """
    snapshot_subject = F.col("snapshot_subject_id")
    logged_subject = F.col("logged_subject_id")
    drift = (
        F.when(snapshot_subject.isNull(), "log_only")
        .when(logged_subject.isNull(), "snapshot_only")
        .otherwise("different")
    )
    logged = lookups.select(
        "request_id", F.col("subject_id").alias("logged_subject_id")
    )
    return (
        resolved.select("request_id", F.col("subject_id").alias("snapshot_subject_id"))
        .join(logged, "request_id")
        .filter(~snapshot_subject.eqNullSafe(logged_subject))
        .withColumn("drift", drift)
    )


def trace_runs(
    requests: DataFrame,
    lookup_responses: DataFrame,
    post_responses: DataFrame,
    default_body: str = DEFAULT_BODY,
) -> DataFrame:
    """Return the ``status`` and post response subject of every run in any of the three tables.

    The status is the first match among ``unknown_request``, ``not_logged``, ``lookup_failed``,
    ``post_lost``, ``post_failed``, ``wrong_subject``, ``body_differs`` and ``confirmed``. The tables
    are combined in a single aggregation, which also deduplicates log rows. Comment bodies are
    shuffled as SHA-256 hashes.
    """
    body_hash = F.unhex(F.sha2("body", 256))
    is_present = F.lit(True)
    sources = [
        bind_body(requests, default_body).select(
            "request_id",
            is_present.alias("requested"),
            body_hash.alias("requested_text"),
        ),
        extract_subject_ids(lookup_responses).select(
            "request_id",
            is_present.alias("looked_up"),
            F.col("subject_id").alias("found_id"),
        ),
        parse_post_responses(post_responses).select(
            "request_id",
            is_present.alias("answered"),
            "subject_id",
            body_hash.alias("posted_text"),
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    agg_exprs = [
        F.first(name, True).alias(name)
        for name in events.columns
        if name != "request_id"
    ]
    no_post_response = F.col("answered").isNull()
    status = (
        F.when(F.col("requested").isNull(), "unknown_request")
        .when(no_post_response & F.col("looked_up").isNull(), "not_logged")
        .when(no_post_response & F.col("found_id").isNull(), "lookup_failed")
        .when(no_post_response, "post_lost")
        .when(F.col("subject_id").isNull(), "post_failed")
        .when(F.col("found_id") != F.col("subject_id"), "wrong_subject")
        .when(~F.col("posted_text").eqNullSafe(F.col("requested_text")), "body_differs")
        .otherwise("confirmed")
    )
    runs = events.groupBy("request_id").agg(*agg_exprs)
    return runs.select("request_id", status.alias("status"), "subject_id")


def _find_subject_mismatches(
    requests: DataFrame, lookups: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Return keys whose latest logged subject differs from the snapshot's or is missing there.

    The service is case-insensitive and follows repository moves, so several keys may resolve to one
    subject. ``home`` is the subject's canonical key: its key in the snapshot, if any, or else one
    of the requested keys, ranked by known repository, then lookup count, then greatest key.
    Responses without a subject ID are ignored, since they may be corrupt log rows.
    """
    successful_lookups = lookups.filter(F.col("subject_id").isNotNull())
    latest = (
        add_lookup_keys(requests.join(successful_lookups, "request_id"))
        .dropna(subset=LOOKUP_KEY)
        .groupBy(*LOOKUP_KEY)
        .agg(
            F.max_by("subject_id", F.struct("logged_at", "request_id")).alias(
                "subject_id"
            ),
            F.max("logged_at").alias("seen_at"),
            F.count("*").alias("lookups"),
        )
    )
    snapshot = pull_requests.select(
        *LOOKUP_KEY, F.col("subject_id").alias("snapshot_subject_id")
    )
    is_mismatch = ~F.col("subject_id").eqNullSafe(F.col("snapshot_subject_id"))
    mismatches = materialize(
        latest.join(snapshot, LOOKUP_KEY, "left").filter(is_mismatch), "disagreements"
    )

    repositories = pull_requests.select(
        "owner", "repo", F.lit(True).alias("known")
    ).distinct()
    snapshot_keys = pull_requests.select(
        "subject_id", F.struct(*LOOKUP_KEY).alias("held")
    )
    candidate_keys = (
        look_up(mismatches, repositories, ["owner", "repo"])
        .groupBy("subject_id")
        .agg(
            F.max_by(
                F.struct(*LOOKUP_KEY), F.struct("known", "lookups", *LOOKUP_KEY)
            ).alias("proposed")
        )
        .join(snapshot_keys, "subject_id", "left")
    )
    canonical_keys = candidate_keys.select(
        "subject_id", F.coalesce("held", "proposed").alias("home")
    )
    return look_up(mismatches, canonical_keys, ["subject_id"])


def propose_patches(
    requests: DataFrame, lookups: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Return the snapshot upserts that would have prevented lookup misses or wrong subjects.

    Applying them keeps keys and subjects unique. See :func:`find_aliases` for the excluded keys.
    """
    mismatches = _find_subject_mismatches(requests, lookups, pull_requests)
    patches = mismatches.filter(F.col("home") == F.struct(*LOOKUP_KEY))
    return patches.select(*LOOKUP_KEY, "subject_id", "snapshot_subject_id", "seen_at")


def find_aliases(
    requests: DataFrame, lookups: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Return non-canonical keys that the service resolved, each with its subject's canonical key."""
    mismatches = _find_subject_mismatches(requests, lookups, pull_requests)
    canonical_key_cols = [
        F.col("home")[name].alias(f"home_{name}") for name in LOOKUP_KEY
    ]
    aliases = mismatches.filter(F.col("home") != F.struct(*LOOKUP_KEY))
    return aliases.select(*LOOKUP_KEY, "subject_id", *canonical_key_cols, "lookups")


def find_retryable_comments(
    requests: DataFrame,
    lookups: DataFrame,
    post_responses: DataFrame,
    transient_errors: Sequence[str] = TRANSIENT_ERRORS,
    default_body: str = DEFAULT_BODY,
) -> DataFrame:
    """Return comments that failed with a transient error and are safe to retry.

    Posts with a missing or unparseable response are not retried, since they may have succeeded.
    Bodies that another run posted to the pull request are excluded, and repeated failures are
    deduplicated. A success response may trim or omit the body, so the requested body also counts
    as posted.
    """
    posts = parse_post_responses(post_responses)
    posts = materialize(
        posts.select("request_id", "subject_id", "body", "error_type"), "posts"
    )
    is_posted = F.col("subject_id").isNotNull()
    post_results = posts.filter(is_posted | F.col("error_type").isin(*transient_errors))
    post_results = post_results.select("request_id", "subject_id").distinct()
    runs = to_outcomes(requests, default_body).join(post_results, "request_id")
    successful_lookups = lookups.filter(F.col("subject_id").isNotNull())
    candidates = (
        runs.filter(~is_posted)
        .drop("subject_id")
        .join(successful_lookups, "request_id")
    )
    dedup_keys = ["subject_id", "body"]
    return find_new_comments(
        candidates,
        runs.select(dedup_keys).union(posts.select(dedup_keys)).filter(is_posted),
    )
