"""Reports on request targets and failure causes.

Count-only reports pre-aggregate requests by lookup key before joining the snapshot, so the join
processes each key once regardless of its request volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.functions.addresses import classify_ref
from pullscribe.operators.keyed import look_up
from pullscribe.operators.ordered import collapse_runs
from pullscribe.operators.outcomes import resolve_requests, successes
from pullscribe.operators.requests import add_lookup_keys, build_validation_checks
from pullscribe.schemas import LOOKUP_KEY
from pullscribe.sources.scratch import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def roll_up_outcomes(requests: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Count successes and failures by error code at each ``grain``: repo, owner and all."""
    error_codes = list(build_validation_checks())
    error_counts = [
        F.count_if(F.col("error_code") == code).alias(code) for code in error_codes
    ]
    counts_by_key = (
        add_lookup_keys(requests)
        .groupBy(*LOOKUP_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("error_code").isNull()).alias("valid"),
            *error_counts,
        )
    )
    posted_count = F.sum(
        F.when(F.col("subject_id").isNotNull(), F.col("valid")).otherwise(0)
    )
    grain = F.when(F.grouping("owner") == 1, "all").when(
        F.grouping("repo") == 1, "owner"
    )
    count_columns = ["requests", "posted", *error_codes, "not_found"]
    return (
        counts_by_key.join(pull_requests, LOOKUP_KEY, "left")
        .rollup("owner", "repo")
        .agg(
            grain.otherwise("repo").alias("grain"),
            posted_count.alias("posted"),
            (F.sum("valid") - posted_count).alias("not_found"),
            *[F.sum(name).alias(name) for name in ("requests", *error_codes)],
        )
        .select("grain", "owner", "repo", *count_columns)
        .withColumn("success_rate", F.col("posted") / F.col("requests"))
    )


def rank_pull_requests(
    requests: DataFrame, pull_requests: DataFrame, comments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each owner's ``top_n`` pull requests by existing plus requested comment count."""
    old_counts = comments.groupBy("subject_id").agg(F.count("*").alias("old_comments"))
    new_counts = (
        add_lookup_keys(requests)
        .groupBy(*LOOKUP_KEY)
        .agg(F.count("*").alias("new_comments"))
    )
    count_columns = ["old_comments", "new_comments"]
    total = F.col("old_comments") + F.col("new_comments")
    # Spark also applies the rank limit before the shuffle, so a large owner does not cause skew.
    rank_window = Window.partitionBy("owner").orderBy(
        total.desc(), "repo", "pull_number"
    )
    return (
        pull_requests.join(old_counts, "subject_id", "left")
        .join(new_counts, LOOKUP_KEY, "left")
        .fillna(0, count_columns)
        .filter(total > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("owner", "place", "repo", "pull_number", "subject_id", *count_columns)
    )


def find_misdirected_comments(
    requests: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Find comments that resolve to a pull request although their ref is not a pull ref.

    This happens when the name of a branch or tag starts with a number.
    """
    non_pull_refs = requests.withColumn("ref_kind", classify_ref(F.col("ref"))).filter(
        "ref_kind != 'pull'"
    )
    return successes(resolve_requests(non_pull_refs, pull_requests)).select(
        "request_id", "ref", "ref_kind", *LOOKUP_KEY, "subject_id"
    )


def _normalize_name(column_name: str) -> Column:
    return F.translate(F.trim(column_name), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def diagnose_lookup_misses(requests: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Return each complete key not in the snapshot, with its request count and likely ``cause``.

    The cause is the first that applies: ``spelling`` (matches after trimming spaces and ignoring
    ASCII case), ``newer_number`` (above the repository's highest pull number), ``unknown_number``,
    ``unknown_repo`` or ``unknown_owner``.
    """
    normalized = {
        "loose_owner": _normalize_name("owner"),
        "loose_repo": _normalize_name("repo"),
    }
    normalized_key = [*normalized, "pull_number"]
    normalized_counts = (
        pull_requests.withColumns(normalized)
        .groupBy(normalized_key)
        .agg(F.count("*").alias("alike"))
    )
    repositories = pull_requests.groupBy("owner", "repo").agg(
        F.max("pull_number").alias("highest")
    )
    owners = pull_requests.groupBy("owner").agg(F.count("*").alias("owned"))

    unmatched_keys = (
        add_lookup_keys(requests)
        .dropna(subset=LOOKUP_KEY)
        .groupBy(*LOOKUP_KEY)
        .agg(F.count("*").alias("requests"), F.min("requested_at").alias("first_at"))
        .join(pull_requests, LOOKUP_KEY, "left_anti")
    )
    enriched = (
        materialize(unmatched_keys, "misses")
        .withColumns(normalized)
        .transform(look_up, normalized_counts, normalized_key)
        .transform(look_up, repositories, ["owner", "repo"])
        .transform(look_up, owners, ["owner"])
    )
    cause = (
        F.when(F.col("alike").isNotNull(), "spelling")
        .when(F.col("pull_number") > F.col("highest"), "newer_number")
        .when(F.col("highest").isNotNull(), "unknown_number")
        .when(F.col("owned").isNotNull(), "unknown_repo")
        .otherwise("unknown_owner")
    )
    return enriched.select(*LOOKUP_KEY, "requests", "first_at", cause.alias("cause"))


def find_failure_streaks(resolved: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per raw ``repository`` value, with recovery times."""
    order = ["requested_at", "request_id"]
    attempts = resolved.filter(F.col("repository") != "").select(
        "repository", *order, F.col("error_code").isNotNull().alias("failed")
    )
    streaks = collapse_runs(
        materialize(attempts, "attempts"), ["repository"], order, "failed"
    )
    return streaks.filter(F.col("failed") & (F.col("length") >= min_failures)).select(
        "repository",
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("ended_at"),
        F.col("length").alias("failures"),
        F.col("next.requested_at").alias("recovered_at"),
    )
