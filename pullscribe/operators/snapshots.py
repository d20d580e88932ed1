"""Validate a candidate snapshot and diff it against the current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.times import MICROSECOND
from pullscribe.operators.keyed import look_up
from pullscribe.schemas import LOOKUP_KEY

_REPOSITORY_KEY = ["owner", "repo"]


class RepeatedKeyError(ValueError):
    """Raised when a snapshot has duplicate lookup keys, which would duplicate comments."""


def require_unique_keys(pull_requests: DataFrame) -> None:
    """Raise :class:`RepeatedKeyError` if the snapshot has duplicate lookup keys."""
    duplicates = pull_requests.groupBy(*LOOKUP_KEY).count().filter(F.col("count") > 1)
    count, example = duplicates.agg(F.count("*"), F.min(F.struct(*LOOKUP_KEY))).first()
    if count:
        raise RepeatedKeyError(
            f"the snapshot repeats {count} lookup key(s), such as {example}"
        )


def faulty_keys(listings: DataFrame) -> DataFrame:
    """Report each lookup key that makes a listing invalid as a snapshot, without repairing it.

    ``problem`` is the first that applies: ``null_key``, ``conflict`` (multiple subjects),
    ``null_subject`` or ``repeated``.
    """
    has_null_key = (
        F.col("owner").isNull() | F.col("repo").isNull() | F.col("pull_number").isNull()
    )
    problem = (
        F.when(has_null_key, "null_key")
        .when(F.col("subject_count") > 1, "conflict")
        .when(F.col("lacks_subject"), "null_subject")
        .when(F.col("row_count") > 1, "repeated")
    )
    return (
        listings.groupBy(*LOOKUP_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("subject_count"),
            F.bool_or(F.col("subject_id").isNull()).alias("lacks_subject"),
        )
        .select(*LOOKUP_KEY, "row_count", "subject_count", problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def diff_snapshot(pull_requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the lookups that would change if the listing replaced the repositories it covers.

    ``difference`` is ``ambiguous`` (listed with multiple subjects), ``added``, ``removed`` or
    ``changed``. Listing rows with a null key or subject are ignored.
    """
    non_null_listings = listings.dropna(subset=[*LOOKUP_KEY, "subject_id"])
    min_id = F.min("subject_id")
    max_id = F.max("subject_id")
    listed_subjects = non_null_listings.groupBy(*LOOKUP_KEY).agg(
        F.when(min_id == max_id, min_id).alias("new_subject_id"),
        (min_id != max_id).alias("ambiguous"),
    )
    repositories = non_null_listings.select(_REPOSITORY_KEY).distinct()
    scoped_snapshot = look_up(pull_requests, repositories, _REPOSITORY_KEY, "left_semi")
    old_id = F.col("old_subject_id")
    new_id = F.col("new_subject_id")
    difference = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id != new_id, "changed")
    )
    return (
        scoped_snapshot.select(*LOOKUP_KEY, F.col("subject_id").alias("old_subject_id"))
        .join(listed_subjects, LOOKUP_KEY, "full")
        .select(*LOOKUP_KEY, difference.alias("difference"), old_id, new_id)
        .dropna(subset=["difference"])
    )


def validate_listings(pull_requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listed repository with its validation error in ``fault``, or null if valid.

    The error is the first that applies: ``null_value``, ``repeated_number``, ``repeated_subject``,
    or ``foreign_subject`` if either table has one of its subjects under a different or null
    repository. Duplicate listing rows count once.
    """
    mapping_columns = [*_REPOSITORY_KEY, "subject_id"]
    mappings = (
        pull_requests.select(mapping_columns)
        .union(listings.select(mapping_columns))
        .dropna(subset=["subject_id"])
    )
    repository = F.struct(*_REPOSITORY_KEY)
    conflict_flags = mappings.groupBy("subject_id").agg(
        (F.min(repository) != F.max(repository)).alias("disputed")
    )
    conflicts = look_up(
        mappings, conflict_flags.filter("disputed"), ["subject_id"], "inner"
    )
    row_count = F.count("*")
    listing_error = (
        F.when(
            (F.count("pull_number") < row_count) | (F.count("subject_id") < row_count),
            "null_value",
        )
        .when(F.count_distinct("pull_number") < row_count, "repeated_number")
        .when(F.count_distinct("subject_id") < row_count, "repeated_subject")
    )
    conflict_error = F.when(F.col("disputed"), "foreign_subject")
    return (
        listings.dropna(subset=_REPOSITORY_KEY)
        .distinct()
        .groupBy(_REPOSITORY_KEY)
        .agg(listing_error.alias("fault"))
        .join(conflicts.drop("subject_id").distinct(), _REPOSITORY_KEY, "left")
        .select(*_REPOSITORY_KEY, F.coalesce("fault", conflict_error).alias("fault"))
    )


def mark_origins(df: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add the ``fault`` and ``origin`` of each row's repository from listing validation results.

    The origin is ``listing`` if accepted, ``held_back`` if rejected, and ``snapshot`` if unlisted.
    """
    origin = F.when(F.col("fault").isNull(), "listing").otherwise("held_back")
    joined = look_up(
        df, validation_results.withColumn("origin", origin), _REPOSITORY_KEY
    )
    return joined.fillna("snapshot", ["origin"])


def listings_to_key_states(
    key_states: DataFrame, listings: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the key state updates, if any, that sync each valid repository with its listing.

    Each is timestamped just after the state it replaces, so newer changes still take precedence.
    """
    current_states, valid_listings = (
        mark_origins(df, validation_results)
        .filter("origin = 'listing'")
        .select(df.columns)
        for df in (key_states.withColumnRenamed("subject_id", "held"), listings)
    )
    return (
        current_states.join(valid_listings.distinct(), LOOKUP_KEY, "full")
        .filter(~F.col("subject_id").eqNullSafe(F.col("held")))
        .withColumn("changed_at", F.col("changed_at") + MICROSECOND)
        .withColumn("change_id", F.coalesce("change_id", F.lit(0)) + 1)
        .drop("held")
    )
