"""Deduplication, orphan detection, threading and coverage for stored comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.times import micros_between
from pullscribe.operators.keyed import keep_first, look_up
from pullscribe.operators.ordered import add_row_numbers_to_slices
from pullscribe.operators.slices import SLICE_COLUMN, RangeSlicer
from pullscribe.schemas import COMMENTS, LOOKUP_KEY

THREAD_ORDER = ["created_at", "request_id", "body"]


def find_new_comments(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest candidate per pull request and exact body, unless already in ``existing``."""
    dedup_keys = ["subject_id", "body"]
    earliest = keep_first(
        candidates.select(COMMENTS.names), dedup_keys, ["created_at", "request_id"]
    )
    return earliest.join(
        existing.select(dedup_keys).distinct(), dedup_keys, "left_anti"
    ).select(COMMENTS.names)


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Return one row per distinct comment, with its occurrence count in ``copies``.

    Rows that already have a count from an earlier compaction contribute that count.
    """
    copies = (
        F.coalesce("copies", F.lit(1)) if "copies" in comments.columns else F.lit(1)
    )
    return comments.groupBy(COMMENTS.names).agg(F.sum(copies).alias("copies"))


def find_duplicate_texts(comments: DataFrame) -> DataFrame:
    """Find identical bodies that two or more separate runs posted to the same pull request."""
    return (
        comments.groupBy("subject_id", "body")
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(F.col("request_count") > 1)
    )


def mark_orphans(
    comments: DataFrame, old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Add an orphan ``reason``, which is null if the comment's subject is in ``new_snapshot``.

    The reason is ``withdrawn`` if the subject was in ``old_snapshot``, otherwise ``unknown``.
    """
    all_subjects = old_snapshot.select(
        "subject_id", F.lit(False).alias("remains")
    ).unionByName(new_snapshot.select("subject_id", F.lit(True).alias("remains")))
    subjects = all_subjects.groupBy("subject_id").agg(
        F.bool_or("remains").alias("remains")
    )
    reason = F.when(F.col("remains").isNull(), "unknown").when(
        ~F.col("remains"), "withdrawn"
    )
    return look_up(comments, subjects, ["subject_id"]).select(
        *comments.columns, reason.alias("reason")
    )


def summarize_orphaned_subjects(archive: DataFrame) -> DataFrame:
    """Return the archived comment count and latest comment time for each missing subject."""
    return (
        archive.groupBy("subject_id", "reason")
        .agg(
            F.count("*").alias("removed"), F.max("created_at").alias("last_created_at")
        )
        .select("subject_id", "removed", "last_created_at", "reason")
    )


def build_threads(comments: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Number each pull request's distinct comments in chronological order.

    ``gap_us`` is the time since the previous comment in microseconds. The lookup key columns are
    null for subjects missing from the snapshot. Bodies are shuffled only once: duplicates are
    removed within each slice, and each lookup key is replicated to its subject's slices.
    """
    comments = comments.select(COMMENTS.names)
    slicer = RangeSlicer(comments, ["subject_id"], ["created_at", "request_id"])
    deduplicated = slicer.deal(comments).distinct()
    numbered = add_row_numbers_to_slices(
        slicer, deduplicated, THREAD_ORDER, labelled=deduplicated
    )
    lookup_keys = slicer.deal_copies(pull_requests.select("subject_id", *LOOKUP_KEY))
    return numbered.join(lookup_keys, ["subject_id", SLICE_COLUMN], "left").select(
        "subject_id",
        F.col("position").alias("thread_position"),
        "request_id",
        "body",
        "created_at",
        micros_between(F.col("previous"), F.col("created_at")).alias("gap_us"),
        *LOOKUP_KEY,
    )


def compute_repository_coverage(
    pull_requests: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count the pull requests with and without comments in each repository."""
    comment_counts = comments.groupBy("subject_id").agg(F.count("*").alias("comments"))
    pull_count = F.count("*")
    commented_count = F.count("comments")
    return (
        pull_requests.join(comment_counts, "subject_id", "left")
        .groupBy("owner", "repo")
        .agg(
            pull_count.alias("pull_count"),
            commented_count.alias("commented"),
            (pull_count - commented_count).alias("uncommented"),
            F.coalesce(F.sum("comments"), F.lit(0)).alias("comment_count"),
            (commented_count / pull_count).alias("coverage"),
        )
    )
