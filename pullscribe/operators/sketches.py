"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe import schemas
from pullscribe.functions.times import micros_between
from pullscribe.operators.requests import has_repository_and_ref

DAILY_SKETCHES_SCHEMA = schemas.build_schema(
    day=schemas.DATE, comment_count=schemas.BIGINT, sketch=schemas.BINARY
)

# 2**15 HyperLogLog registers: at most 32 KB a day, for a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# Map-side sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def sketch_subjects_by_day(comments: DataFrame) -> DataFrame:
    """Return one row per day with the exact comment count and an HLL sketch of subject IDs."""
    sketch = F.hll_sketch_agg(F.xxhash64("subject_id"), _HLL_LG_CONFIG_K)
    return comments.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("comment_count"), sketch.alias("sketch")
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches built from disjoint sets of comments for the same day."""
    return sketches.groupBy("day").agg(
        F.sum("comment_count").alias("comment_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_subjects(sketches: DataFrame) -> DataFrame:
    """Count comments and estimate distinct subjects by day, week (from Monday) and overall."""
    periods = F.create_map(
        *(F.lit("day"), F.col("day")),
        *(F.lit("week"), F.trunc("day", "week")),
        *(F.lit("all"), F.lit(None).cast("date")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("comment_count").alias("comment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subjects"),
        )
        .drop("period")
    )


def estimate_lookup_latency(
    requests: DataFrame, lookup_responses: DataFrame
) -> DataFrame:
    """Estimate median and tail lookup latency per request day, in microseconds.

    Negative latencies are caused by clock skew and are excluded.
    """
    first_responses = lookup_responses.groupBy("request_id").agg(
        F.min("logged_at").alias("logged_at")
    )
    latency_us = micros_between(F.col("requested_at"), F.col("logged_at"))
    percentiles = F.percentile_approx(
        latency_us, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = [
        percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        requests.join(first_responses, "request_id")
        .filter(F.col("logged_at") >= F.col("requested_at"))
        .groupBy(F.to_date("requested_at").alias("request_day"))
        .agg(F.count("*").alias("lookups"), *percentile_columns)
    )


def estimate_hot_targets(requests: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the raw (repository, ref) pairs that account for at least ``share`` of all requests.

    Makes one pass with a frequent-items sketch, without shuffling requests. The frequency error is
    below ``share / 4``, so every qualifying pair is reported and none below ``share / 2`` is.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    target = F.concat(F.length("repository"), F.lit(":"), "repository", "ref")
    sketch = F.call_function(
        "approx_top_k_accumulate", target, F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    length_and_text = F.split("item", ":", 2)
    repository_length = length_and_text[0].cast("int")
    text = length_and_text[1]
    return (
        requests.filter(has_repository_and_ref())
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_requests"))
        # Without a grouping key an empty partition would emit an empty sketch, which Spark rejects.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("total_requests").alias("total_requests"))
        .select(F.inline(top_items), "total_requests")
        .filter(F.col("count") >= 0.75 * share * F.col("total_requests"))
        .select(
            F.left(text, repository_length).alias("repository"),
            F.substr(text, repository_length + 1).alias("ref"),
            F.col("count").alias("requests"),
            "total_requests",
        )
    )
