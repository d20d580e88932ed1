"""Monitoring tables over the outcome stream: hourly counts, failure alerts and latest comments.

Pass ``follow_outcomes(...)`` to subscribe to an annotation stream, which has already performed the
lookup and split its hot keys.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pullscribe.functions.times import floor_time
from pullscribe.operators.comments import THREAD_ORDER
from pullscribe.operators.keyed import keep_last
from pullscribe.operators.outcomes import successes
from pullscribe.schemas import (
    BIGINT,
    COMMENTS,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from pullscribe.session import session_settings, get_shuffle_partitions
from pullscribe.sources.scratch import cached
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming.batches import get_days_within_margin, start_foreach_batch

# A request is late if its arrival delay exceeds this threshold.
LATENESS_THRESHOLD = timedelta(hours=1)
# Alerts are evaluated over clock-aligned sliding windows.
ALERT_WINDOW_DURATION = timedelta(minutes=30)
ALERT_SLIDE_DURATION = timedelta(minutes=10)
ALERT_MIN_FAILURES = 5

HOURLY_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, outcome=STRING, requests=BIGINT, late_requests=BIGINT
)
ALERTS_SCHEMA = build_schema(
    repository=STRING, period_start=TIMESTAMP_NTZ, requests=BIGINT, failures=BIGINT
)
LATEST_COMMENTS_SCHEMA = build_schema(
    subject_id=STRING,
    comment_count=BIGINT,
    request_id=BIGINT,
    body=STRING,
    created_at=TIMESTAMP_NTZ,
)
_STEP_COUNTS_SCHEMA = build_schema(
    repository=STRING, step=TIMESTAMP_NTZ, day=DATE, requests=BIGINT, failures=BIGINT
)


def get_hourly_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of counts per hour and outcome. Counts only grow, so the highest is the latest."""
    keep_latest = partial(keep_last, keys=["hour_start", "outcome"], order=["requests"])
    return UpsertTable(spark, path, HOURLY_COUNTS_SCHEMA, keep_latest)


def count_hourly(
    outcomes: DataFrame,
    path: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain total and late request counts per hour and outcome.

    State size depends on the time range, not the request volume, so no watermark is needed and
    late rows are kept. ``partitions`` overrides the session's shuffle partitions for the whole
    query: a few suffice for stored outcomes, but not if the query also performs the lookup.
    """
    outcome = F.coalesce("error_code", F.lit("posted")).alias("outcome")
    is_late = F.col("received_at") > F.col("created_at") + LATENESS_THRESHOLD
    hourly_counts = (
        outcomes.groupBy(F.window("created_at", "1 hour"), outcome)
        .agg(F.count("*").alias("requests"), F.count_if(is_late).alias("late_requests"))
        .withColumn("hour_start", F.col("window.start"))
    )
    spark = outcomes.sparkSession
    table = get_hourly_counts_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id, unique=True):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    partitions = partitions or get_shuffle_partitions(spark)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        return start_foreach_batch(hourly_counts, process_batch, path, interval)


def _sum_step_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("repository", "step", "day").agg(
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures")
    )


def _explode_sliding_windows(step_counts: DataFrame) -> DataFrame:
    window_starts = [
        F.col("step") - ALERT_SLIDE_DURATION * offset
        for offset in range(ALERT_WINDOW_DURATION // ALERT_SLIDE_DURATION)
    ]
    return step_counts.withColumn("period_start", F.explode(F.array(*window_starts)))


def _get_alert_windows_table(spark: SparkSession, path: str) -> UpsertTable:
    keep_latest = partial(
        keep_last, keys=["repository", "period_start"], order=["requests"]
    )
    return UpsertTable(spark, f"{path}/alerts", ALERTS_SCHEMA, keep_latest)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the active alerts: stored windows in which more than half of the requests failed."""
    return (
        _get_alert_windows_table(spark, path).read().filter("2 * failures > requests")
    )


def raise_alerts(
    outcomes: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each 30-minute window in which most of a repository's requests failed.

    Counts per repository and ten-minute bucket are stored in a table because they grow with
    traffic. Each micro-batch recomputes only the affected windows and upserts those with enough
    failures, so late requests can update an alert or retract it by lowering the failure rate.
    """
    spark = outcomes.sparkSession
    counts_table = UpsertTable(
        spark, f"{path}/counts", _STEP_COUNTS_SCHEMA, _sum_step_counts, "day"
    )
    alerts_table = _get_alert_windows_table(spark, path)
    window_keys = ["repository", "period_start"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_step_counts(batch_df)) as batch_counts:
            counts_table.upsert(batch_counts, batch_id, unique=True)
            partition_filter = F.col("day").isin(
                get_days_within_margin(
                    batch_counts, F.col("step"), ALERT_WINDOW_DURATION
                )
            )
            alert_candidates = (
                _explode_sliding_windows(
                    counts_table.uncombined().filter(partition_filter)
                )
                .join(_explode_sliding_windows(batch_counts), window_keys, "left_semi")
                .groupBy(window_keys)
                .agg(
                    F.sum("requests").alias("requests"),
                    F.sum("failures").alias("failures"),
                )
                .filter(F.col("failures") >= ALERT_MIN_FAILURES)
            )
            alerts_table.upsert(alert_candidates, batch_id, unique=True)

    attempts = outcomes.filter(F.col("repository") != "").select(
        "repository",
        floor_time(F.col("created_at"), ALERT_SLIDE_DURATION).alias("step"),
        F.to_date("created_at").alias("day"),
        F.lit(1).alias("requests"),
        F.col("error_code").isNotNull().cast("int").alias("failures"),
    )
    return start_foreach_batch(attempts, process_batch, path, interval)


def _aggregate_latest_comments(comments: DataFrame) -> DataFrame:
    return (
        comments.groupBy("subject_id")
        .agg(
            F.sum("comment_count").alias("comment_count"),
            F.max(F.struct(*THREAD_ORDER)).alias("newest"),
        )
        .select("subject_id", "comment_count", "newest.*")
    )


def get_latest_comments_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each pull request's comment count and last comment in thread order."""
    return UpsertTable(spark, path, LATEST_COMMENTS_SCHEMA, _aggregate_latest_comments)


def track_latest_comments(
    outcomes: DataFrame, comments: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each pull request's latest comment and comment count as outcomes arrive.

    The first run initializes the table from the stored ``comments``. An older comment that
    arrives late only increments the count.
    """
    table = get_latest_comments_table(outcomes.sparkSession, path)
    columns_with_count = [*COMMENTS.names, F.lit(1).alias("comment_count")]
    if not table.next_version():
        table.upsert(comments.select(columns_with_count))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, version=batch_id + 1)

    return start_foreach_batch(
        successes(outcomes).select(columns_with_count), process_batch, path, interval
    )
