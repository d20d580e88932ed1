"""Annotate incrementally by arrival day, partitioning the outcomes by request day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.operators.outcomes import annotate
from pullscribe.operators.requests import DEFAULT_BODY
from pullscribe.schemas import DATE, REQUESTS, STORED_OUTCOMES, build_schema
from pullscribe.sources.folders import list_names
from pullscribe.sources.snapshots import read_checked_snapshot
from pullscribe.sources.tables import append_table, read_table, read_table_or_empty

DAILY_OUTCOMES = build_schema(STORED_OUTCOMES, arrival_day=DATE, request_day=DATE)
FINISHED_DAYS = build_schema(arrival_day=DATE)


def annotate_daily(
    spark: SparkSession,
    requests_path: str,
    snapshot_path: str,
    outcomes_path: str,
    finished_days_path: str,
    last_day: date | None = None,
    default: str = DEFAULT_BODY,
) -> list[date]:
    """Write outcomes for pending arrival days through ``last_day`` and return those days.

    A finished day is never reprocessed, so ``last_day`` should already have ended; if omitted,
    all pending days are processed. If the requests are partitioned by ``arrival_day``, only
    pending partitions are scanned. Days are marked finished after their outcomes are written.
    If a run is interrupted between the two steps, the next one writes only the missing outcomes.
    """
    arrival_day = F.col("arrival_day")
    requests = _read_by_arrival(spark, requests_path)
    finished_days = _collect_arrival_days(
        read_table_or_empty(spark, finished_days_path, FINISHED_DAYS)
    )
    is_pending = ~arrival_day.isin(finished_days) & (
        arrival_day <= (last_day or date.max)
    )
    pending_days = _collect_arrival_days(requests.filter(is_pending))
    if not pending_days:
        return []

    pending_requests = requests.filter(arrival_day.isin(pending_days))
    existing = read_daily_outcomes(spark, outcomes_path).filter(
        arrival_day.isin(pending_days)
    )
    if not existing.isEmpty():
        pending_requests = pending_requests.join(
            existing.select("request_id"), "request_id", "left_anti"
        )
    outcomes = annotate(
        pending_requests, read_checked_snapshot(spark, snapshot_path), default
    )
    rebalanced = outcomes.select(DAILY_OUTCOMES.names).hint("rebalance", "request_day")
    append_table(rebalanced, outcomes_path, "request_day")

    completion_records = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(pending_days)).alias("arrival_day")
    )
    append_table(completion_records, finished_days_path)
    return pending_days


def _read_by_arrival(spark: SparkSession, path: str) -> DataFrame:
    requests = read_table(spark, path, build_schema(REQUESTS, arrival_day=DATE))
    if not list_names(spark, path, "arrival_day=*"):
        requests = requests.withColumn("arrival_day", F.to_date("received_at"))
    return requests.withColumn("request_day", F.to_date("requested_at"))


def _collect_arrival_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct arrival days. Safe to collect, as there is one row per day."""
    return sorted(
        row.arrival_day for row in df.select("arrival_day").distinct().collect()
    )


def read_daily_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the outcomes written by the daily runs so far."""
    return read_table_or_empty(spark, path, DAILY_OUTCOMES)


def count_by_day(daily_outcomes: DataFrame) -> DataFrame:
    """Count total, posted and failed requests by arrival day and request day."""
    return daily_outcomes.groupBy("arrival_day", "request_day").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("error_code").isNull()).alias("posted"),
        F.count("error_code").alias("failed"),
    )
