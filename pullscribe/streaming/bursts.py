"""Sessionize streaming requests into bursts that a single comment could answer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pullscribe.functions.times import floor_time
from pullscribe.operators.requests import has_repository_and_ref
from pullscribe.schemas import BIGINT, STRING, TIMESTAMP_NTZ, build_schema
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming.batches import start_foreach_batch

# A longer gap between consecutive requests for the same repository and ref starts a new burst.
MAX_BURST_GAP = timedelta(minutes=10)

BURSTS_SCHEMA = build_schema(
    repository=STRING,
    ref=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    requests=BIGINT,
    last_request_id=BIGINT,
)
_TARGET_COLUMNS = ["repository", "ref"]


def _build_burst_aggregations() -> list[Column]:
    last_request_id = F.max_by(
        "last_request_id", F.struct("ended_at", "last_request_id")
    )
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        last_request_id.alias("last_request_id"),
    ]


def unite_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts per repository and ref that overlap or are at most :data:`MAX_BURST_GAP` apart.

    Bursts that start in the same ten-minute bucket always merge, so they are pre-aggregated
    before the shuffle. The window function then processes at most 144 rows per key and day,
    regardless of request volume.
    """
    time_bucket = floor_time(F.col("started_at"), MAX_BURST_GAP).alias("slot")
    window_spec = Window.partitionBy(*_TARGET_COLUMNS).orderBy("slot")
    previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(*_TARGET_COLUMNS, time_bucket)
        .agg(*_build_burst_aggregations())
        .withColumn("after_pause", F.col("started_at") > previous_end + MAX_BURST_GAP)
        .withColumn("burst", F.count_if("after_pause").over(window_spec))
        .groupBy(*_TARGET_COLUMNS, "burst")
        .agg(*_build_burst_aggregations())
        .drop("burst")
    )


def get_bursts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of all bursts, including those still open."""
    return UpsertTable(spark, path, BURSTS_SCHEMA, unite_bursts)


def group_bursts(
    requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of bursts per raw repository and ref. A late request may merge two bursts."""
    single_request_bursts = requests.filter(has_repository_and_ref()).select(
        *_TARGET_COLUMNS,
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        F.lit(1).alias("requests"),
        F.col("request_id").alias("last_request_id"),
    )
    return start_foreach_batch(
        single_request_bursts,
        get_bursts_table(requests.sparkSession, path).upsert,
        path,
        interval,
    )
