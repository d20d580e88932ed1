"""Join the request stream with the lookup response stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pullscribe.functions.times import micros_between
from pullscribe.operators.keyed import keep_last
from pullscribe.operators.requests import has_repository_and_ref
from pullscribe.operators.responses import extract_subject_ids
from pullscribe.schemas import BIGINT, DATE, STRING, TIMESTAMP_NTZ, build_schema
from pullscribe.sources.scratch import cached
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming.batches import get_days_within_margin, start_foreach_batch

# A response is valid only if logged between the request time and this long after it.
RESPONSE_TIMEOUT = timedelta(minutes=10)

# A run's request, response, or both. ``day`` is the request date when available.
_RUNS_SCHEMA = build_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    logged_at=TIMESTAMP_NTZ,
    subject_id=STRING,
    day=DATE,
)
MATCHES_SCHEMA = build_schema(_RUNS_SCHEMA, status=STRING, wait_us=BIGINT)


def get_matches_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the request status table: ``resolved``, ``unresolved`` (no ID) or still ``unanswered``."""
    prefer_answered = partial(keep_last, keys=["request_id"], order=["logged_at"])
    return UpsertTable(spark, f"{path}/matches", MATCHES_SCHEMA, prefer_answered, "day")


def match_lookups(
    requests: DataFrame,
    lookup_responses: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of which requests received a timely lookup response, and its result.

    Either side may arrive first, with any delay: unmatched requests are stored as ``unanswered``
    and unmatched responses are buffered in a separate table. A watermarked stream-stream join
    would drop late rows and delay the newest requests. Matching rows are close in event time, so
    each micro-batch reads only the relevant day partitions.
    """
    spark = requests.sparkSession
    matches_table = get_matches_table(spark, path)
    early_responses_table = UpsertTable(
        spark, f"{path}/early_answers", _RUNS_SCHEMA, DataFrame.distinct, "day"
    )
    has_request = F.col("requested_at").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_merge_requests_and_responses(batch_df)) as incoming_df:
            partition_filter = F.col("day").isin(
                get_days_within_margin(incoming_df, _event_time(), RESPONSE_TIMEOUT)
            )
            unanswered_df = matches_table.uncombined().filter(
                F.col("logged_at").isNull()
            )
            pending_df = early_responses_table.uncombined().unionByName(
                unanswered_df.select(_RUNS_SCHEMA.names)
            )
            matched_df = pending_df.filter(partition_filter).join(
                incoming_df, "request_id", "left_semi"
            )
            with cached(
                _merge_requests_and_responses(incoming_df.unionByName(matched_df))
            ) as runs_df:
                matches_table.upsert(
                    _with_status(runs_df.filter(has_request)), batch_id, unique=True
                )
                early_responses_table.upsert(
                    runs_df.filter(~has_request), batch_id, unique=True
                )

    request_events = requests.filter(has_repository_and_ref()).select(
        "request_id", "requested_at"
    )
    response_events = extract_subject_ids(lookup_responses).select(
        "request_id", "logged_at", "subject_id"
    )
    events_df = request_events.unionByName(response_events, allowMissingColumns=True)
    return start_foreach_batch(events_df, process_batch, path, interval)


def _event_time() -> Column:
    return F.coalesce("requested_at", "logged_at")


def _merge_requests_and_responses(events_df: DataFrame) -> DataFrame:
    """Aggregate to one row per run, assuming it has one request and its responses are identical."""
    aggregations = [
        F.max(name).alias(name) for name in ("requested_at", "logged_at", "subject_id")
    ]
    return (
        events_df.groupBy("request_id")
        .agg(*aggregations)
        .withColumn("day", F.to_date(_event_time()))
    )


def _with_status(runs_df: DataFrame) -> DataFrame:
    requested_at = F.col("requested_at")
    logged_at = F.col("logged_at")
    within_timeout = logged_at.between(requested_at, requested_at + RESPONSE_TIMEOUT)
    status = (
        F.when(within_timeout & F.col("subject_id").isNotNull(), "resolved")
        .when(within_timeout, "unresolved")
        .otherwise("unanswered")
    )
    return runs_df.withColumns(
        {
            "status": status,
            "subject_id": F.when(within_timeout, F.col("subject_id")),
            "wait_us": F.when(within_timeout, micros_between(requested_at, logged_at)),
        }
    )
