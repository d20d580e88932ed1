"""Deduplicate an at-least-once stream of raw lines into a table with one request per run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pullscribe.operators.intake import (
    get_accepted_lines,
    parse_request_lines,
    get_rejected_lines,
    clear_accepted_raw_text,
)
from pullscribe.operators.keyed import keep_first
from pullscribe.schemas import (
    BIGINT,
    REQUEST_FIELDS,
    REQUEST_LINES,
    STRING,
    build_schema,
)
from pullscribe.sources.scratch import cached
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming.batches import start_foreach_batch


def get_delivered_requests_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the requests table, which keeps each run's accepted line with the lowest ``line_id``."""
    keep_first_line = partial(keep_first, keys=["request_id"], order=["line_id"])
    schema = build_schema(REQUEST_FIELDS, line_id=BIGINT)
    return UpsertTable(spark, f"{path}/requests", schema, keep_first_line)


def get_rejected_lines_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the quarantine table of distinct rejected lines, with raw text and reject reason."""
    schema = build_schema(REQUEST_LINES, reject_reason=STRING)
    return UpsertTable(spark, f"{path}/quarantine", schema, DataFrame.distinct)


def drop_redeliveries(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert valid requests by ``request_id`` and quarantine the rejected lines.

    The table deduplicates redeliveries however late they arrive. Spark's streaming deduplication
    would hold every ID in executor state and keep the first arrival, not the lowest ``line_id``.
    """
    requests_table = get_delivered_requests_table(lines.sparkSession, path)
    quarantine_table = get_rejected_lines_table(lines.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            requests_table.upsert(get_accepted_lines(batch_df), batch_id)
            quarantine_table.upsert(get_rejected_lines(batch_df), batch_id)

    return start_foreach_batch(
        clear_accepted_raw_text(parse_request_lines(lines)),
        process_batch,
        path,
        interval,
    )
