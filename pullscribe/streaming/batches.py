"""Shared streaming helpers for triggers, micro-batch handlers and date partition pruning."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: every ``interval`` if given, otherwise ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``process_batch``.

    The checkpoint is stored under the output ``path`` because batch IDs are only meaningful for
    the tables they were written to.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return configure_trigger(writer, f"{path}/_checkpoint", interval).start()


def get_days_within_margin(
    df: DataFrame, time_col: Column, margin: timedelta
) -> list[date]:
    """Return the distinct dates within ``margin`` (at most one day) of any row's ``time_col``.

    The size of the collected list depends on the date range, not the row count.
    """
    timestamps = [time_col - margin, time_col, time_col + margin]
    days_df = df.select(
        F.explode(F.array(*map(F.to_date, timestamps))).alias("day")
    ).distinct()
    return [row.day for row in days_df.collect()]
