"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pullscribe.functions.times import epoch_micros
from pullscribe.sources.scratch import new_scratch_path
from pullscribe.sources.tables import stream_table


def _to_numeric(df: DataFrame, column: str) -> Column:
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    return epoch_micros(F.col(column)) if is_timestamp else F.col(column)


def replay(df: DataFrame, arrival_column: str) -> Iterator[DataFrame]:
    """Write all rows of ``df``, unchanged, to a new source directory in two batches.

    Rows are split at the approximate median of ``arrival_column``, earlier half first. A stream
    over the directory is yielded after each batch, so a job run to completion in each iteration
    resumes once from its checkpoint, as it would when run on a schedule.
    """
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    arrival_value = _to_numeric(df, arrival_column)
    median = df.agg(F.percentile_approx(arrival_value, 0.5, 100)).first()[0]
    in_first_batch = F.coalesce(arrival_value <= F.lit(median), F.lit(True))
    for batch_filter in (in_first_batch, ~in_first_batch):
        df.filter(batch_filter).write.mode("append").parquet(source_dir)
        yield stream_table(spark, source_dir, df.schema)
