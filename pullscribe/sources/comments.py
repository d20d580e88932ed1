"""The comments table: append-only Parquet, partitioned by day after compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe import schemas
from pullscribe.sources.folders import list_names
from pullscribe.sources.tables import append_table, read_table

# Compaction deduplicates rows and stores their count in `copies`, which is null for other rows.
COMPACTED_COMMENTS = schemas.build_schema(
    schemas.COMMENTS, created_day=schemas.DATE, copies=schemas.BIGINT
)


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned or unpartitioned comments table."""
    return read_table(spark, path, schemas.COMMENTS)


def read_comments_with_copies(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_comments`, but include a compacted table's ``copies`` for rewrites."""
    if not is_partitioned_by_day(spark, path):
        return read_comments(spark, path)
    return read_table(spark, path, COMPACTED_COMMENTS).drop("created_day")


def is_partitioned_by_day(spark: SparkSession, path: str) -> bool:
    """Return whether the comments table at ``path`` is partitioned by ``created_day``."""
    return bool(list_names(spark, path, "created_day=*"))


def write_comments(comments: DataFrame, path: str, by_day: bool = False) -> int:
    """Append comments and return the row count. Existing daily partitioning is preserved."""
    if not (by_day or is_partitioned_by_day(comments.sparkSession, path)):
        return append_table(comments, path)
    with_day = comments.withColumn("created_day", F.to_date("created_at"))
    # Rebalance so a small partition gets one file and a large one is split across tasks.
    return append_table(with_day.hint("rebalance", "created_day"), path, "created_day")


def append_comments(outcomes: DataFrame, path: str) -> int:
    """Append one comment per successful outcome and return the row count.

    This write is not idempotent and does not deduplicate: identical requests produce identical
    comments, and appending the same outcomes again creates duplicates.
    """
    successes = outcomes.filter(F.col("error_code").isNull())
    return write_comments(successes.select(schemas.COMMENTS.names), path)
