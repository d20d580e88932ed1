"""Compute salt counts for skewed join keys as part of the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.session import get_shuffle_partitions

# Rows are counted per hash bucket, so the size of the counts is independent of key cardinality.
_HASH_BUCKETS_PER_TASK = 64
# Salted groups are hashed to arbitrary tasks and add to their existing load, so keep them small.
_SALTS_PER_TASK = 8
_REFINEMENT_FACTOR = 16


def in_few_tasks(summary: DataFrame) -> DataFrame:
    """Coalesce an aggregation with very narrow rows to a fraction of the shuffle partitions."""
    return summary.coalesce(
        get_shuffle_partitions(summary.sparkSession) // _REFINEMENT_FACTOR + 1
    )


def compute_salt_count(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts for the key with ``key_hash``, based on its share of ``df``.

    The count is 1 unless the key's hash bucket exceeds an eighth of the average rows per task.
    It comes from a scalar subquery with one value per bucket, so it is evaluated lazily and its
    size depends only on the number of shuffle partitions. The counts are exact, so the column is
    deterministic across uses and task retries.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * _HASH_BUCKETS_PER_TASK
    bucket = F.pmod(key_hash, F.lit(num_buckets)).cast("int")
    all_buckets = spark.range(num_buckets, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    bucket_counts = (
        df.select(bucket.alias("cell"), F.lit(1).alias("load"))
        .union(all_buckets)
        .groupBy("cell")
        .agg(F.sum("load").alias("load"))
        .transform(in_few_tasks)
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "load"))).alias("cells"),
            F.greatest(
                F.sum("load") / (num_partitions * _SALTS_PER_TASK), F.lit(1.0)
            ).alias("piece"),
        )
    )
    salt_counts = F.transform(
        "cells.load", lambda count: (count / F.col("piece")).cast("int") + 1
    )
    return F.coalesce(
        F.get(bucket_counts.select(salt_counts).scalar(), bucket), F.lit(1)
    )
