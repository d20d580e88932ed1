"""Match sets that share hot signatures without an all-pairs comparison.

Each cluster of such sets starts as one *hot bucket*. Spark splits it with the :mod:`same algorithm
a task uses <pullscribe.llm.crowd_search>`, aggregating over all its sets, until it fits in a single
task, which continues the search. Each row is one set in a ``bucket``: its ``set_id``, ``group`` and
``size``, the number of shingles ``common`` to the bucket, and the count (``length``) and array
(``core``) of the other shingles it may share.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.crowd_search import (
    POSTING_LIST_HASHES,
    MAX_REMAINING_PAIR_RATIO,
    Buckets,
    HotBucketSearch,
)
from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

_BUCKET_COLUMNS = ["bucket", "set_id", "group", "size", "common", "length", "core"]
_SHINGLES_PER_SEARCH = 2**16


def split_hot_buckets(
    members: DataFrame, threshold_pct: int, max_postings: int, shingles_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of task-sized buckets, and the ``bucket`` and ``set_id`` of unsplit ones.

    The latter are so dense that splitting would eliminate few pairs, or replicate more data than
    comparing them in blocks of ``shingles_per_block``.
    """
    initial_columns = {"parent": F.lit(0), "common": F.lit(0), "length": F.size("core")}
    rows = materialize(members.withColumns(initial_columns), "crowds")
    buckets = _filter_candidate_buckets(rows, threshold_pct)
    small_dfs = []
    dense_dfs = [rows.limit(0)]
    while True:
        large = buckets.filter(F.col("load") > max_postings).drop("parent")
        small = buckets.filter(F.col("load") <= max_postings)
        small_dfs.append(
            look_up(rows, small, ["bucket"], "left_semi").select(_BUCKET_COLUMNS)
        )
        if large.isEmpty():
            unsplit_dfs = [df.select("bucket", "set_id") for df in dense_dfs]
            return reduce(DataFrame.union, small_dfs), reduce(
                DataFrame.union, unsplit_dfs
            )
        partitioned = _partition_shingles(
            look_up(rows.select(_BUCKET_COLUMNS), large, ["bucket"], "inner")
        )
        rows = _enumerate(partitioned, threshold_pct)
        buckets = _filter_candidate_buckets(rows, threshold_pct)
        child_totals = (
            buckets.groupBy("parent").sum("pairs", "load").toDF("parent", "left", "new")
        )
        splittable = child_totals.join(
            large.withColumnRenamed("bucket", "parent"), "parent"
        ).filter(
            (F.col("left") <= MAX_REMAINING_PAIR_RATIO * F.col("pairs"))
            & (F.col("new") / F.col("load") <= F.col("load") / shingles_per_block)
        )
        splittable = materialize(splittable.select("parent"), "split-buckets")
        dense_dfs.append(
            look_up(partitioned, splittable.toDF("bucket"), ["bucket"], "left_anti")
        )
        buckets = materialize(
            look_up(buckets, splittable, ["parent"], "left_semi"), "buckets"
        )


def _required_overlap(other_size: Column, threshold_pct: int) -> Column:
    """Return the minimum overlap a row's set needs to match a set of ``other_size``."""
    total_size = F.col("size").cast("bigint") + other_size
    return F.call_function(
        "div",
        threshold_pct * total_size + 99 + threshold_pct,
        F.lit(100 + threshold_pct),
    )


def _filter_candidate_buckets(rows: DataFrame, threshold_pct: int) -> DataFrame:
    """Return buckets that may hold a new match, with its smaller set's minimum size (``least``)."""
    may_be_smaller = F.col("common") + F.col("length") >= _required_overlap(
        F.col("size"), threshold_pct
    )
    group_stats = rows.groupBy("parent", "bucket", "group").agg(
        F.count("*").alias("sets"),
        F.sum(F.col("length") + 1).alias("load"),
        F.min(F.when(may_be_smaller, F.col("size"))).alias("least"),
    )
    bucket_stats = group_stats.groupBy("parent", "bucket").agg(
        F.sum("sets").alias("sets"),
        F.sum("load").alias("load"),
        F.min("least").alias("least"),
        (F.sum("sets") ** 2 - F.sum(F.col("sets") ** 2)).alias("pairs"),
    )
    return materialize(
        bucket_stats.filter("pairs > 0 AND least IS NOT NULL"), "buckets"
    )


def _partition_shingles(rows: DataFrame) -> DataFrame:
    """Keep each bucket's discriminating shingles, sorted by partition (``parts``), rarest first."""
    rows = materialize(rows, "large-buckets")
    join_keys = ["bucket", "shingle"]
    postings = rows.select(
        "bucket", "set_id", "sets", F.explode("core").alias("shingle")
    )
    hashes = [
        F.xxhash64("bucket", "set_id", F.lit(n)) for n in range(POSTING_LIST_HASHES)
    ]
    partition_key = sum(
        F.min(F.shiftrightunsigned(value, POSTING_LIST_HASHES)) for value in hashes
    )
    shared_shingles = (
        postings.groupBy(*join_keys, "sets")
        .agg(F.count("*").alias("holders"), partition_key.alias("part"))
        .filter("holders > 1")
        .select(
            *join_keys,
            F.when(F.col("holders") < F.col("sets"), F.col("part")).alias("part")
        )
    )
    discriminating = F.collect_list(
        F.when(F.isnotnull("part"), F.struct("part", "shingle"))
    )
    shingles_by_set = (
        look_up(postings.drop("sets"), shared_shingles, join_keys, "inner")
        .groupBy("bucket", "set_id")
        .agg(
            F.sort_array(discriminating, False).alias("kept"),
            F.count_if(F.isnull("part")).alias("more"),
        )
    )
    entries = F.coalesce("kept", F.array())
    updates = {
        "core": entries.shingle,
        "parts": entries.part,
        "common": F.expr("common + nvl(more, 0)"),
    }
    partitioned = rows.join(shingles_by_set, ["bucket", "set_id"], "left").withColumns(
        updates
    )
    return materialize(partitioned.drop("kept", "more"), "parted-buckets")


def _enumerate(partitioned: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode each set into the child buckets in which it could still match.

    There is one child per shingle partition, plus one for pairs that share no partition.
    """

    def is_partition_start(index: Column) -> Column:
        return (index == 0) | ~F.get("parts", index).eqNullSafe(
            F.get("parts", index - 1)
        )

    length, start = F.size("parts"), F.col("start")
    min_size = F.greatest("least", F.floor(F.col("size") * (threshold_pct / 100)))
    slack = (
        F.col("common") + length - _required_overlap(min_size, threshold_pct)
    ).cast("int")
    starts = F.filter(F.sequence(F.lit(0), F.least(slack, length)), is_partition_start)
    child_columns = {
        "parent": F.col("bucket"),
        "bucket": F.xxhash64("bucket", F.get("parts", start)),
        "length": length - start,
        "core": F.slice("core", start + 1, length),
    }
    return (
        partitioned.filter(slack >= 0)
        .withColumn("start", F.explode(starts))
        .withColumns(child_columns)
    )


def search_buckets(
    rows: DataFrame, threshold_pct: int, every_link: bool, compared: Accumulator | None
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all groups with a match in some bucket.

    With ``every_link``, return every matching pair with its intersection (``both``) and union
    (``either``) sizes. A pair may then recur with an undercounted overlap.
    """

    def search_partition(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(
            batches, "bucket", "load", _SHINGLES_PER_SEARCH
        ):
            keys, ids, groups, sizes, common = (
                batch[name].to_numpy() for name in _BUCKET_COLUMNS[:5]
            )
            lengths = arrays.get_list_lengths(batch["core"])
            members = np.arange(len(batch))
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            buckets = Buckets(keys.view(np.uint64), members, common, starts, lengths)
            search = HotBucketSearch(sizes, groups, threshold_pct)
            for a, b, overlap in search.links(buckets, arrays.flat(batch["core"])):
                if every_link:
                    counts = {"both": overlap, "either": sizes[a] - overlap + sizes[b]}
                    yield pa.record_batch({"a": ids[a], "b": ids[b], **counts})
                else:
                    search.unite(a, b)
            if not every_link:
                is_merged = groups != groups[search.labels]
                yield pa.record_batch(
                    {"a": groups[is_merged], "b": groups[search.labels[is_merged]]}
                )
            if compared is not None:
                compared.add(search.compared)
        arrays.release_memory()

    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "bucket"
    )
    with_load = repartitioned.sortWithinPartitions("bucket").withColumn(
        "load", F.col("length") + 1
    )
    return with_load.mapInArrow(
        search_partition, "a long, b long" + ", both long, either long" * every_link
    )
