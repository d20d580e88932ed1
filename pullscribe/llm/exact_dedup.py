"""Exact deduplication with an extendible hash index on shared storage, using only SQL functions.

The index is a folder of three Parquet tables:

``directory``
    One slot per hash prefix at the global depth, mapped to its bucket and that bucket's ``owner``
    partition. It starts with one slot and doubles while any bucket is over capacity and must split.
``overflow``
    Hot hashes that exceed a bucket's capacity on their own, such as a large group of duplicates.
    Splitting cannot separate their rows, so they are salted across overflow pages in different
    partitions.
``buckets``
    The entries, one file per partition. Each partition covers a key range, chains entries whose
    hashes collide and compares their bytes, so different texts are never merged.

Texts are shuffled once. The first two tables are broadcast; their sizes depend on the number of
shuffle partitions (``owners``), not on the number of documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.llm.columns import text_or_empty
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize, new_scratch_path, write_and_reload

_BUCKETS_PER_PARTITION = 4
# Doublings allowed beyond the depth that uniformly distributed data would need.
_EXTRA_DEPTH = 3
# Per-entry overhead added to the text size, so that many tiny texts can also overflow a bucket.
_ENTRY_BYTES = 512
# Any run of ASCII whitespace except a single space, which needs no replacement.
_COLLAPSIBLE_WHITESPACE = r"\s(?:\s+|(?<! ))"


def _normalise_whitespace(col_name: str) -> Column:
    return F.regexp_replace(text_or_empty(col_name), _COLLAPSIBLE_WHITESPACE, " ").cast(
        "binary"
    )


def _hash_prefix(depth: int) -> Column:
    return (
        F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("bigint")
    )


def build_hash_directory(loads: DataFrame, capacity: int, owners: int) -> DataFrame:
    """Build a directory from the ``load`` per ``hash``, doubling it until buckets fit ``capacity``.

    Each ``slot`` gets its bucket's ``local_depth``, first slot (``bucket``) and ``owner``.
    """
    max_depth = (owners * _BUCKETS_PER_PARTITION).bit_length() + _EXTRA_DEPTH
    all_prefixes = loads.sparkSession.range(2**max_depth, numPartitions=1).select(
        "id", F.lit(0)
    )
    prefix_loads = (
        loads.select(_hash_prefix(max_depth).alias("cell"), "load")
        .union(all_prefixes)
        .groupBy("cell")
        .agg(F.sum("load").alias("load"))
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "load")))["load"].alias(
                "loads"
            )
        )
    )

    def double_directory(local_depths: Column, _: Column) -> Column:
        prefixes_per_slot = (2**max_depth / F.size(local_depths)).cast("int")

        def split_if_over_capacity(depth: Column, slot: Column) -> Column:
            slot_loads = F.slice(
                "loads", slot * prefixes_per_slot + 1, prefixes_per_slot
            )
            load = F.aggregate(
                slot_loads, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )
            return depth + (load > capacity).cast("int")

        new_depths = F.transform(local_depths, split_if_over_capacity)
        doubled = F.flatten(
            F.transform(new_depths, lambda depth: F.array_repeat(depth, 2))
        )
        return F.when(new_depths == local_depths, local_depths).otherwise(doubled)

    depths = F.aggregate(
        F.array_repeat(F.lit(0), max_depth), F.array(F.lit(0)), double_directory
    )
    slots = prefix_loads.select(depths.alias("depths")).select(
        F.size("depths").alias("slots"),
        F.posexplode("depths").alias("slot", "local_depth"),
    )
    bucket = F.col("slot") - F.col("slot") % F.expr("shiftright(slots, local_depth)")
    return slots.select(
        "slot",
        F.bit_count(F.col("slots") - 1).alias("global_depth"),
        "local_depth",
        bucket.alias("bucket"),
        (bucket / F.col("slots") * owners).cast("int").alias("owner"),
    )


def _repartition_by_page(rows: DataFrame, path: str, hash_bits: int) -> DataFrame:
    """Write the directory and overflow tables, and shuffle each row to its page's partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashed = rows.withColumn("bytes", _normalise_whitespace("row.text")).withColumn(
        "hash", F.shiftleft(F.xxhash64("bytes"), 64 - hash_bits)
    )
    load = F.sum(F.length("bytes").cast("bigint") + _ENTRY_BYTES).alias("load")
    loads = materialize(hashed.groupBy("hash").agg(load), "loads")
    capacity = (loads.agg(F.sum("load")).first()[0] or 0) // (
        num_partitions * _BUCKETS_PER_PARTITION
    ) + 1

    pages = F.ceil(F.col("load") / capacity).alias("pages")
    overflow = write_and_reload(
        loads.filter(pages > 1).select("hash", pages), f"{path}/overflow"
    )
    directory = build_hash_directory(loads.filter(pages == 1), capacity, num_partitions)
    directory = write_and_reload(directory, f"{path}/directory")

    salt = F.pmod(
        F.xxhash64("row.doc_id", F.spark_partition_id()), F.coalesce("pages", F.lit(1))
    )
    return (
        hashed.withColumn("slot", _hash_prefix(directory.first().global_depth))
        .join(F.broadcast(directory), "slot", "left")
        .join(F.broadcast(overflow), "hash", "left")
        .select(
            "row",
            "hash",
            "bucket",
            F.col("pages").isNotNull().alias("overflows"),
            ((F.col("owner") + salt) % num_partitions).cast("int").alias("owner"),
        )
        .repartitionById(num_partitions, "owner")
    )


def _build_collision_chains(rows: DataFrame) -> DataFrame:
    """Number each hash's distinct texts (``link``); each text's smallest ``doc_id`` is its head."""
    text_window = Window.partitionBy("hash", "owner", "bytes").orderBy(
        F.asc_nulls_last("doc_id")
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_window = Window.partitionBy("hash", "owner").orderBy("bytes")
    return (
        rows.withColumns(
            {"doc_id": F.col("row.doc_id"), "bytes": _normalise_whitespace("row.text")}
        )
        .withColumns(
            {
                "is_head": F.row_number().over(text_window) == 1,
                "head_id": F.min("doc_id").over(full_window),
                "copies": F.count("*").over(full_window),
            }
        )
        .withColumn("link", F.dense_rank().over(chain_window))
        .withColumns(
            {
                "text_sha256": F.sha2("bytes", 256),
                "row": F.when(F.col("is_head"), F.col("row")),
                "bytes": F.when(F.col("is_head") & F.col("overflows"), F.col("bytes")),
            }
        )
    )


def _build_dedup_index(
    documents: DataFrame, path: str | None, hash_bits: int, keep_rows: bool
) -> DataFrame:
    path = path or new_scratch_path(documents.sparkSession, "hash-index")
    rows = documents.select(F.struct("*").alias("row"))
    entries = _build_collision_chains(_repartition_by_page(rows, path, hash_bits))
    entries = write_and_reload(
        entries if keep_rows else entries.drop("row"), f"{path}/buckets"
    )

    # Deduplicate across overflow pages by comparing head rows, at most one per partition and text.
    text_window = Window.partitionBy("hash", "bytes").orderBy(
        F.asc_nulls_last("doc_id"), "owner"
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    join_keys = ["hash", "owner", "link"]
    merged_heads = entries.filter(F.col("overflows") & F.col("is_head")).select(
        *join_keys,
        (F.row_number().over(text_window) == 1).alias("is_first_page"),
        F.min("doc_id").over(full_window).alias("first_id"),
        F.sum("copies").over(full_window).alias("all_copies"),
    )
    return entries.join(F.broadcast(merged_heads), join_keys, "left").withColumns(
        {
            "keep_id": F.coalesce("first_id", "head_id"),
            "group_size": F.coalesce("all_copies", "copies"),
            "kept": F.col("is_head") & F.coalesce("is_first_page", F.lit(True)),
        }
    )


def find_exact_duplicates(
    documents: DataFrame, index_path: str | None = None, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared in full after collapsing each run of ASCII whitespace to one
    space; a null text equals the empty string. Exactly one row per group is ``kept``, even among
    identical rows: the one with the smallest ``doc_id``, nulls last. Other columns are ignored,
    and empty input gives an empty result.

    The index is written to ``index_path``, which must not exist yet, or to scratch space by
    default. Lowering ``hash_bits`` lengthens the collision chains but does not change the result.
    """
    indexed = _build_dedup_index(
        documents.select("doc_id", "text"), index_path, hash_bits, keep_rows=False
    )
    return indexed.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, index_path: str | None = None, hash_bits: int = 64
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return (
        _build_dedup_index(documents, index_path, hash_bits, keep_rows=True)
        .filter("kept")
        .select("row.*")
    )
