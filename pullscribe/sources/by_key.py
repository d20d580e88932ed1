"""Parquet tables clustered by lookup key hash, so a micro-batch reads only the data it needs.

Rows are sorted by hash across partitions, files, row groups and small pages. Filtering on a
batch's hashes enables partition pruning and statistics-based skipping of row groups and pages,
so a key lookup reads about one page regardless of table size. The table is never reshuffled:
only the rows fetched for a batch are joined.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pullscribe.operators.keyed import prefilter_by_keys
from pullscribe.schemas import LOOKUP_KEY_FIELDS, BIGINT, INT, LOOKUP_KEY, build_schema
from pullscribe.session import session_settings, get_shuffle_partitions
from pullscribe.sources.folders import list_names
from pullscribe.sources.scratch import materialize
from pullscribe.sources.tables import empty_table, read_table

LAYOUT_SCHEMA = build_schema(key_hash=BIGINT, hash_prefix=INT)

ROWS_PER_PAGE = 128
FILE_ROWS = 2**19
FOLDER_ROWS = 2**24
# Approximate limit on the keys listed in a predicate. Larger batches scan each hash range once.
MAX_NAMED_KEYS = 2**13
# Approximate number of batch keys per hash range, which fills 1/16 of the range's bitmap.
KEYS_PER_RANGE = 2**22

_HASH_BITS = 62
# Supported hash prefix lengths. A partition value is the prefix with a leading 1 bit that
# encodes its length.
_PREFIX_BITS = (0, 4, 8, 12, 16)
# Parquet checks longer IN lists only by min/max; shorter ones become deeply nested predicates.
_HASHES_PER_IN_LIST = 128
_MAX_IN_LISTS = MAX_NAMED_KEYS // _HASHES_PER_IN_LIST
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    # A reader loads the page index and dictionaries of every row group that it touches.
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": False,
}


def _key_hash() -> Column:
    digest = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in LOOKUP_KEY_FIELDS]
    )
    return F.shiftrightunsigned(digest, 64 - _HASH_BITS)


def write_by_key(
    df: DataFrame, path: str, size: int, order: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, partitioned and sorted by lookup key hash.

    ``size`` is the approximate row count. The ``order`` columns sort the rows within each key
    and spread a hot key across multiple files.
    """
    prefix_bits = next(
        (bits for bits in _PREFIX_BITS if size >> bits <= FOLDER_ROWS), _PREFIX_BITS[-1]
    )
    num_partitions = min(size // FILE_ROWS + 1, get_shuffle_partitions(df.sparkSession))
    (
        df.withColumn("key_hash", _key_hash())
        .withColumn(
            "hash_prefix",
            F.shiftright("key_hash", _HASH_BITS - prefix_bits) + 2**prefix_bits,
        )
        .repartitionByRange(num_partitions, "key_hash", *order)
        .sortWithinPartitions("hash_prefix", "key_hash", *order)
        .write.options(**_WRITE_OPTIONS)
        .parquet(path, partitionBy="hash_prefix")
    )


def is_partitioned_by_key(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains partitions written by :func:`write_by_key`."""
    return bool(list_names(spark, path, "hash_prefix=*"))


def read_by_key(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a key-partitioned table with the layout columns that :func:`fetch_by_keys` needs."""
    return read_table(spark, path, build_schema(schema, LAYOUT_SCHEMA))


def fetch_by_keys(
    table: DataFrame, lookup_keys: DataFrame, since: str | None = None
) -> DataFrame:
    """Materialize the rows of ``table`` that match ``lookup_keys``, possibly with false positives.

    ``table`` is any filter or union of tables read by :func:`read_by_key`. ``since`` names an
    integer column in both inputs, such as an epoch timestamp: rows below a key's minimum value in
    ``lookup_keys`` may be skipped. Keys with a null component never match. At most about
    :data:`MAX_NAMED_KEYS` hashes are collected, and one bounded-size bitmap is broadcast at a time.
    """
    lower_bound = F.col(since) if since else F.lit(0)
    hashes = lookup_keys.dropna(subset=LOOKUP_KEY).select(
        _key_hash().alias("key_hash"), lower_bound.alias("least")
    )
    key_stats = hashes.agg(F.approx_count_distinct("key_hash", 0.1), F.min("least"))
    key_count, min_bound = key_stats.first() if table.inputFiles() else (0, None)
    if not key_count:
        return empty_table(table.sparkSession, table.drop(*LAYOUT_SCHEMA.names).schema)
    if since:
        table = table.filter(F.col(since) >= min_bound)
    if key_count <= MAX_NAMED_KEYS:
        keys = hashes.groupBy("key_hash").agg(F.min("least").alias("least")).collect()
        candidate_dfs = [
            table.filter(
                _build_key_predicate(sorted(keys, key=lambda key: key.least), since)
            )
        ]
    else:
        range_filters = _build_hash_range_filters(key_count // KEYS_PER_RANGE + 1)
        candidate_dfs = [
            prefilter_by_keys(
                table.filter(in_range), hashes.filter(in_range), ["key_hash"]
            )
            for in_range in range_filters
        ]
    pushdown_settings = {
        "spark.sql.parquet.pushdown.inFilterThreshold": str(_HASHES_PER_IN_LIST)
    }
    with session_settings(table.sparkSession, pushdown_settings):
        materialized_dfs = [
            materialize(df.drop(*LAYOUT_SCHEMA.names), "fetched")
            for df in candidate_dfs
        ]
    return reduce(DataFrame.union, materialized_dfs)


def _build_hash_range_filters(num_ranges: int) -> list[Column]:
    bounds = [i * 2**_HASH_BITS // num_ranges for i in range(num_ranges + 1)]
    return [
        (F.col("key_hash") >= low) & (F.col("key_hash") < high)
        for low, high in pairwise(bounds)
    ]


def _build_key_predicate(keys: list[Row], since: str | None) -> str:
    """Build a SQL predicate for ``keys``. Column expressions would cost a JVM call per key.

    ``keys`` must be sorted by ``least``, so the keys in each IN list have similar lower bounds.
    """
    chunk_size = min(
        len(keys) // _MAX_IN_LISTS + 1 if since else len(keys), _HASHES_PER_IN_LIST
    )
    predicates = []
    for start in range(0, len(keys), chunk_size):
        hashes = ",".join(
            f"{key.key_hash}L" for key in keys[start : start + chunk_size]
        )
        predicates.append(
            f"key_hash IN ({hashes}) AND {since or 0} >= {keys[start].least}L"
        )
    prefixes = {
        (key.key_hash >> _HASH_BITS - bits) + 2**bits
        for key in keys
        for bits in _PREFIX_BITS
    }
    return f"hash_prefix IN ({','.join(map(str, prefixes))}) AND ({' OR '.join(predicates)})"
