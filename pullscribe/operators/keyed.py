"""Joins and aggregations by key that stay parallel under heavy data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.hot_keys import in_few_tasks, compute_salt_count

_SALTS = "_salts"
_SALT = "_salt"
_BUCKET = "_bucket"
# Maximum size of the prefilter bitmap, in 64-bit words.
_BITMAP_WORDS = 2**20


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with unique keys, using a salted join.

    The plan is lazy and independent of data size. Hot keys are salted in proportion to their row
    counts, and only the table rows in their hash buckets are replicated. Detecting hot keys takes
    a second scan of the key columns of ``rows``. If that is expensive, pass a cheaper table or a
    deterministic sample with a similar key distribution as ``like``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Streaming DataFrames cannot be
    counted and are not salted, which is why the streaming jobs call this on each micro-batch.
    """
    key_hash = _hash_keys(table, keys)
    salt_count = (
        F.lit(1)
        if rows.isStreaming
        else compute_salt_count(rows if like is None else like, key_hash)
    )
    # Unlike a random salt, the partition ID is stable across task retries.
    row_salt = F.spark_partition_id() % F.col(_SALTS)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    left, right = (
        df.withColumn(_SALTS, salt_count)
        .withColumn(_SALT, salt)
        .withColumn(_BUCKET, key_hash.bitwiseXOR(F.col(_SALT)))
        .drop(_SALTS, _SALT)
        for df, salt in ((rows, row_salt), (table, exploded_salts))
    )
    return left.join(right, [_BUCKET, *keys], how).drop(_BUCKET)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``rows`` without shuffling it. May keep false positives.

    The key hashes of ``rows`` are broadcast as a bitmap of bounded size. The cost of a subsequent
    join then scales with ``rows`` rather than with ``table``.
    """
    key_hash = _hash_keys(table, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return table.join(F.broadcast(in_few_tasks(bitmap)), is_bit_set, "left_semi")


def _hash_keys(table: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *[F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorted first."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, to allow column pruning.
    sort_key = F.struct(*order)
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(rows.columns)
