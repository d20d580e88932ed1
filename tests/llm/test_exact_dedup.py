"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pullscribe.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from pullscribe.llm.queries import exact_duplicate_groups
from pullscribe.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    query_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a b",
    "a\x0b\x0cb",
    "a \r\n b",
    " a b",
    "A b",
    "a\u00a0b",
]
TEXTS += ["long " * 50_000 + suffix for suffix in ("x", "y", "\nx")]
TEXTS += [f"text {n % 150}" for n in range(200)] + ["many\ncopies"] * 600


@pytest.mark.parametrize("hash_bits", [64, 1], ids=["whole hashes", "colliding hashes"])
def test_duplicate_groups_match_reference(spark, hash_bits):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, TEXTS), hash_bits=hash_bits
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_splits_only_buckets_over_capacity(spark):
    # Three hashes have the bit prefix 00, one has 01 and one has 1.
    loads = [(0 << 61, 4), (1 << 61, 4), ((1 << 61) + 1, 4), (2 << 61, 4), (-1, 4)]
    directory_df = build_hash_directory(
        create_df(spark, "hash long, load long", loads), capacity=10, owners=2
    )
    assert collect_sorted_rows(
        directory_df, "slot", "global_depth", "local_depth", "bucket", "owner"
    ) == [
        (0, 3, 3, 0, 0),
        (1, 3, 3, 1, 0),
        *[(slot, 3, 2, 2, 0) for slot in (2, 3)],
        *[(slot, 3, 1, 4, 1) for slot in (4, 5, 6, 7)],
    ]


def test_skewed_group_is_distributed_across_owners(spark, out):
    text = F.when(F.col("id") % 2 == 0, "copy").otherwise(F.col("id").cast("string"))
    docs_df = spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text"))
    result_df = find_exact_duplicates(docs_df, f"{out}/index")
    assert collect_sorted_rows(
        result_df.filter("group_size > 1 and kept"), "doc_id", "group_size"
    ) == [(0, 4000)]
    owner_counts_df = (
        spark.read.parquet(f"{out}/index/buckets").groupBy("owner").count()
    )
    assert max(count for _, count in owner_counts_df.collect()) < 0.35 * 8000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(None, "a  b"), (2, "a\nb"), (2, "a\nb"), (None, None)]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "kept"
    ) == [
        (None, None, True),
        (None, 2, False),
        (2, 2, False),
        (2, 2, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(deduped_df.collect()) == Counter(docs_df.collect()[2:])
    assert drop_exact_duplicates(docs_df.limit(0)).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    result_df = exact_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert Counter(collect_sorted_rows(result_df)) == query_corpus_rows(
        data_root / "sf0.01", EXACT_DUPLICATE_GROUPS
    )
