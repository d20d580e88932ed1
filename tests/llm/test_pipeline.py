"""Tests for each stage of the corpus pipeline. All texts and addresses are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from pullscribe.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from pullscribe.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    query_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, out):
    rng = Random(0)
    texts = {n: generate_prose(rng, 30) for n in range(60)}
    texts |= {
        100: "!! ".join(texts[0].upper().split() * 3),
        101: texts[1].replace(". ", ".\n\n"),
        102: texts[2] + " One more.",
        103: generate_prose(rng, 30) + " Write to someone@example.org today.",
        104: generate_prose(rng, 3000),
        105: None,
        106: "",
        None: generate_prose(rng, 30),
    }
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [*texts.items(), (3, texts[3])])
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", F.lit(None).cast("bigint"))
    )
    create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(40)]).write.parquet(
        f"{out}/labels.parquet"
    )

    dropped_ids = {
        "quality": {100},
        "exact_dedup": {101, 106},
        "near_dedup": {102},
        "pii": set(),
    }
    remaining_ids, (*cleaning_stages, (_, pack)) = set(texts), corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, out), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, remaining_ids = result_df, remaining_ids - dropped_ids[name]
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids

    final_rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    assert len(final_rows) == len(remaining_ids)
    changed_rows = [
        (doc_id, n_chars)
        for doc_id, text, n_chars in final_rows
        if text != texts[doc_id]
    ]
    assert changed_rows == [(103, len(texts[103]))]
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(pack(spark, docs_df, out), "doc_id")
    } == remaining_ids


def test_packs_sample_corpus_without_gaps_duplicates_or_low_quality_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.001"
    packed_df = corpus_pipeline.run_pipeline(spark, str(data_dir))
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    packed_ids = {doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")}
    groups = {
        doc_id: group
        for doc_id, _, group in query_corpus_rows(data_dir, NEAR_DUPLICATE_GROUPS)
    }
    labels = dict(
        list(query_corpus_rows(data_dir, "SELECT doc_id, quality FROM labels"))
    )
    assert len({groups[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert all(labels.get(doc_id, 1) for doc_id in packed_ids)
    assert {groups[doc_id] for doc_id in labels if labels[doc_id]} <= {
        groups[doc_id] for doc_id in packed_ids
    }


def test_empty_corpus_produces_no_sequences(spark, out):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{out}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{out}/labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, out).isEmpty()
