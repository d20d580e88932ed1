"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
materialized as Parquet. All but the last preserve the ``documents`` schema. See the operators for
how null, empty and very long texts and duplicate rows are handled. Extra columns pass through
regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.llm.exact_dedup import drop_exact_duplicates
from pullscribe.llm.importance import filter_resampled
from pullscribe.llm.jaccard import drop_near_duplicates
from pullscribe.llm.queries import (
    load,
    build_packing_manifest,
    fit_quality_model,
    get_surrogate_key,
)
from pullscribe.llm.surrogates import replace_personal_data
from pullscribe.sources.scratch import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled high quality in ``sf_dir``."""
    return filter_resampled(docs, fit_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` where the text changed."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_length = F.when(F.col("n_entities") > 0, F.length("text"))
        row = row.withField("n_chars", updated_length.otherwise(F.col("row.n_chars")))
    replaced = replace_personal_data(wrapped, get_surrogate_key(spark))
    return replaced.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each tokenized document a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", select_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
