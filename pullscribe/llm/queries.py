"""Queries that run the corpus operators with production parameters on a data directory's tables."""

from warnings import warn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pullscribe.llm.bpe import (
    PACKED_ID_DTYPE,
    BpeTokenizer,
    decode_documents,
    encode_documents,
    get_vocabulary_path,
)
from pullscribe.llm.chat import ChatFormat
from pullscribe.llm.chat_audit import audit_conversations
from pullscribe.llm.exact_dedup import find_exact_duplicates
from pullscribe.llm.importance import ImportanceModel, sample_target_documents, resample
from pullscribe.llm.jaccard import jaccard_components
from pullscribe.llm.language import LanguageModel
from pullscribe.llm.neighbours import find_nearest_neighbours
from pullscribe.llm.packing import chunk_documents, pack_chunks
from pullscribe.llm.repeats import remove_repeated_substrings
from pullscribe.llm.spelling import group_spelling_variants, extract_words
from pullscribe.llm.surrogates import replace_personal_data
from pullscribe.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from pullscribe.llm.vector_codes import quantise_embeddings, with_label_errors
from pullscribe.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"
URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
]
# Spark config for the pseudonymisation key. The default is public and only suitable for testing.
SURROGATE_KEY_SETTING = "spark.pullscribe.surrogates.secret"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured pseudonymisation key, or warn and fall back to the public default."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warn(
            f"{SURROGATE_KEY_SETTING} is not set: anyone can test guesses against the surrogates"
        )
    return key or "trial"


def fit_quality_model(documents: DataFrame, data_dir: str) -> ImportanceModel:
    """Fit an importance model that targets the documents labelled as high quality."""
    labels = load(documents.sparkSession, data_dir, "labels")
    return ImportanceModel.fit(documents, sample_target_documents(documents, labels))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of token ids."""
    chunks = chunk_documents(
        documents, BpeTokenizer(get_vocabulary_path(WORD_VOCABULARY))
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 75% on five-word shingles."""
    return jaccard_components(load(spark, data_dir, "documents"))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return build_packing_manifest(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of documents ``held_out`` from training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageModel.fit(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, get_surrogate_key(spark))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    documents = load(spark, data_dir, "documents")
    return resample(documents, fit_quality_model(documents, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbours per vector whose id is divisible by 50, and report recall."""
    embeddings = load(spark, data_dir, "embeddings")
    neighbours, recall = find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0)
    )
    return neighbours.withColumn("sampled_recall", F.lit(recall))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to its host's links."""
    return classify_urls(load(spark, data_dir, "pages"), URL_RULES)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its whitespace-normalised text."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = BpeTokenizer(get_vocabulary_path(WORD_VOCABULARY))
    encoded_df = encode_documents(
        load(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return decode_documents(encoded_df, tokenizer).select(
        "doc_id",
        (F.length("ids") / PACKED_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each conversation's turns and masked text, as parsed from the formatted output."""
    chat_format = ChatFormat(get_vocabulary_path(CHAT_VOCABULARY))
    return audit_conversations(
        chat_format.format(load(spark, data_dir, "conversations")), chat_format
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to four bytes, with per-vector and per-label errors and a codebook hash."""
    quantised_df, codebooks = quantise_embeddings(load(spark, data_dir, "embeddings"))
    return with_label_errors(quantised_df).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to its more common, canonical spelling."""
    return group_spelling_variants(extract_words(load(spark, data_dir, "documents")))
