"""Helpers for small test corpora. All texts are synthetic."""

from collections import Counter
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """row hash bytes size set_id group kept keep_id ids score key kind number list
    cell log_weight position copy n_entities component_id host rule verdict part parts
    id digest start end open lone bucket code error to_pivots n form near shard node name
    a.b""".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those used by an operator."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )


def words(rng: Random, count: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    """Generate random sentences from a fixed vocabulary."""
    vocabulary = words(Random(0), 300)
    sentences = (
        rng.choices(vocabulary, k=rng.randint(4, 14)) for _ in range(num_sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def query_corpus_rows(data_dir: Path, sql: str) -> Counter:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'"
            )
        return Counter(connection.sql(sql).fetchall())
