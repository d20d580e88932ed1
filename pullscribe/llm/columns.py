"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_one_of(text: Column, choices: Sequence[str]) -> Column:
    """Check whether ``text`` is in ``choices``, none of which may contain ``|``.

    Avoids ``isin``, which makes a JVM call for each value.
    """
    return F.array_contains(F.split(F.lit("|".join(choices)), r"\|"), text)


def is_finite(vector: Column) -> Column:
    """Check whether all elements of a vector are finite. Returns null for a null vector."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash columns to a uniform value strictly between 0 and 1, stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) + 0.5) / 2**52
