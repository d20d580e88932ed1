"""Strict JSON parsing that runs in the JVM.

``from_json`` and ``get_json_object`` are too permissive for corrupt logs: they accept single
quotes, ignore anything after the first value and coerce numbers to strings. The VARIANT
parser is strict and preserves JSON types, so this module only adds a check for trailing text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_json_object(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Parse ``source_col`` into the VARIANT ``target_col``; null unless exactly one JSON object.

    The text is parsed once, as the array ``[text, hash of text]``. The hash acts as a sentinel:
    it is the second element only if the text was a single complete value.

    For duplicate keys, the last value wins. Spark reads that behaviour from the session config
    at execution time, so the setting is enabled here and not restored.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    text = F.col(source_col)
    wrapped = F.col(target_col)
    sentinel = F.xxhash64(text)
    array_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    starts_with_brace = text.startswith("{") | text.rlike(r"^[ \t\r\n]++\{")
    parsed = F.when(starts_with_brace, F.try_parse_json(array_json))
    is_single_value = F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    return df.withColumn(target_col, parsed).withColumn(
        target_col, F.when(is_single_value, get_variant(wrapped, "$[0]"))
    )


def get_variant(document: Column, path: str) -> Column:
    """Return the VARIANT at a case-sensitive path: SQL null if absent, VARIANT null for ``null``."""
    return F.try_variant_get(document, path, "variant")


def get_string(document: Column, path: str) -> Column:
    """Return the decoded JSON string at a path, or null for any other JSON type."""
    # Every JSON value can be cast to a string, but only a JSON string can be cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def get_integer(document: Column, path: str) -> Column:
    """Return the 64-bit JSON integer at a path, or null for ``1.0``, ``1e3``, ``"1"``, etc."""
    is_integer = F.schema_of_variant(get_variant(document, path)) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, "bigint"))
