"""Plain Parquet and JSON Lines tables, always read with an explicit schema."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pullscribe import schemas
from pullscribe.sources.folders import exists

# Options per request file format. Spark writes JSON timestamps with millisecond precision by
# default. CSV is not supported because an empty body would become the default text.
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def _get_format_options(
    options_by_format: dict[str, dict[str, str]], format: str
) -> dict[str, str]:
    if format not in options_by_format:
        raise ValueError(
            f"format must be one of {sorted(options_by_format)}, not {format!r}"
        )
    return options_by_format[format]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or directory."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist yet."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def append_table(rows: DataFrame, path: str, *partition_by: str) -> int:
    """Append to a Parquet table and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path under ``data_dir`` for a table in :data:`pullscribe.schemas.TABLES`."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_requests(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read typed requests from Parquet or well-formed JSON Lines.

    A malformed JSON line fails the read. Use :func:`read_request_files` for raw input files.
    """
    options = _get_format_options(_READ_OPTIONS, format)
    return spark.read.load(path, format, schemas.REQUESTS, **options).select(
        schemas.REQUESTS.names
    )


def write_requests(requests: DataFrame, path: str, format: str = "parquet") -> None:
    """Append requests to ``path`` so they round-trip losslessly through :func:`read_requests`."""
    requests.write.save(
        path, format, "append", **_get_format_options(_WRITE_OPTIONS, format)
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON Lines files as one row per line with its file name, including blank lines."""
    schema = schemas.build_schema(raw_line=schemas.STRING)
    lines = spark.read.schema(schema).text(path, lineSep="\n")
    return lines.select("_metadata.file_name", "raw_line")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory as a streaming file source."""
    options = {
        **_get_format_options(_READ_OPTIONS, format),
        "maxBytesPerTrigger": str(bytes_per_batch),
    }
    return spark.readStream.load(path, format, schema, **options)
