"""Helpers that build small tables and compare results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pullscribe import schemas

# Ten minutes before the daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 9, 1, 50)

# These only take effect at startup, so every fixture that may create the session must pass them.
SPARK_STARTUP_CONFIG = {
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
    # Stage metrics are read from the status store. Once that is full, Spark evicts skipped
    # stages first, regardless of their age.
    "spark.ui.retainedStages": "100000",
}


class Stop(Exception):
    """Simulates a job being killed at the point where this is raised."""


def stop(*args, **kwargs):
    raise Stop


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, seconds=seconds)


def request(
    request_id, repository="a/b", number=1, body=None, time=START, received=None
):
    """Build a request row. ``number`` is either a pull request number or a full ref."""
    ref = f"refs/pull/{number}/merge" if isinstance(number, int) else number
    return request_id, repository, ref, body, time, received or time


def make_change_row(change_id, subject_id, time, number=1):
    """Build a change row for repository a/b: an upsert, or a delete if there is no subject ID."""
    return (
        "a",
        "b",
        number,
        subject_id,
        time,
        change_id,
        "upsert" if subject_id else "delete",
    )


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(directory: str, schema: StructType, rows) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), f"{directory}/{uuid4().hex}.parquet")
    return directory


def write_data_folder(data_dir, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(f"{data_dir}/{name}.parquet", schema, file_rows)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's Spark metrics on exit.

    The keys are ``jobs``, ``rows_read``, ``shuffled_rows`` and ``shuffled_bytes``.
    """
    context, metrics = spark._jsc.sc(), Counter()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    metrics["jobs"] = scheduler.nextJobId() - first_job_id
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["rows_read"] += stage.inputRecords()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()


def read_files_recursively(directory: str) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the SQL result's columns, types and rows, including duplicates."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).replace(" not null", ""))
            for field in table.schema
        ]

    def get_row_counts(table: pa.Table) -> Counter:
        return Counter(repr(row) for row in table.to_pylist())

    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert get_column_types(actual) == get_column_types(expected)
    extra = get_row_counts(actual) - get_row_counts(expected)
    missing = get_row_counts(expected) - get_row_counts(actual)
    assert (list(extra)[:5], list(missing)[:5]) == ([], [])
