"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pullscribe.session import session_settings
from pullscribe.sources.folders import get_filesystem_and_path

_CACHE_SETTINGS = {
    # Compression is not worth its cost for a cache that is read only a few times.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small cached results, which otherwise keep and write every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Shuffle files are not reused after materialization, so Spark can delete them immediately.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pullscribe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_dir(spark)}/pullscribe/{label}-{uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit.

    DataFrames built in the block may read those directories, so write them out before it exits.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate its lineage.

    Unlike an RDD checkpoint, Parquet supports downstream column pruning and gives the planner
    accurate size statistics.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, label))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    spark = df.sparkSession
    with session_settings(spark, _MATERIALIZE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within a ``with`` block. Lost cache blocks are recomputed."""
    with session_settings(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
        try:
            yield df
        finally:
            df.unpersist()
