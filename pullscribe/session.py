"""SparkSession creation and tuned configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection compares compressed sizes, and hot-key rows compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 shuffle partitions, map tasks report only an average size for blocks under
    # 100 MB, which hides hot keys from skew detection. Record skewed block sizes accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # If all snapshot partitions are below this size, a shuffled hash join avoids sorting requests.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Micro-batches reuse the same plans; the default 100-class codegen cache forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream has its own session, so artifact isolation would recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pullscribe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
