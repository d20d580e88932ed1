"""Input loaders shared by several named queries."""

from pyspark.sql import DataFrame, SparkSession

from pullscribe.operators.outcomes import resolve_requests
from pullscribe.sources.tables import load_table


def load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests in ``data_dir`` with their lookup key, subject ID and error code."""
    requests_df = load_table(spark, data_dir, "comment_requests")
    return resolve_requests(requests_df, load_table(spark, data_dir, "pull_requests"))
