"""Run the annotation job on a stream of requests against a static snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pullscribe.operators.outcomes import annotate
from pullscribe.operators.requests import DEFAULT_BODY, add_lookup_keys
from pullscribe.schemas import STORED_OUTCOMES
from pullscribe.sources.by_key import fetch_by_keys
from pullscribe.sources.folders import exists, make_folder, publish
from pullscribe.sources.scratch import scratch_scope
from pullscribe.sources.snapshots import ensure_indexed
from pullscribe.sources.tables import read_table, stream_table
from pullscribe.streaming.batches import configure_trigger


def annotate_stream(
    requests: DataFrame,
    pull_requests: DataFrame,
    path: str,
    checkpoint: str,
    default: str = DEFAULT_BODY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one outcome per incoming request to a Parquet table, exactly once.

    Comments and failures are both derived from this table, via ``successes`` and
    ``request_failures``, so they stay consistent. Each micro-batch is committed atomically as a
    directory named after its batch ID, so the table is tied to this stream and its checkpoint.

    Each micro-batch detects its own hot keys and reads about one snapshot page per key. Pass a
    snapshot built by ``index_snapshot`` to avoid writing a new indexed copy on every start.
    """
    spark = requests.sparkSession
    snapshot = ensure_indexed(pull_requests)
    make_folder(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{path}/batch={batch_id}"
        if not exists(spark, batch_path):
            with scratch_scope(spark), publish(spark, batch_path) as staging_path:
                lookup_df = fetch_by_keys(snapshot, add_lookup_keys(batch_df))
                annotate(batch_df, lookup_df, default).write.parquet(staging_path)

    return configure_trigger(
        requests.writeStream.foreachBatch(process_batch), checkpoint, interval
    ).start()


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the outcomes committed by :func:`annotate_stream`."""
    return read_table(spark, path, STORED_OUTCOMES)


def follow_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Stream the committed outcomes, so that multiple monitors can share one lookup."""
    return stream_table(spark, f"{path}/batch=*", STORED_OUTCOMES).select(
        STORED_OUTCOMES.names
    )
