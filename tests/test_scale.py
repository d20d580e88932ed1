"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from itertools import islice

import pytest
from pyspark.sql import functions as F

from pullscribe import annotate, annotate_stream
from pullscribe.operators.changes import apply_changes
from pullscribe.operators.comments import build_threads
from pullscribe.operators.keyed import look_up, prefilter_by_keys
from pullscribe.operators.outcomes import resolve_requests
from pullscribe.operators.reports import find_failure_streaks
from pullscribe.plans.catalog import NAMED_QUERIES
from pullscribe.schemas import CHANGES, LOOKUP_KEY
from pullscribe.session import session_settings
from pullscribe.sources.tables import stream_table
from tests.support import START, make_change_row, create_df, collect_sorted_rows

ROW_COUNT = 120_000


@pytest.fixture
def cluster(spark):
    """Yield the session with lowered thresholds so Spark treats the small test tables as large."""
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture
def pull_requests(cluster):
    return cluster.range(1, 5001).select(
        F.lit("a").alias("owner"),
        F.lit("b").alias("repo"),
        F.col("id").cast("int").alias("pull_number"),
        F.format_string("S%d", "id").alias("subject_id"),
    )


@pytest.fixture
def requests(cluster):
    """Return requests with the same timestamp, a third of which target one pull request."""
    pull_number = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000 + 1)
    return cluster.range(ROW_COUNT, numPartitions=24).select(
        F.col("id").alias("request_id"),
        F.lit("a/b").alias("repository"),
        F.format_string("refs/pull/%d/merge", pull_number).alias("ref"),
        F.md5(F.col("id").cast("string")).alias("body"),
        F.lit("2025-03-09").cast("timestamp_ntz").alias("requested_at"),
    )


def get_largest_task_share(df, column: str) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_splits_hot_key_across_partitions(requests, pull_requests):
    assert get_largest_task_share(annotate(requests, pull_requests), "subject_id") < 0.1


def test_lookup_splits_hot_key_when_snapshot_is_grouped_by_key(
    cluster, requests, pull_requests
):
    refreshed = apply_changes(
        pull_requests, create_df(cluster, CHANGES, [make_change_row(1, "NEW", START)])
    )
    assert get_largest_task_share(annotate(requests, refreshed), "subject_id") < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    # Three hot keys: one present in the lookup table, one missing from it, and null.
    bucket = F.col("id") % 4
    join_key = (
        F.when(bucket < 2, bucket).when(bucket == 2, F.col("id") % 999).alias("key")
    )
    skewed_df = cluster.range(ROW_COUNT, numPartitions=7).select("id", join_key)
    lookup_df = cluster.range(1, 500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted = look_up(skewed_df, lookup_df, ["key"], how)
    unsalted = skewed_df.join(lookup_df, "key", how)
    assert salted.toArrow().sort_by("id").equals(unsalted.toArrow().sort_by("id"))


def test_building_annotate_plan_triggers_no_spark_jobs(
    cluster, requests, pull_requests
):
    get_job_ids = cluster.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    annotate(requests, pull_requests)
    assert set(get_job_ids()) <= job_ids_before


def test_prefilter_keeps_required_keys_with_few_false_positives(cluster, pull_requests):
    required_df = pull_requests.filter("pull_number % 100 = 0")
    filtered_rows = set(
        collect_sorted_rows(prefilter_by_keys(pull_requests, required_df, LOOKUP_KEY))
    )
    assert (
        set(collect_sorted_rows(required_df)) <= filtered_rows
        and len(filtered_rows) < 55
    )


def test_annotate_stream_splits_hot_key(cluster, out, requests, pull_requests):
    requests.write.parquet(f"{out}/inbox")
    settings = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(cluster, settings):
        request_stream = stream_table(cluster, f"{out}/inbox", requests.schema)
        annotate_stream(
            request_stream, pull_requests, f"{out}/table", f"{out}/progress"
        ).awaitTermination()
    rows_per_file = (
        cluster.read.parquet(f"{out}/table").groupBy("_metadata.file_name").count()
    )
    assert rows_per_file.agg(
        F.sum("count"), F.max("count") < 0.1 * ROW_COUNT
    ).first() == (ROW_COUNT, True)


def test_long_thread_numbering_is_distributed_across_tasks(requests, pull_requests):
    threads = build_threads(annotate(requests, pull_requests), pull_requests)
    assert get_largest_task_share(threads, "thread_position") < 0.1
    hot_ids = [n for n in range(ROW_COUNT) if n % 3 == 0 or n % 5000 == 0]
    hot_thread = collect_sorted_rows(
        threads.filter("subject_id = 'S1'"), "thread_position", "request_id"
    )
    assert hot_thread == list(enumerate(hot_ids, 1))


@pytest.mark.parametrize(
    "step", [lambda resolved: resolved, find_failure_streaks], ids=["salted", "sliced"]
)
def test_results_are_unchanged_after_mid_query_shuffle_output_loss(
    cluster, requests, pull_requests, step
):
    sparse_snapshot = pull_requests.filter("pull_number % 10 = 0")
    result = step(resolve_requests(requests.drop("body"), sparse_snapshot))
    expected = set(
        step(
            resolve_requests(requests.drop("body"), F.broadcast(sparse_snapshot))
        ).collect()
    )

    row_iterator = result.toLocalIterator()
    rows = list(islice(row_iterator, len(expected) // 2))
    spark_env = cluster._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows += row_iterator
    assert len(rows) == len(expected) > 1000
    assert set(rows) == expected


@pytest.mark.parametrize(
    "name",
    [
        "request_failures",
        "outcome_rollup",
        "busiest_pull_requests",
        "diagnose_not_found",
        "failure_streaks",
        "api_call_peaks",
        "lookup_drift",
        "comment_coverage",
        "approx_hot_targets",
    ],
)
def test_reports_prune_body_and_avoid_cross_joins_and_python_udfs(
    spark, data_root, capsys, name
):
    plan = get_query_plan(
        NAMED_QUERIES[name](spark, str(data_root / "sf0.001")), capsys
    )
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schemas and not any("body" in schema for schema in read_schemas)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def count_shuffles_with_column(df, column: str, capsys) -> int:
    """Count the shuffles whose input contains the column, including those in subqueries."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_query_plan(df, capsys), re.MULTILINE
    )
    return sum(f"{column}#" in exchange for exchange in exchanges)


def test_annotate_shuffles_each_input_once(cluster, data_root, capsys):
    outcomes = NAMED_QUERIES["annotate"](cluster, str(data_root / "sf0.001"))
    assert [
        count_shuffles_with_column(outcomes, column, capsys)
        for column in ("body", "subject_id")
    ] == [1, 1]


def test_threads_shuffle_bodies_once_and_boundary_rows_twice(
    cluster, data_root, capsys
):
    threads = NAMED_QUERIES["comment_threads"](cluster, str(data_root / "sf0.001"))
    assert [
        count_shuffles_with_column(threads, column, capsys)
        for column in ("body", "owner")
    ] == [2, 1]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("failure_streaks", "request_id"),
        ("pull_request_history", "changed_at"),
        ("api_call_peaks", "step"),
    ],
)
def test_order_dependent_queries_shuffle_rows_once(
    cluster, data_root, capsys, name, column
):
    result = NAMED_QUERIES[name](cluster, str(data_root / "sf0.001"))
    assert count_shuffles_with_column(result, column, capsys) == 1


def test_plans_stay_small_with_twenty_thousand_partitions(spark, data_root, capsys):
    plan_sizes = []
    for num_partitions in ("4", "20000"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            threads = NAMED_QUERIES["comment_threads"](
                spark, str(data_root / "sf0.001")
            )
            plan_sizes.append(len(get_query_plan(threads, capsys)))
    assert plan_sizes[1] < 2 * plan_sizes[0]


def test_each_response_is_parsed_once(spark, data_root, capsys):
    plan = get_query_plan(
        NAMED_QUERIES["reconcile_posts"](spark, str(data_root / "sf0.001")), capsys
    )
    assert plan.count("parseJson") == 2
