"""Tests for streaming jobs with out-of-order data, small batches, restarts and batch replays."""

from collections.abc import Callable
from functools import partial
from random import Random
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from pullscribe import annotate, annotate_stream, read_snapshot
from pullscribe.plans import annotation_sql, replays_sql, snapshots_sql
from pullscribe.schemas import (
    CHANGES,
    OUTCOMES,
    PULL_REQUESTS,
    REQUEST_LINES,
    REQUESTS,
    TABLES,
)
from pullscribe.sources import upserts
from pullscribe.sources.snapshots import initialize_snapshot
from pullscribe.sources.tables import load_table, stream_table
from pullscribe.sources.upserts import UpsertTable
from pullscribe.streaming import bursts, changes, intake, lookups, monitors
from pullscribe.streaming.annotation import read_outcomes
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_matches_sql,
    at,
    make_change_row,
    append_parquet_file,
    create_df,
    request,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


class StreamingJobCase(NamedTuple):
    """Defines how to start a job on its streams and static tables, and its expected output."""

    streams: list[str]
    start: Callable
    read: Callable
    sql: str


JOB_CASES = {
    "resolve_with_changes": StreamingJobCase(
        ["comment_requests", "pull_request_changes"],
        lambda requests, change_feed, load, out: changes.resolve_with_changes(
            requests, change_feed, load("pull_requests"), out
        ),
        lambda spark, out: changes.get_resolutions_table(spark, out).read(),
        annotation_sql.RESOLVED_AS_OF_REQUEST,
    ),
    "maintain_snapshot": StreamingJobCase(
        ["pull_request_changes"],
        lambda change_feed, load, out: changes.maintain_snapshot(
            change_feed, out, f"{out}-quarantine"
        ),
        read_snapshot,
        snapshots_sql.REFRESHED_SNAPSHOT,
    ),
    "drop_redeliveries": StreamingJobCase(
        ["request_lines"],
        lambda lines, load, out: intake.drop_redeliveries(lines, out),
        lambda spark, out: intake.get_delivered_requests_table(spark, out).read(),
        replays_sql.DEDUPLICATED_REQUESTS,
    ),
    "match_lookups": StreamingJobCase(
        ["comment_requests", "lookup_responses"],
        lambda requests, responses, load, out: lookups.match_lookups(
            requests, responses, out
        ),
        lambda spark, out: lookups.get_matches_table(spark, out).read(),
        replays_sql.MATCHED_LOOKUPS,
    ),
    "group_bursts": StreamingJobCase(
        ["comment_requests"],
        lambda requests, load, out: bursts.group_bursts(requests, out),
        lambda spark, out: bursts.get_bursts_table(spark, out).read(),
        replays_sql.REQUEST_BURSTS,
    ),
    "count_hourly": StreamingJobCase(
        ["comment_requests"],
        lambda requests, load, out: monitors.count_hourly(
            annotate(requests, load("pull_requests")), out
        ),
        lambda spark, out: monitors.get_hourly_counts_table(spark, out).read(),
        replays_sql.HOURLY_OUTCOMES,
    ),
    "raise_alerts": StreamingJobCase(
        ["comment_requests"],
        lambda requests, load, out: monitors.raise_alerts(
            annotate(requests, load("pull_requests")), out
        ),
        monitors.read_alerts,
        replays_sql.FAILURE_ALERTS,
    ),
    "track_latest_comments": StreamingJobCase(
        ["comment_requests"],
        lambda requests, load, out: monitors.track_latest_comments(
            annotate(requests, load("pull_requests")), load("stored_comments"), out
        ),
        lambda spark, out: monitors.get_latest_comments_table(spark, out).read(),
        replays_sql.LATEST_COMMENTS,
    ),
}


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture
def pull_requests(spark):
    return create_df(spark, PULL_REQUESTS, [("a", "b", 1, "S1")])


@pytest.mark.parametrize("name", JOB_CASES)
def test_output_matches_sql_after_out_of_order_data_restarts_and_replay(
    spark, out, tables, data_dir, monkeypatch, name
):
    job = JOB_CASES[name]
    target_path = f"{out}/target"
    # With this setting, four batches leave each table with one compacted and one uncompacted part.
    monkeypatch.setattr(upserts, "MERGE_EVERY", 3)
    if name == "maintain_snapshot":
        initialize_snapshot(load_table(spark, data_dir, "pull_requests"), target_path)

    def write_input_batch(batch_index: int) -> None:
        for stream in job.streams:
            shuffled = Random(stream).sample(tables[stream], len(tables[stream]))
            append_parquet_file(
                f"{out}/{stream}", TABLES[stream], shuffled[batch_index::4]
            )

    def run_job() -> None:
        inputs = [
            stream_table(spark, f"{out}/{stream}", TABLES[stream], bytes_per_batch=1)
            for stream in job.streams
        ]
        job.start(
            *inputs, partial(load_table, spark, data_dir), target_path
        ).awaitTermination()

    def upsert_then_fail(*args, original_upsert=UpsertTable.upsert, **kwargs) -> None:
        original_upsert(*args, **kwargs)
        raise Stop

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_job()
    write_input_batch(2)
    write_input_batch(3)
    run_job()
    run_job()
    columns = run_sql(data_dir, job.sql).column_names
    assert_matches_sql(job.read(spark, target_path).select(columns), data_dir, job.sql)


def test_annotate_stream_resumes_without_data_loss_or_duplicates(
    spark, out, tables, data_dir
):
    rows = tables["comment_requests"]
    snapshot = load_table(spark, data_dir, "pull_requests")
    for batches, expected_count in (
        ([rows[:100], rows[100:300]], 300),
        ([rows[300:]], 500),
        ([], 500),
    ):
        for batch in batches:
            append_parquet_file(f"{out}/inbox", REQUESTS, batch)
        requests = stream_table(spark, f"{out}/inbox", REQUESTS, bytes_per_batch=1)
        annotate_stream(
            requests, snapshot, f"{out}/outcomes", f"{out}/progress"
        ).awaitTermination()
        assert read_outcomes(spark, f"{out}/outcomes").count() == expected_count
    outcomes = read_outcomes(spark, f"{out}/outcomes").select(OUTCOMES.names)
    assert_matches_sql(outcomes, data_dir, annotation_sql.OUTCOMES)


def create_input_stream(spark, input_dir: str, schema, rows):
    return stream_table(spark, append_parquet_file(input_dir, schema, rows), schema)


def test_late_successes_update_and_retract_alerts(spark, out, pull_requests):
    def run_and_collect_alerts(rows):
        outcomes = annotate(
            create_input_stream(spark, f"{out}/inbox", REQUESTS, rows), pull_requests
        )
        monitors.raise_alerts(outcomes, f"{out}/alerts").awaitTermination()
        return collect_sorted_rows(
            monitors.read_alerts(spark, f"{out}/alerts"), "period_start", "requests"
        )

    midnight = -6600
    failures = [request(n, number=9, time=at(midnight)) for n in range(5)]
    assert run_and_collect_alerts(failures) == [
        (at(midnight - offset), 5) for offset in (1200, 600, 0)
    ]
    earlier_times = [at(midnight - offset) for offset in (1, 1, 601, 601, 601)]
    late_successes = [request(n, time=time) for n, time in enumerate(earlier_times, 10)]
    assert run_and_collect_alerts(late_successes) == [
        (at(midnight - 600), 7),
        (at(midnight), 5),
    ]


def test_late_request_merges_two_bursts(spark, out):
    def run_and_collect_bursts(rows):
        requests = create_input_stream(spark, f"{out}/inbox", REQUESTS, rows)
        bursts.group_bursts(requests, f"{out}/bursts").awaitTermination()
        return [
            row[2:]
            for row in collect_sorted_rows(
                bursts.get_bursts_table(spark, f"{out}/bursts").read()
            )
        ]

    initial_requests = [request(1, time=at(0)), request(2, time=at(1200))]
    assert run_and_collect_bursts(initial_requests) == [
        (at(0), at(0), 1, 1),
        (at(1200), at(1200), 1, 2),
    ]
    assert run_and_collect_bursts([request(3, time=at(600))]) == [
        (at(0), at(1200), 3, 2)
    ]


def test_query_stays_active_with_trigger_interval(spark, out):
    requests = create_input_stream(spark, f"{out}/inbox", REQUESTS, [request(1)])
    query = bursts.group_bursts(requests, f"{out}/bursts", interval="100 milliseconds")
    try:
        query.processAllAvailable()
        create_df(spark, REQUESTS, [request(2)]).write.mode("append").parquet(
            f"{out}/inbox"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        bursts.get_bursts_table(spark, f"{out}/bursts").read(), "requests"
    ) == [(2,)]


def test_late_change_updates_only_requests_at_or_after_its_event_time(
    spark, out, pull_requests
):
    def run_and_collect_outcomes(new_requests, new_changes):
        requests = create_input_stream(spark, f"{out}/requests", REQUESTS, new_requests)
        change_feed = create_input_stream(spark, f"{out}/changes", CHANGES, new_changes)
        changes.resolve_with_changes(
            requests, change_feed, pull_requests, f"{out}/job"
        ).awaitTermination()
        outcomes = changes.get_resolutions_table(spark, f"{out}/job").read()
        return collect_sorted_rows(
            outcomes, "request_id", "subject_id", "error_code", "revision"
        )

    initial_outcomes = run_and_collect_outcomes(
        [request(n, time=at(n)) for n in (1, 2, 3)], []
    )
    assert initial_outcomes == [(n, "S1", None, 0) for n in (1, 2, 3)]
    updated_outcomes = run_and_collect_outcomes(
        [], [make_change_row(1, None, at(2)), make_change_row(2, "NEW", at(3))]
    )
    assert updated_outcomes == [
        (1, "S1", None, 0),
        (2, None, "not_found", 1),
        (3, "NEW", None, 1),
    ]


def test_late_change_does_not_undo_delete_and_invalid_change_is_quarantined_once(
    spark, out, pull_requests
):
    initialize_snapshot(pull_requests, f"{out}/live")
    invalid_change = ("a", "b", 1, "S1", at(9), 3, "locked")
    for rows in (
        [make_change_row(1, None, at(5)), invalid_change],
        [make_change_row(2, "OLD", at(4)), invalid_change],
    ):
        change_feed = create_input_stream(spark, f"{out}/inbox", CHANGES, rows)
        changes.maintain_snapshot(
            change_feed, f"{out}/live", f"{out}/quarantine"
        ).awaitTermination()
        assert read_snapshot(spark, f"{out}/live").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "reject_reason"
    ) == [("unknown_kind",)]


def test_each_rejected_line_is_quarantined_once(spark, out):
    # Synthetic invalid input lines.
    malformed_line = (1, "a.jsonl", "{")
    blank_line = (2, "a.jsonl", "")
    for rows in ([malformed_line], [malformed_line, blank_line], []):
        lines = create_input_stream(spark, f"{out}/inbox", REQUEST_LINES, rows)
        intake.drop_redeliveries(lines, f"{out}/job").awaitTermination()
    quarantine = intake.get_rejected_lines_table(spark, f"{out}/job").read()
    assert collect_sorted_rows(quarantine) == [
        (*malformed_line, "malformed"),
        (*blank_line, "blank"),
    ]
