"""Check that each named query with an exact result matches its DuckDB reference SQL."""

import pytest

from pullscribe.plans import (
    annotation,
    annotation_sql,
    comments,
    comments_sql,
    exchange,
    exchange_sql,
    replays,
    replays_sql,
    reports,
    reports_sql,
    snapshots,
    snapshots_sql,
)
from pullscribe.plans.catalog import NAMED_QUERIES
from pullscribe.session import session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_data_folder

SQL_BY_QUERY = {
    exchange.read_requests: exchange_sql.TYPED_REQUESTS,
    annotation.split_repository: annotation_sql.SPLIT_SLUGS,
    annotation.parse_pull_number: annotation_sql.PULL_NUMBERS,
    annotation.bind_body: annotation_sql.BODIES_WITH_DEFAULT,
    annotation.validate_requests: annotation_sql.VALIDATED_REQUESTS,
    annotation.resolve_subjects: annotation_sql.SUBJECTS,
    annotation.annotate: annotation_sql.OUTCOMES,
    annotation.request_failures: annotation_sql.FAILURES,
    annotation.annotate_requests: annotation_sql.OUTCOMES,
    annotation.annotate_fixed_comment: annotation_sql.FIXED_COMMENT_STATUSES,
    annotation.annotate_request_files: annotation_sql.OUTCOMES_FROM_LINES,
    annotation.annotate_from_lookups: annotation_sql.OUTCOMES_FROM_LOOKUPS,
    annotation.annotate_daily_resume: annotation_sql.COUNTS_BY_DAY,
    annotation.annotate_as_of_request: annotation_sql.RESOLVED_AS_OF_REQUEST,
    annotation.resubmit_not_found: annotation_sql.RETRIED_OUTCOMES,
    exchange.load_request_lines: exchange_sql.PARSED_LINES,
    exchange.export_post_payloads: exchange_sql.POST_PAYLOADS,
    exchange.extract_subject_ids: exchange_sql.LOGGED_SUBJECT_IDS,
    exchange.comment_receipts: exchange_sql.RECEIPTS,
    exchange.load_logged_receipts: exchange_sql.PARSED_POST_RESPONSES,
    exchange.lookup_drift: exchange_sql.LOOKUP_DRIFT,
    exchange.reconcile_posts: exchange_sql.RUN_TRACES,
    exchange.snapshot_patches: exchange_sql.SNAPSHOT_PATCHES,
    exchange.snapshot_aliases: exchange_sql.KEY_ALIASES,
    exchange.posts_to_resend: exchange_sql.RETRYABLE_COMMENTS,
    snapshots.check_lookup_keys: snapshots_sql.INVALID_KEYS,
    snapshots.snapshot_diff: snapshots_sql.SNAPSHOT_DIFFERENCES,
    snapshots.refresh_pull_requests: snapshots_sql.REFRESHED_SNAPSHOT,
    snapshots.adopt_listing: snapshots_sql.RECONCILED_SNAPSHOT,
    snapshots.pull_request_history: snapshots_sql.KEY_HISTORY,
    snapshots.resolve_repository_moves: snapshots_sql.CURRENT_NAMES,
    snapshots.recover_moved_requests: snapshots_sql.REDIRECTED_REQUESTS,
    comments.append_comments: comments_sql.COMMENTS_AFTER_APPEND,
    comments.run_receipts: annotation_sql.RUN_RECEIPTS,
    comments.append_unseen_comments: comments_sql.UNSEEN_COMMENTS,
    comments.compact_comments: comments_sql.COMPACTED_COMMENTS,
    comments.purge_orphan_comments: comments_sql.ORPHANED_SUBJECTS,
    comments.throttle_comments: comments_sql.THROTTLED_REQUESTS,
    comments.repeated_comments: comments_sql.DUPLICATE_TEXTS,
    comments.comment_threads: comments_sql.THREADS,
    comments.comment_coverage: comments_sql.REPOSITORY_COVERAGE,
    reports.outcome_rollup: reports_sql.OUTCOME_ROLLUP,
    reports.busiest_pull_requests: reports_sql.BUSIEST_PULL_REQUESTS,
    reports.misdirected_comments: reports_sql.MISDIRECTED_COMMENTS,
    reports.diagnose_not_found: reports_sql.DIAGNOSED_LOOKUP_MISSES,
    reports.failure_streaks: reports_sql.FAILURE_STREAKS,
    reports.api_call_peaks: reports_sql.CALL_PEAKS,
    reports.request_volume_spikes: reports_sql.VOLUME_SPIKES,
    replays.annotate_stream: annotation_sql.OUTCOMES,
    replays.annotate_stream_with_changes: annotation_sql.RESOLVED_AS_OF_REQUEST,
    replays.stream_refresh_pull_requests: snapshots_sql.REFRESHED_SNAPSHOT,
    replays.stream_drop_redeliveries: replays_sql.DEDUPLICATED_REQUESTS,
    replays.stream_match_lookups: replays_sql.MATCHED_LOOKUPS,
    replays.stream_request_bursts: replays_sql.REQUEST_BURSTS,
    replays.stream_hourly_outcomes: replays_sql.HOURLY_OUTCOMES,
    replays.stream_failure_alerts: replays_sql.FAILURE_ALERTS,
    replays.stream_latest_comments: replays_sql.LATEST_COMMENTS,
}

parametrize_exact_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@parametrize_exact_queries
def test_matches_reference_sql_on_sample_tables(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@parametrize_exact_queries
def test_matches_reference_sql_on_edge_cases_with_shuffle_joins(
    spark, awkward_dir, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert NAMED_QUERIES[name](spark, empty_dir).collect() == []
