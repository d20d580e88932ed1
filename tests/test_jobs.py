"""Tests for batch job output, including recovery from interrupted runs and behavior on reruns."""

import json
from datetime import date
from pathlib import Path

import pytest

from pullscribe import RepeatedKeyError, read_comments, read_snapshot
from pullscribe.jobs import annotation, comments, daily, exchange, retries, snapshots
from pullscribe.schemas import (
    CHANGES,
    COMMENTS,
    PULL_REQUESTS,
    REQUEST_LINES,
    REQUESTS,
    RESPONSES,
)
from pullscribe.sources.upserts import UpsertTable
from tests.support import (
    START,
    Stop,
    at,
    make_change_row,
    append_parquet_file,
    read_files_recursively,
    request,
    collect_sorted_rows,
    stop,
)

VALID_LINE = json.dumps(
    {
        "request_id": 1,
        "repository": "a/b",
        "ref": "//1",
        "requested_at": at(0.000001).isoformat(),
    }
)
# Synthetic invalid lines, mapped to their expected reject reasons.
INVALID_LINES = {
    "": "blank",
    VALID_LINE[:-1]: "malformed",
    '{"request_id":"x"}': "bad_id",
}


@pytest.fixture
def snapshot(out):
    return append_parquet_file(
        f"{out}/snapshot", PULL_REQUESTS, [("a", "b", 1, "S1"), ("a", "b", 2, "S2")]
    )


@pytest.fixture
def requests(out):
    rows = [
        request(1, body="hi"),
        request(2, number=2),
        request(3, number=3),
        request(4, None),
    ]
    return append_parquet_file(f"{out}/requests", REQUESTS, rows)


def read_parquet_rows(spark, path: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(spark.read.parquet(path), *columns)


class TestAnnotation:
    def test_writes_each_request_once_per_run(self, spark, out, requests, snapshot):
        paths = requests, snapshot, f"{out}/comments", f"{out}/failures"
        result = annotation.annotate_batch(spark, *paths, default="Hello")
        assert (result.posted, result.failed, result.ok) == (2, 2, False)
        posted = read_parquet_rows(spark, f"{out}/comments")
        assert posted == [(1, "S1", "hi", START), (2, "S2", "Hello", START)]
        failures = read_parquet_rows(
            spark, f"{out}/failures", "request_id", "error_code"
        )
        assert failures == [(3, "not_found"), (4, "missing_repository")]
        annotation.annotate_batch(spark, *paths)
        assert read_parquet_rows(spark, f"{out}/comments", "request_id") == [
            (1,),
            (1,),
            (2,),
            (2,),
        ]

    def test_duplicate_lookup_key_raises_before_writing(
        self, spark, out, requests, snapshot
    ):
        append_parquet_file(snapshot, PULL_REQUESTS, [("a", "b", 1, "OTHER")])
        with pytest.raises(RepeatedKeyError, match="1 lookup key"):
            annotation.annotate_batch(
                spark, requests, snapshot, f"{out}/new/c", f"{out}/new/f"
            )
        assert not Path(out, "new").exists()

    def test_annotate_fixed_ignores_request_body(self, spark, out, requests, snapshot):
        result = annotation.annotate_fixed(
            spark, requests, snapshot, f"{out}/c", f"{out}/f"
        )
        assert not result.ok
        assert read_parquet_rows(spark, f"{out}/c", "body") == [("Some Comment",)] * 2

    def test_quarantines_invalid_lines_with_raw_text(self, spark, out, snapshot):
        input_dir = Path(out, "inbox")
        input_dir.mkdir()
        (input_dir / "day.jsonl").write_text(
            "\n".join([*INVALID_LINES, VALID_LINE + "\r", VALID_LINE])
        )
        annotation.annotate_files(
            spark, str(input_dir), snapshot, f"{out}/c", f"{out}/f", f"{out}/q"
        )
        assert (
            read_parquet_rows(spark, f"{out}/c")
            == [(1, "S1", "Some Comment", at(0.000001))] * 2
        )
        assert read_parquet_rows(spark, f"{out}/q") == sorted(
            ("day.jsonl", *item) for item in INVALID_LINES.items()
        )

    def test_malformed_lookup_response_fails_only_its_request(
        self, spark, out, requests
    ):
        response = '{"repository":{"pullRequest":{"id":"LIVE"}}}'
        log_rows = [
            (1, response, START),
            (1, response, START),
            (2, response[:-1], START),
            (4, response, START),
        ]
        lookups_path = append_parquet_file(f"{out}/lookups", RESPONSES, log_rows)
        annotation.annotate_logged(
            spark, requests, lookups_path, f"{out}/c", f"{out}/f"
        )
        assert read_parquet_rows(spark, f"{out}/c") == [(1, "LIVE", "hi", START)]
        failures = read_parquet_rows(spark, f"{out}/f", "request_id", "error_code")
        assert failures == [
            (2, "not_found"),
            (3, "no_response"),
            (4, "missing_repository"),
        ]


class TestDailyRuns:
    @pytest.fixture
    def run(self, spark, out, snapshot):
        rows = [
            request(1),
            request(2, time=at(days=1)),
            request(3, received=at(days=2)),
        ]
        paths = (
            append_parquet_file(f"{out}/in", REQUESTS, rows),
            snapshot,
            f"{out}/outcomes",
            f"{out}/days",
        )
        return lambda last_day=None: daily.annotate_daily(spark, *paths, last_day)

    def test_appends_late_requests_to_request_day_partition(self, spark, out, run):
        assert run(date(2025, 3, 10)) == [date(2025, 3, 9), date(2025, 3, 10)]
        first_partition = f"{out}/outcomes/request_day=2025-03-09"
        files_before = read_files_recursively(first_partition)
        assert run() == [date(2025, 3, 11)]
        assert read_parquet_rows(spark, first_partition, "request_id") == [(1,), (3,)]
        assert files_before.items() <= read_files_recursively(first_partition).items()

    def test_rerun_without_new_data_writes_nothing(self, out, run):
        run()
        files_before = read_files_recursively(out)
        assert run() == []
        assert read_files_recursively(out) == files_before

    def test_skips_processed_arrival_day_partitions(self, spark, out, snapshot):
        paths = f"{out}/by_day", snapshot, f"{out}/outcomes", f"{out}/days"
        first_partition = append_parquet_file(
            f"{out}/by_day/arrival_day=2025-03-09", REQUESTS, [request(1)]
        )
        daily.annotate_daily(spark, *paths)
        Path(first_partition, "unreadable.parquet").write_text(
            "A file damaged for the test."
        )
        append_parquet_file(
            f"{out}/by_day/arrival_day=2025-03-10",
            REQUESTS,
            [request(2, received=at(days=1))],
        )
        assert daily.annotate_daily(spark, *paths) == [date(2025, 3, 10)]
        assert read_parquet_rows(spark, f"{out}/outcomes", "request_id") == [(1,), (2,)]

    def test_crash_before_recording_progress_creates_no_duplicates(
        self, spark, out, run, monkeypatch
    ):
        original_append = daily.append_table

        def fail_on_progress_write(df, path, *partition_by):
            return (
                stop()
                if path.endswith("/days")
                else original_append(df, path, *partition_by)
            )

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(daily, "append_table", fail_on_progress_write)
            run(date(2025, 3, 10))
        assert read_parquet_rows(spark, f"{out}/outcomes", "request_id") == [(1,), (2,)]
        assert len(run()) == 3
        assert read_parquet_rows(spark, f"{out}/outcomes", "request_id") == [
            (1,),
            (2,),
            (3,),
        ]


class TestRetries:
    @pytest.fixture
    def tables(self, spark, out, requests, snapshot):
        paths = f"{out}/outcomes", f"{out}/comments"
        assert retries.first_attempt(spark, requests, snapshot, *paths) == 2
        return paths

    @pytest.fixture
    def newer(self, out):
        return append_parquet_file(
            f"{out}/newer", PULL_REQUESTS, [("a", "b", 1, "MOVED"), ("a", "b", 3, "S3")]
        )

    def test_retries_only_not_found_requests_until_resolved(
        self, spark, tables, snapshot, newer
    ):
        assert retries.retry_not_found(spark, snapshot, *tables, attempt=2) == 0
        assert retries.retry_not_found(spark, newer, *tables, attempt=3) == 1
        assert retries.retry_not_found(spark, newer, *tables, attempt=4) == 0
        outcomes_df = retries.get_attempts_table(spark, tables[0]).read()
        assert collect_sorted_rows(
            outcomes_df, "request_id", "subject_id", "attempts"
        ) == [
            (1, "S1", 1),
            (2, "S2", 1),
            (3, "S3", 3),
            (4, None, 1),
        ]

    def test_interrupted_retry_recovers_without_duplicates(
        self, spark, tables, newer, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(retries, "append_comments", stop)
            retries.retry_not_found(spark, newer, *tables)
        assert retries.retry_not_found(spark, newer, *tables) == 1
        assert retries.retry_not_found(spark, newer, *tables) == 0
        assert read_parquet_rows(spark, tables[1], "subject_id") == [
            ("S1",),
            ("S2",),
            ("S3",),
        ]


class TestCommentsTable:
    @pytest.fixture
    def table(self, out):
        rows = [(7, "S1", "hi", START)] * 2 + [
            (8, "S2", "hi", at(days=1)),
            (9, "GONE", "", START),
        ]
        return append_parquet_file(f"{out}/comments", COMMENTS, rows)

    def test_append_unseen_inserts_new_comments_once(
        self, spark, table, requests, snapshot
    ):
        inserted_df = comments.append_unseen(spark, requests, snapshot, table)
        assert comments.append_unseen(spark, requests, snapshot, table).count() == 0
        assert collect_sorted_rows(inserted_df) == [(2, "S2", "Some Comment", START)]
        assert read_parquet_rows(spark, table, "request_id") == [
            (2,),
            (7,),
            (7,),
            (8,),
            (9,),
        ]

    def test_compaction_writes_one_file_per_partition_and_can_be_rerun(
        self, spark, out, table, requests, snapshot
    ):
        assert comments.compact(spark, table, f"{out}/first") == 3
        partitions = [
            file.parent.name for file in sorted(Path(out, "first").rglob("*.parquet"))
        ]
        assert partitions == ["created_day=2025-03-09", "created_day=2025-03-10"]
        for _ in range(2):
            comments.append_batch(spark, requests, snapshot, f"{out}/first")
        comments.compact(spark, f"{out}/first", f"{out}/second")
        copy_counts = read_parquet_rows(spark, f"{out}/second", "request_id", "copies")
        assert copy_counts == [(1, 2), (2, 2), (7, 2), (8, 1), (9, 1)]

    def test_interrupted_purge_recovers_without_data_loss_or_duplicates(
        self, spark, out, table, snapshot, monkeypatch
    ):
        changes_path = append_parquet_file(
            f"{out}/changes", CHANGES, [make_change_row(1, None, START)]
        )
        files_before = read_files_recursively(table)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(comments, "append_table", stop)
            comments.purge_orphans(
                spark, table, snapshot, changes_path, f"{out}/purged"
            )
        assert not Path(out, "purged").exists()
        assert (
            comments.purge_orphans(
                spark, table, snapshot, changes_path, f"{out}/purged"
            )
            == 3
        )
        assert read_files_recursively(table) == files_before
        assert collect_sorted_rows(
            read_comments(spark, f"{out}/purged/comments"), "request_id"
        ) == [(8,)]
        archive_df = comments.read_archive(spark, f"{out}/purged")
        assert collect_sorted_rows(archive_df, *COMMENTS.names, "reason") == [
            (7, "S1", "hi", START, "withdrawn"),
            (7, "S1", "hi", START, "withdrawn"),
            (9, "GONE", "", START, "unknown"),
        ]


class TestSnapshots:
    def test_listing_validation_rejects_duplicate_keys(self, spark, out, snapshot):
        assert snapshots.check_listing(spark, snapshot, f"{out}/clean").ok
        append_parquet_file(snapshot, PULL_REQUESTS, [("a", "b", 1, "S1")])
        result = snapshots.check_listing(spark, snapshot, f"{out}/faulty")
        assert not result.ok
        assert collect_sorted_rows(result.report) == [("a", "b", 1, 2, 1, "repeated")]
        with pytest.raises(RepeatedKeyError):
            snapshots.start_snapshot(spark, snapshot, f"{out}/live")

    def test_refresh_is_atomic_and_idempotent(self, spark, out, snapshot, monkeypatch):
        live_path = f"{out}/live"
        quarantine_path = f"{out}/quarantine"
        invalid_change = ("a", "b", 2, None, START, 3, "upsert")
        change_rows = [
            make_change_row(1, None, at(5)),
            make_change_row(2, "S3", START, number=3),
            invalid_change,
            invalid_change,
        ]
        changes_path = append_parquet_file(f"{out}/changes", CHANGES, change_rows)
        with pytest.raises(FileNotFoundError):
            snapshots.refresh_snapshot(spark, changes_path, live_path, quarantine_path)
        snapshots.start_snapshot(spark, snapshot, live_path)
        pre_refresh_df = read_snapshot(spark, live_path)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(UpsertTable, "merge", stop)
            snapshots.refresh_snapshot(spark, changes_path, live_path, quarantine_path)
        assert collect_sorted_rows(read_snapshot(spark, live_path), "subject_id") == [
            ("S2",),
            ("S3",),
        ]

        assert (
            snapshots.refresh_snapshot(spark, changes_path, live_path, quarantine_path)
            == 0
        )
        stale_changes_path = append_parquet_file(
            f"{out}/stale", CHANGES, [make_change_row(4, "REVIVED", at(4))]
        )
        snapshots.refresh_snapshot(
            spark, stale_changes_path, live_path, quarantine_path
        )
        assert collect_sorted_rows(read_snapshot(spark, live_path), "subject_id") == [
            ("S2",),
            ("S3",),
        ]
        assert collect_sorted_rows(pre_refresh_df, "subject_id") == [("S1",), ("S2",)]
        assert read_parquet_rows(
            spark, quarantine_path, "change_id", "reject_reason"
        ) == [(3, "missing_subject")]


class TestExchange:
    def test_loads_valid_lines_and_quarantines_invalid_lines(self, spark, out):
        rows = [
            (n, "day.jsonl", text)
            for n, text in enumerate([*INVALID_LINES, VALID_LINE])
        ]
        lines_path = append_parquet_file(f"{out}/lines", REQUEST_LINES, rows)
        exchange.load_lines(spark, lines_path, f"{out}/r", f"{out}/q")
        assert read_parquet_rows(spark, f"{out}/r", "request_id", "requested_at") == [
            (1, at(0.000001))
        ]
        assert read_parquet_rows(spark, f"{out}/q") == [
            (*row, INVALID_LINES[row[2]]) for row in rows[:-1]
        ]

    def test_exported_payloads_round_trip_through_json(self, spark, out, snapshot):
        bodies = ["", "  ", 'a "b" \\ c\r\n\t\x00\u2028😀', "null", "é" * 150_000]
        rows = [request(n, body=body) for n, body in enumerate(bodies)] + [
            request(9, number=9)
        ]
        requests_path = append_parquet_file(f"{out}/requests", REQUESTS, rows)
        exchange.export_payloads(spark, requests_path, snapshot, f"{out}/box")
        raw_json = b"".join(
            file.read_bytes() for file in Path(out, "box").glob("*.json")
        )
        exported = sorted(
            map(json.loads, raw_json.splitlines()),
            key=lambda record: record["request_id"],
        )
        assert exported == [
            {"request_id": n, "payload": {"subjectId": "S1", "body": body}}
            for n, body in enumerate(bodies)
        ]
        reloaded = collect_sorted_rows(
            exchange.read_payloads(spark, f"{out}/box"), "request_id", "body"
        )
        assert reloaded == list(enumerate(bodies))

    def test_loads_only_complete_receipts_as_comments(self, spark, out):
        node = {"createdAt": "2025-03-09T01:50:00Z", "body": ""}
        complete_receipt = json.dumps(
            {"commentEdge": {"node": node}, "subject": {"id": "S1"}}
        )
        # Synthetic responses: complete and incomplete receipts, an error page and an API error.
        responses = [
            complete_receipt,
            '{"subject":{"id":"S2"}}',
            "<html>",
            '{"errors":[{}]}',
        ]
        rows = [(n, text, START) for n, text in enumerate(responses)]
        log_path = append_parquet_file(f"{out}/log", RESPONSES, rows * 2)
        exchange.load_receipts(spark, log_path, f"{out}/c", f"{out}/q")
        assert read_parquet_rows(spark, f"{out}/c") == [(0, "S1", "", START)]
        quarantined = read_parquet_rows(spark, f"{out}/q", "request_id", "response")
        assert quarantined == [(1, responses[1]), (2, "<html>")]
