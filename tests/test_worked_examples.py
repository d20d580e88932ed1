"""Test report and audit queries on small datasets against hand-computed expected results.

Every status, cause and boundary condition has both a positive and a negative case. The logged
responses are synthetic test data.
"""

import json
from datetime import date

import pytest

from pullscribe.plans.catalog import NAMED_QUERIES
from tests.support import (
    at,
    make_change_row,
    request,
    collect_sorted_rows,
    write_data_folder,
)

ONE_MICROSECOND = 1e-6
SNAPSHOT = [("a", "b", 1, "S1"), ("a", "b", 5, "S5")]


@pytest.fixture
def result_of(spark, out):
    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_data_folder(
            f"{out}/{query_name}", {"pull_requests": SNAPSHOT, **tables}
        )
        return collect_sorted_rows(NAMED_QUERIES[query_name](spark, data_dir))

    return run_query


def make_lookup_response(request_id, subject_id, response_time=at()):
    return (
        request_id,
        json.dumps({"repository": {"pullRequest": {"id": subject_id}}}),
        response_time,
    )


def receipt(request_id, subject_id, body):
    payload = {"commentEdge": {"node": {"body": body}}, "subject": {"id": subject_id}}
    return request_id, json.dumps(payload), at()


def make_error_response(request_id, error_type="TOO_FAST"):
    return request_id, json.dumps({"errors": [{"type": error_type}]}), at()


class TestAudits:
    ASKED = {
        1: ("a/b", 1, "S1"),
        2: ("A/B", 1, "S1"),
        3: ("a/b", 7, "S7"),
        4: ("a/former", 7, "S7"),
        5: ("a/former", 7, "S7"),
        6: ("a/b", 5, "OLDER"),
        7: ("a/b", 5, "NEWER"),
        8: ("a/b", 5, None),
    }
    LOGS = {
        "comment_requests": [
            request(n, slug, number) for n, (slug, number, _) in ASKED.items()
        ],
        "lookup_responses": [
            make_lookup_response(n, subject_id, at(n))
            for n, (*_, subject_id) in ASKED.items()
        ]
        * 2,
    }

    def test_applying_patches_keeps_keys_and_subject_ids_unique(self, result_of):
        patches = result_of("snapshot_patches", **self.LOGS)
        assert patches == [
            ("a", "b", 5, "NEWER", "S5", at(7)),
            ("a", "b", 7, "S7", None, at(3)),
        ]
        patched_snapshot = {row[:3]: row[3] for row in SNAPSHOT + patches}
        assert len(set(patched_snapshot.values())) == len(patched_snapshot) == 3

    def test_reports_alternate_subject_keys_as_aliases(self, result_of):
        assert result_of("snapshot_aliases", **self.LOGS) == [
            ("A", "B", 1, "S1", "a", "b", 1, 1),
            ("a", "former", 7, "S7", "a", "b", 7, 2),
        ]

    def test_trimmed_or_null_response_body_does_not_trigger_resend(self, result_of):
        bodies = ["hi \n", "hi \n", None, None, "new", "new", "locked", "lost", "hi"]
        post_rows = [
            receipt(0, "S1", "hi"),
            make_error_response(1),
            receipt(2, "S1", None),
            make_error_response(3),
        ]
        post_rows += [
            make_error_response(4),
            make_error_response(4),
            make_error_response(5),
            make_error_response(6, "LOCKED"),
            make_error_response(8),
        ]
        assert result_of(
            "posts_to_resend",
            comment_requests=[
                request(n, body=body, time=at(-n)) for n, body in enumerate(bodies)
            ],
            lookup_responses=[make_lookup_response(n, "S1") for n in range(9)],
            post_responses=post_rows,
        ) == [(5, "S1", "new", at(-5))]

    def test_lookup_drift(self, result_of):
        lookup_rows = [
            make_lookup_response(1, "S1"),
            make_lookup_response(2, "s1"),
            make_lookup_response(3, None),
            make_lookup_response(4, "S9"),
        ]
        assert result_of(
            "lookup_drift",
            comment_requests=[
                request(n, number=9 if n in (4, 5) else 1) for n in range(1, 7)
            ],
            lookup_responses=[
                *lookup_rows,
                *lookup_rows,
                make_lookup_response(5, None),
                make_lookup_response(99, "S1"),
            ],
        ) == [
            (2, "S1", "s1", "different"),
            (3, "S1", None, "snapshot_only"),
            (4, None, "S9", "log_only"),
        ]

    def test_reconcile_posts(self, result_of):
        post_rows = [
            receipt(0, "S1", ""),
            make_error_response(4),
            receipt(5, "S5", "other"),
        ]
        post_rows += [receipt(6, "S1", "Some Comment "), receipt(7, "S1", None)]
        post_rows += [receipt(n, "S1", "Some Comment") for n in (8, 8, 9)]
        assert result_of(
            "reconcile_posts",
            comment_requests=[request(n) for n in range(1, 10)],
            lookup_responses=[
                make_lookup_response(2, None),
                *[make_lookup_response(n, "S1") for n in range(3, 9)],
            ],
            post_responses=post_rows,
        ) == [
            (0, "unknown_request", "S1"),
            (1, "not_logged", None),
            (2, "lookup_failed", None),
            (3, "post_lost", None),
            (4, "post_failed", None),
            (5, "wrong_subject", "S5"),
            (6, "body_differs", "S1"),
            (7, "body_differs", "S1"),
            (8, "confirmed", "S1"),
            (9, "confirmed", "S1"),
        ]


class TestSnapshots:
    def test_snapshot_diff(self, result_of):
        snapshot_rows = [("a", "b", n, f"S{n}") for n in range(1, 5)] + [
            ("a", "unlisted", 1, "U")
        ]
        listed_prs = [
            (1, "S1"),
            (1, "S1"),
            (2, "NEW"),
            (3, "S3"),
            (3, "TOO"),
            (4, None),
            (6, "S6"),
        ]
        listing_rows = [("a", "b", *row) for row in listed_prs] + [
            ("a", "unlisted", None, "U")
        ]
        assert result_of(
            "snapshot_diff",
            pull_requests=snapshot_rows,
            pull_request_listings=listing_rows,
        ) == [
            ("a", "b", 2, "changed", "S2", "NEW"),
            ("a", "b", 3, "ambiguous", "S3", None),
            ("a", "b", 4, "removed", "S4", None),
            ("a", "b", 6, "added", None, "S6"),
        ]

    def test_pull_request_history(self, result_of):
        change_rows = [
            make_change_row(1, "S1", at(1)),
            make_change_row(2, None, at(2)),
            make_change_row(3, "S1", at(3)),
        ]
        change_rows += [
            make_change_row(5, "LAST", at(4)),
            make_change_row(4, "TIED", at(4)),
            make_change_row(5, "LAST", at(4)),
        ]
        change_rows += [
            ("a", "b", 5, None, at(1), 6, "upsert"),
            make_change_row(7, None, at(1), number=8),
        ]
        history_rows = result_of(
            "pull_request_history", pull_request_changes=change_rows
        )
        assert [row[2:] for row in history_rows] == [
            (1, None, at(2), "S1"),
            (1, at(3), at(4), "S1"),
            (1, at(4), None, "LAST"),
            (5, None, None, "S5"),
        ]


class TestComments:
    STORED = [
        (1, "S1", "", at(1)),
        (1, "S1", "", at(1)),
        (2, "S1", "", at(3)),
        (3, "S1", "x", at(4)),
        (3, "S1", "x", at(4)),
        (4, "S1", "X", at(4)),
        (5, "GONE", "x", at(5)),
    ]

    def test_repeated_comments(self, result_of):
        duplicates = result_of("repeated_comments", stored_comments=self.STORED)
        assert duplicates == [("S1", "", 2, 3, at(1), at(3))]

    def test_comment_coverage(self, result_of):
        snapshot_rows = [*SNAPSHOT, ("a", "B", 1, "s1")]
        assert result_of(
            "comment_coverage", pull_requests=snapshot_rows, stored_comments=self.STORED
        ) == [
            ("a", "B", 1, 0, 1, 0, 0.0),
            ("a", "b", 2, 1, 1, 6, 0.5),
        ]

    def test_busiest_pull_requests(self, result_of):
        snapshot_rows = [
            *SNAPSHOT,
            ("a", "b", 2, "S2"),
            ("a", "Z", 9, "Z9"),
            ("quiet", "b", 1, "Q"),
        ]
        targets = [("a/b", 1), ("a/b", 2), ("a/b", 5), ("a/Z", 9), ("a/b", 99)]
        assert result_of(
            "busiest_pull_requests",
            pull_requests=snapshot_rows,
            stored_comments=self.STORED,
            comment_requests=[request(n, *target) for n, target in enumerate(targets)],
        ) == [
            ("a", 1, "b", 1, "S1", 6, 1),
            ("a", 2, "Z", 9, "Z9", 0, 1),
            ("a", 3, "b", 2, "S2", 0, 1),
        ]

    def test_stream_latest_comments(self, result_of):
        request_rows = [
            request(10, number=5, body="tied", time=at(9)),
            request(11, number=5, time=at(9)),
            request(12, body="late and older", time=at(0), received=at(days=2)),
            request(13, number=99, time=at(days=3)),
        ]
        assert result_of(
            "stream_latest_comments",
            stored_comments=self.STORED,
            comment_requests=request_rows,
        ) == [
            ("GONE", 1, 5, "x", at(5)),
            ("S1", 7, 4, "X", at(4)),
            ("S5", 2, 11, "Some Comment", at(9)),
        ]


class TestRequests:
    def test_outcome_rollup(self, result_of):
        targets = [
            ("a/b", 1),
            ("a/b", 9),
            ("a/b", "main"),
            ("a/b", ""),
            ("a", 1),
            (None, None),
        ]
        targets += [("", 1), ("", 1)]
        rows = [request(n, *target) for n, target in enumerate(targets)]
        assert result_of("outcome_rollup", comment_requests=rows) == [
            ("all", None, None, 8, 1, 3, 1, 1, 1, 1, 0.125),
            ("owner", None, None, 1, 0, 1, 0, 0, 0, 0, 0.0),
            ("owner", "", None, 2, 0, 2, 0, 0, 0, 0, 0.0),
            ("owner", "a", None, 5, 1, 0, 1, 1, 1, 1, 0.2),
            ("repo", None, None, 1, 0, 1, 0, 0, 0, 0, 0.0),
            ("repo", "", None, 2, 0, 2, 0, 0, 0, 0, 0.0),
            ("repo", "a", None, 1, 0, 0, 0, 1, 0, 0, 0.0),
            ("repo", "a", "b", 4, 1, 0, 1, 0, 1, 1, 0.25),
        ]

    def test_misdirected_comments(self, result_of):
        refs = [
            "refs/heads/1-fix",
            "refs/tags/5.0",
            "refs/Pull/0x5",
            "refs/heads/9",
            "refs/pull/1",
        ]
        rows = [request(n, number=ref) for n, ref in enumerate(refs)]
        assert result_of("misdirected_comments", comment_requests=rows) == [
            (0, refs[0], "branch", "a", "b", 1, "S1"),
            (1, refs[1], "tag", "a", "b", 5, "S5"),
            (2, refs[2], "other", "a", "b", 5, "S5"),
        ]

    def test_diagnose_not_found(self, result_of):
        targets = [
            (" A/b ", 1),
            ("a/b", 6),
            ("a/b", 6),
            ("a/b", 4),
            ("a/B", 4),
            ("x/b", 1),
        ]
        targets += [("a/b", 5), ("a", 1)]
        rows = [request(n, *target, time=at(-n)) for n, target in enumerate(targets)]
        assert result_of("diagnose_not_found", comment_requests=rows) == [
            (" A", "b ", 1, 1, at(0), "spelling"),
            ("a", "B", 4, 1, at(-4), "unknown_repo"),
            ("a", "b", 4, 1, at(-3), "unknown_number"),
            ("a", "b", 6, 2, at(-2), "newer_number"),
            ("x", "b", 1, 1, at(-5), "unknown_owner"),
        ]

    def test_streak_requires_three_consecutive_failures_and_ignores_time_gaps(
        self, result_of
    ):
        numbers = [9, 9, 1, 9, "main", 9, 1, 9, 9, 9, 9]
        rows = [
            request(n, number=number, time=at(days=n // 2))
            for n, number in enumerate(numbers)
        ]
        rows += [request(n, "") for n in (20, 21, 22)]
        assert result_of("failure_streaks", comment_requests=rows) == [
            ("a/b", 3, at(days=1), at(days=2), 3, at(days=3)),
            ("a/b", 7, at(days=3), at(days=5), 4, None),
        ]

    def test_peak_window_excludes_calls_exactly_one_hour_old(self, result_of):
        rows = [
            request(1, time=at(0)),
            request(2, time=at(3600)),
            request(3, number=""),
        ]
        rows += [
            request(4, "x", time=at(0)),
            request(5, "x/y", time=at(3600 - ONE_MICROSECOND)),
        ]
        assert result_of("api_call_peaks", comment_requests=rows) == [
            ("a", 4, 2, at(0)),
            ("x", 2, 2, at(3600 - ONE_MICROSECOND)),
        ]

    def test_spike_requires_twenty_requests_and_over_five_times_baseline(
        self, result_of
    ):
        daily_counts = {
            "just/enough": {7: 20},
            "too/few": {7: 19},
            "exactly/five": {0: 28, 7: 20},
            "over/five": {0: 27, 7: 20},
            "too/early": {6: 30},
            "long/ago": {0: 28, 8: 20},
        }
        slug_day_pairs = [
            (slug, day)
            for slug, counts in daily_counts.items()
            for day in counts
            for _ in range(counts[day])
        ]
        rows = [
            request(n, slug, time=at(days=day))
            for n, (slug, day) in enumerate(slug_day_pairs)
        ]
        assert result_of("request_volume_spikes", comment_requests=rows) == [
            ("just/enough", date(2025, 3, 16), 20, 0.0),
            ("long/ago", date(2025, 3, 17), 20, 0.0),
            ("over/five", date(2025, 3, 16), 20, 27 / 7),
        ]

    def test_request_is_late_when_delay_exceeds_one_hour(self, result_of):
        rows = [
            request(1, received=at(3600)),
            request(2, received=at(3600 + ONE_MICROSECOND)),
        ]
        rows += [
            request(3, number=9, time=at(600 - ONE_MICROSECOND)),
            request(4, None, time=at(600)),
        ]
        assert result_of("stream_hourly_outcomes", comment_requests=rows) == [
            (at(-3000), "not_found", 1, 0),
            (at(-3000), "posted", 2, 1),
            (at(600), "missing_repository", 1, 0),
        ]

    def test_matches_lookup_responses_within_ten_minutes_inclusive(self, result_of):
        delays = [0, 600, 600 + ONE_MICROSECOND, -ONE_MICROSECOND]
        lookup_rows = [
            make_lookup_response(n, "S1", at(delay)) for n, delay in enumerate(delays)
        ]
        assert result_of(
            "stream_match_lookups",
            comment_requests=[*map(request, range(6)), request(6, "")],
            lookup_responses=[
                *lookup_rows,
                *lookup_rows,
                make_lookup_response(4, None, at(1)),
                make_lookup_response(6, "S1"),
            ],
        ) == [
            (0, "resolved", "S1", 0),
            (1, "resolved", "S1", 600_000_000),
            (2, "unanswered", None, None),
            (3, "unanswered", None, None),
            (4, "unresolved", None, 1_000_000),
            (5, "unanswered", None, None),
        ]
