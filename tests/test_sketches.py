"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from pullscribe.jobs.comments import sketch_subjects, get_sketches_table
from pullscribe.operators.sketches import (
    estimate_hot_targets,
    estimate_lookup_latency,
    estimate_subjects,
)
from pullscribe.plans import estimates
from pullscribe.schemas import COMMENTS, REQUESTS, RESPONSES
from pullscribe.sources.tables import load_table
from tests.awkward import generate_edge_case_tables
from tests.support import at, append_parquet_file, create_df, request


def assert_subject_estimates(estimates_df, comments) -> None:
    first_day = min(created_at for *_, created_at in comments).date()
    subjects_by_period = defaultdict(list)
    for _, subject_id, _, created_at in comments:
        day = created_at.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            subjects_by_period[period].append(subject_id)
    rows = estimates_df.collect()
    assert sorted((row.grain, row.period_start) for row in rows) == sorted(
        subjects_by_period
    )
    for grain, period_start, comment_count, approx_distinct in rows:
        exact_distinct = len(set(subjects_by_period[grain, period_start]))
        assert comment_count == len(subjects_by_period[grain, period_start])
        assert abs(approx_distinct - exact_distinct) <= max(0.03 * exact_distinct, 1)


def assert_wait_percentiles(estimates_df, requests, responses) -> None:
    logged_at_by_id = {row[0]: row[2] for row in responses}
    latencies_by_day = defaultdict(list)
    for request_id, *_, requested_at, _ in requests:
        if (
            request_id in logged_at_by_id
            and logged_at_by_id[request_id] >= requested_at
        ):
            latencies_by_day[requested_at.date()].append(
                (logged_at_by_id[request_id] - requested_at)
                // timedelta(microseconds=1)
            )
    rows = estimates_df.collect()
    assert sorted(row.request_day for row in rows) == sorted(latencies_by_day)
    for day, lookup_count, *percentiles in rows:
        sorted_latencies = sorted(latencies_by_day[day])
        assert lookup_count == len(sorted_latencies)
        for quantile, latency in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            rank_tolerance = 0.001 * lookup_count + 1
            assert latency in sorted_latencies
            assert (
                bisect_left(sorted_latencies, latency) + 1 - rank_tolerance
                <= quantile * lookup_count
            )
            assert (
                quantile * lookup_count
                <= bisect_right(sorted_latencies, latency) + rank_tolerance
            )


def assert_hot_target_estimates(estimates_df, requests) -> None:
    exact_counts = Counter((row[1], row[2]) for row in requests if row[1] and row[2])
    rows = estimates_df.collect()
    total = exact_counts.total()
    approx_counts = {(row.repository, row.ref): row.requests for row in rows}
    assert len(approx_counts) == len(rows)
    assert {row.total_requests for row in rows} == {total}
    assert {
        target for target, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    for target, count in approx_counts.items():
        assert exact_counts[target] >= 0.001 * total
        assert abs(count - exact_counts[target]) <= 0.0005 * total


def test_estimates_distinct_subjects_from_multiple_batch_sketches(spark, out):
    rng = Random(4)
    rows = [(n, f"S{rng.randrange(40_000)}", "", at(days=n % 3)) for n in range(90_000)]
    rows.append((0, "", "", at(days=20)))
    for batch_id in (0, 1, 1):
        comments_path = append_parquet_file(
            f"{out}/batch-{batch_id}", COMMENTS, rows[batch_id::2]
        )
        sketch_subjects(spark, comments_path, f"{out}/sketches", batch_id)
    sketches = get_sketches_table(spark, f"{out}/sketches").read()
    assert all(len(row.sketch) < 33_000 for row in sketches.collect())
    assert_subject_estimates(estimate_subjects(sketches), rows)


def test_estimates_lookup_latency_with_long_tail_and_edge_cases(spark):
    rng = Random(5)
    tables = generate_edge_case_tables(seed=5)
    requests = tables["comment_requests"] + [request(n) for n in range(1000, 31_000)]
    responses = tables["lookup_responses"] + [
        (n, None, at(rng.paretovariate(1.5) - 1.1)) for n in range(1500, 32_000)
    ]
    estimates_df = estimate_lookup_latency(
        create_df(spark, REQUESTS, requests), create_df(spark, RESPONSES, responses)
    )
    assert_wait_percentiles(estimates_df, requests, responses)


def test_estimates_hot_targets_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {(f"cold/{n}", "r"): 1 for n in range(50_000)}
    counts |= {(f"warm/{n}", "r"): n for n in range(90, 260)}
    counts |= {
        ("😀:a", "b"): 9000,
        ("😀:", "ab"): 8000,
        ("1:", ":1"): 7000,
        ("", "r"): 900,
    }
    targets = [target for target, count in counts.items() for _ in range(count)] + [
        ("a/b", None)
    ]
    Random(6).shuffle(targets)
    requests = [request(n, *target) for n, target in enumerate(targets)]
    estimates_df = estimate_hot_targets(
        create_df(spark, REQUESTS, requests).repartition(3)
    )
    assert_hot_target_estimates(estimates_df, requests)


def test_estimates_are_within_error_bounds_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    table_names = "comment_requests", "lookup_responses", "stored_comments"
    requests, responses, comments = (
        load_table(spark, data_dir, name).collect() for name in table_names
    )
    assert_subject_estimates(
        estimates.approx_commented_subjects(spark, data_dir), comments
    )
    assert_wait_percentiles(
        estimates.approx_lookup_latency(spark, data_dir), requests, responses
    )
    assert_hot_target_estimates(estimates.approx_hot_targets(spark, data_dir), requests)
