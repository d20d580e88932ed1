"""Tests for hash-partitioned tables: reads must scale with micro-batch size, not table size."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pullscribe import (
    RepeatedKeyError,
    annotate_stream,
    index_snapshot,
    open_snapshot,
    read_snapshot,
)
from pullscribe.schemas import CHANGES, PULL_REQUESTS, REQUESTS, TIMESTAMP_NTZ
from pullscribe.sources import by_key
from pullscribe.sources.by_key import (
    ROWS_PER_PAGE,
    fetch_by_keys,
    read_by_key,
    write_by_key,
)
from pullscribe.sources.tables import stream_table
from pullscribe.streaming.annotation import read_outcomes
from pullscribe.streaming.changes import get_resolutions_table, resolve_with_changes
from tests.support import (
    START,
    at,
    make_change_row,
    append_parquet_file,
    create_df,
    measured,
    request,
    collect_sorted_rows,
)

SNAPSHOT_ROWS = 400_000


def pull_requests(spark, end: int, step: int = 1):
    """Create pull requests for repository a/b, numbered by ``range(0, end, step)``."""
    return spark.range(0, end, step).select(
        F.lit("a").alias("owner"),
        F.lit("b").alias("repo"),
        F.col("id").cast("int").alias("pull_number"),
        F.format_string("S%d", "id").alias("subject_id"),
    )


@pytest.fixture(scope="module")
def large_snapshot(session, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('snapshot')}/indexed"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(by_key, "FOLDER_ROWS", SNAPSHOT_ROWS // 16)
        patch.setattr(by_key, "FILE_ROWS", SNAPSHOT_ROWS // 16)
        index_snapshot(pull_requests(session, SNAPSHOT_ROWS), path)
    return path


@pytest.mark.parametrize("keys", [0, 1, 400])
def test_lookup_reads_one_page_per_key(spark, large_snapshot, keys):
    keys_df = pull_requests(spark, keys * 1000, 1000)
    with measured(spark) as metrics:
        fetched_df = fetch_by_keys(open_snapshot(spark, large_snapshot), keys_df)
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(keys_df)
    assert metrics["rows_read"] <= keys * (ROWS_PER_PAGE + 2)


def test_lookup_prunes_other_hash_partitions(spark, out, monkeypatch):
    monkeypatch.setattr(by_key, "FOLDER_ROWS", 100)
    snapshot_df = index_snapshot(pull_requests(spark, 1000), f"{out}/snapshot")
    (hash_prefix,) = snapshot_df.filter("pull_number = 0").select("hash_prefix").first()
    other_files = set(Path(out).rglob("*.parquet")) - set(
        Path(out).rglob(f"*={hash_prefix}/*.parquet")
    )
    assert len(other_files) == 15
    for file in other_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    assert collect_sorted_rows(fetch_by_keys(snapshot_df, pull_requests(spark, 1))) == [
        ("a", "b", 0, "S0")
    ]


def test_large_batch_scans_table_once_without_shuffling_it(
    spark, large_snapshot, monkeypatch
):
    monkeypatch.setattr(by_key, "MAX_NAMED_KEYS", 100)
    monkeypatch.setattr(by_key, "KEYS_PER_RANGE", 400)
    keys_df = pull_requests(spark, SNAPSHOT_ROWS, 400)
    with measured(spark) as metrics:
        fetched_df = fetch_by_keys(open_snapshot(spark, large_snapshot), keys_df)
    assert (
        set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(fetched_df))
        and fetched_df.count() < 1050
    )
    assert (
        metrics["rows_read"] < 1.05 * SNAPSHOT_ROWS and metrics["shuffled_rows"] < 5000
    )


def test_hot_key_spans_files_and_null_keys_do_not_match(spark, out, monkeypatch):
    monkeypatch.setattr(by_key, "FILE_ROWS", 1000)
    pull_number = F.when(F.col("pull_number") > 0, 7)
    skewed_df = pull_requests(spark, 4000).withColumn("pull_number", pull_number)
    write_by_key(skewed_df, f"{out}/table", 4000, ["subject_id"])
    table_df = read_by_key(spark, f"{out}/table", PULL_REQUESTS)
    assert len(table_df.inputFiles()) == 4
    assert (
        fetch_by_keys(
            table_df, skewed_df.withColumn("pull_number", pull_number.cast("bigint"))
        ).count()
        == 3999
    )


def test_indexed_snapshot_rejects_duplicate_keys_and_supports_batch_reads(spark, out):
    duplicates_df = create_df(
        spark, PULL_REQUESTS, [("a", "b", 1, "S1"), ("a", "b", 1, "S2")]
    )
    with pytest.raises(RepeatedKeyError):
        index_snapshot(duplicates_df, f"{out}/snapshot")
    index_snapshot(duplicates_df.limit(1), f"{out}/snapshot")
    assert collect_sorted_rows(read_snapshot(spark, f"{out}/snapshot")) == [
        ("a", "b", 1, "S1")
    ]
    assert fetch_by_keys(
        index_snapshot(duplicates_df.limit(0), f"{out}/empty"), duplicates_df
    ).isEmpty()


def test_small_batch_reads_small_fraction_of_large_snapshot(spark, out, large_snapshot):
    pull_numbers = [*range(0, SNAPSHOT_ROWS, 20_000), SNAPSHOT_ROWS]
    for start in (0, 100):
        rows = [
            request(n, number=number) for n, number in enumerate(pull_numbers, start)
        ]
        requests_stream = stream_table(
            spark, append_parquet_file(f"{out}/inbox", REQUESTS, rows), REQUESTS
        )
        with measured(spark) as metrics:
            snapshot_df = open_snapshot(spark, large_snapshot)
            annotate_stream(
                requests_stream, snapshot_df, f"{out}/table", f"{out}/progress"
            ).awaitTermination()
        assert metrics["rows_read"] < 0.01 * SNAPSHOT_ROWS
    expected = [(number, f"S{number}") for number in pull_numbers[:-1]] + [
        (SNAPSHOT_ROWS, None)
    ]
    outcomes_df = read_outcomes(spark, f"{out}/table")
    assert collect_sorted_rows(outcomes_df, "pull_number", "subject_id") == sorted(
        expected * 2
    )


def test_rows_read_per_batch_stay_stable_when_history_grows_tenfold(
    spark, out, large_snapshot
):
    # Pull request 0 is a hot key: it has a third of all requests and changes and is in every batch.
    def run_stream() -> None:
        requests_stream = stream_table(spark, f"{out}/requests", REQUESTS)
        changes_stream = stream_table(spark, f"{out}/changes", CHANGES)
        snapshot_df = open_snapshot(spark, large_snapshot)
        resolve_with_changes(
            requests_stream, changes_stream, snapshot_df, f"{out}/job"
        ).awaitTermination()

    def add_history(start: int, end: int) -> None:
        event_time = F.lit(str(START)).cast(TIMESTAMP_NTZ) + F.make_dt_interval(
            mins=F.col("id").cast("int")
        )
        pull_number = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).cast("int")
        ids_df = spark.range(start, end)
        ref = F.format_string("refs/pull/%d/merge", pull_number)
        requests_df = ids_df.select(
            "id", F.lit("a/b"), ref, F.lit(""), event_time, event_time
        )
        subject_id = F.format_string("C%d", "id")
        changes_df = ids_df.select(
            F.lit("a"),
            F.lit("b"),
            pull_number,
            subject_id,
            event_time,
            "id",
            F.lit("upsert"),
        )
        requests_df.toDF(*REQUESTS.names).write.mode("append").parquet(
            f"{out}/requests"
        )
        changes_df.toDF(*CHANGES.names).write.mode("append").parquet(f"{out}/changes")
        run_stream()

    def measure_batch_rows_read(minute: int, pull_numbers: list[int]) -> int:
        request_rows = [
            request(-minute - n, number=n, time=at(60 * minute))
            for n in [0, *pull_numbers]
        ]
        late_changes = [
            make_change_row(10**6 + n, "LATE", at(60 * n), n) for n in pull_numbers
        ]
        late_changes.append(
            make_change_row(10**6 + minute, "LATE", at(60 * (minute - 3)), 0)
        )
        append_parquet_file(f"{out}/requests", REQUESTS, request_rows)
        append_parquet_file(f"{out}/changes", CHANGES, late_changes)
        with measured(spark) as metrics:
            run_stream()
        return metrics["rows_read"]

    add_history(0, 12_000)
    rows_read_before = measure_batch_rows_read(12_000, [1, 2, 4, 5])
    add_history(12_000, 120_000)
    rows_read_after = measure_batch_rows_read(120_000, [7, 8, 10, 11])
    assert rows_read_after < 1.2 * rows_read_before < 6000

    outcomes_df = get_resolutions_table(spark, f"{out}/job").read()
    mismatches_by_subject = outcomes_df.filter(
        "NOT subject_id <=> concat('C', request_id)"
    ).groupBy("subject_id")
    assert collect_sorted_rows(mismatches_by_subject.count()) == [
        ("C12000", 1),
        ("LATE", 19),
    ]
