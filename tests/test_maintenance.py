"""Tests for snapshot maintenance: orphan purging, listing reconciliation and directory expiry."""

import pytest

from pullscribe.jobs.comments import purge_orphans, read_archive
from pullscribe.jobs.snapshots import adopt_listing, refresh_snapshot
from pullscribe.schemas import CHANGES, COMMENTS, PULL_REQUESTS
from pullscribe.session import session_settings
from pullscribe.sources.snapshots import read_snapshot, initialize_snapshot
from pullscribe.sources.upserts import (
    EXPIRE_CONFIG_KEY,
    UpsertTable,
    superseded_folders,
)
from tests.support import (
    Stop,
    at,
    make_change_row,
    append_parquet_file,
    create_df,
    collect_sorted_rows,
    stop,
)


def test_purge_ignores_stale_deletes_and_upserts(spark, out):
    initial_rows = [("a", "b", 1, "S1"), ("a", "b", 2, "S2")]
    initialize_snapshot(create_df(spark, PULL_REQUESTS, initial_rows), f"{out}/live")
    newer_changes = [
        make_change_row(3, "S1", at(9)),
        make_change_row(4, None, at(9), number=2),
    ]
    refresh_snapshot(
        spark,
        append_parquet_file(f"{out}/newer", CHANGES, newer_changes),
        f"{out}/live",
        f"{out}/bad",
    )
    stale_changes_path = append_parquet_file(
        f"{out}/stale",
        CHANGES,
        [make_change_row(1, None, at(1)), make_change_row(2, "S2", at(1), 2)],
    )
    comments_path = append_parquet_file(
        f"{out}/comments", COMMENTS, [(n, f"S{n}", "", at()) for n in (1, 2)]
    )
    purge_orphans(
        spark, comments_path, f"{out}/live", stale_changes_path, f"{out}/purged"
    )
    assert collect_sorted_rows(read_archive(spark, f"{out}/purged"), "subject_id") == [
        ("S2",)
    ]


def test_adopt_listing_applies_only_valid_repositories_and_is_idempotent(
    spark, out, monkeypatch
):
    repos = ["sound", "nulls", "numbers", "subjects", "robbed", "orphaned", "unlisted"]
    initial_rows = [("o", repo, 1, repo) for repo in repos] + [
        ("o", "sound", 2, "closed")
    ]
    expected_rejects = {
        ("o", "nulls", None, "N"): "null_value",
        ("o", "numbers", 1, "A"): "repeated_number",
        ("o", "numbers", 1, "B"): "repeated_number",
        ("o", "subjects", 1, "C"): "repeated_subject",
        ("o", "subjects", 2, "C"): "repeated_subject",
        ("o", "robbed", 7, "D"): "foreign_subject",
        ("o", "thief", 1, "robbed"): "foreign_subject",
        ("o", "orphaned", 1, "E"): "foreign_subject",
        (None, "orphaned", 1, "E"): "no_repository",
    }
    valid_rows = [
        ("o", "sound", 1, "changed"),
        ("o", "sound", 3, "opened"),
        ("o", "new", 1, "new"),
    ]
    listing_path = append_parquet_file(
        f"{out}/listing", PULL_REQUESTS, [*expected_rejects, *valid_rows] * 2
    )
    initialize_snapshot(create_df(spark, PULL_REQUESTS, initial_rows), f"{out}/live")
    prior_changes_path = append_parquet_file(
        f"{out}/feed", CHANGES, [("o", "sound", 1, "sound", at(), 9, "upsert")]
    )
    refresh_snapshot(spark, prior_changes_path, f"{out}/live", f"{out}/bad")

    def run_adopt_listing():
        adopt_listing(spark, listing_path, f"{out}/live", f"{out}/quarantine")

    def read_snapshot_rows():
        return collect_sorted_rows(
            read_snapshot(spark, f"{out}/live"), *PULL_REQUESTS.names
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(UpsertTable, "upsert", stop)
        run_adopt_listing()
    assert read_snapshot_rows() == sorted(initial_rows)
    for _ in range(2):
        run_adopt_listing()
        assert read_snapshot_rows() == sorted(
            [row for row in initial_rows if row[1] != "sound"] + valid_rows
        )
        quarantined = collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"))
        assert {row[:4]: row[4] for row in quarantined} == expected_rejects and len(
            quarantined
        ) == len(expected_rejects)


@pytest.mark.parametrize(("expire", "left"), [("false", 3), ("true", 1)])
def test_expiry_is_opt_in_and_limited_to_current_run_directories(
    spark, out, expire, left
):
    previous_run_table, current_run_table = (
        UpsertTable(spark, f"{out}/table", PULL_REQUESTS, lambda df: df)
        for _ in range(2)
    )
    rows = [("a", "b", n, "S") for n in range(3)]
    with session_settings(spark, {EXPIRE_CONFIG_KEY: expire}):
        for table, row in zip(
            [previous_run_table, current_run_table, current_run_table], rows
        ):
            table.upsert(create_df(spark, PULL_REQUESTS, [row]))
        current_run_table.merge()
    assert collect_sorted_rows(current_run_table.read()) == rows
    superseded = superseded_folders(spark, f"{out}/table")
    assert len(superseded) == left and superseded[0].endswith("00000000-00000000")
