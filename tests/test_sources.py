from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pullscribe.schemas import BIGINT, DATE, REQUESTS, build_schema
from pullscribe.session import session_settings
from pullscribe.sources.folders import publish
from pullscribe.sources.scratch import materialize, new_scratch_path, scratch_scope
from pullscribe.sources.tables import read_requests, write_requests
from pullscribe.sources.upserts import (
    Part,
    UpsertTable,
    list_active_parts,
    superseded_folders,
)
from tests.support import Stop, at, create_df, request, collect_sorted_rows

TOTALS_SCHEMA = build_schema(day=DATE, total=BIGINT)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def totals(spark, out):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("total").alias("total"))

    return UpsertTable(spark, f"{out}/totals", TOTALS_SCHEMA, sum_by_day, "day")


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_requests_round_trip_without_data_loss(spark, out, format):
    rows = [
        request(1, None, None, None, at(1800.000001)),
        request(2, "", "", "", at(0.5)),
        request(3, " a/b", 1, '"\\\r\n\u2028\x00😀' * 20_000),
    ]
    write_requests(create_df(spark, REQUESTS, rows), out, format)
    assert collect_sorted_rows(read_requests(spark, out, format)) == rows


def test_rejects_format_that_loses_empty_bodies(spark, out):
    with pytest.raises(ValueError, match="format"):
        read_requests(spark, out, "csv")


def test_publish_is_atomic_and_never_overwrites(spark, out):
    with pytest.raises(Stop), publish(spark, f"{out}/table") as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise Stop
    assert not Path(out, "table").exists()
    with publish(spark, f"{out}/table") as staging_path:
        spark.range(5).write.parquet(staging_path)
    with pytest.raises(FileExistsError), publish(spark, f"{out}/table"):
        pass
    assert spark.read.parquet(f"{out}/table").count() == 5


def test_upsert_is_idempotent_and_rejects_out_of_order_versions(spark, totals):
    df = create_df(spark, TOTALS_SCHEMA, [(MONDAY, 1), (MONDAY, 2)])
    assert totals.read().collect() == []
    for version in (0, 0, 1, 1):
        totals.upsert(df, version)
    assert collect_sorted_rows(totals.read()) == [(MONDAY, 6)]
    for version in (0, 3):
        with pytest.raises(ValueError, match="expects upsert 2"):
            totals.upsert(df, version)


def test_compaction_preserves_rows_and_snapshot_isolation(spark, totals):
    df = create_df(spark, TOTALS_SCHEMA, [(MONDAY, 1), (TUESDAY, 2)])
    totals.upsert(df)
    pre_compaction_df = totals.read()
    for _ in range(17):
        totals.upsert(df)
    assert list_active_parts(spark, totals.path) == [
        Part(0, 15),
        Part(16, 16),
        Part(17, 17),
    ]
    assert len(superseded_folders(spark, totals.path)) == 16
    assert Path(Part(0, 15).under(totals.path), "day=2025-03-03").is_dir()
    assert collect_sorted_rows(totals.read()) == [(MONDAY, 18), (TUESDAY, 36)]
    totals.merge()
    assert list_active_parts(spark, totals.path) == [Part(0, 17)]
    assert collect_sorted_rows(totals.read()) == [(MONDAY, 18), (TUESDAY, 36)]
    assert collect_sorted_rows(pre_compaction_df) == [(MONDAY, 1), (TUESDAY, 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2), "outer")
    with scratch_scope(spark):
        inner_file = urlparse(materialize(spark.range(3), "inner").inputFiles()[0]).path
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        checkpoint_dir = urlparse(
            configured_dir or spark.sparkContext.getCheckpointDir()
        ).path
        assert Path(inner_file).is_relative_to(checkpoint_dir)
    assert not Path(inner_file).exists()
    assert outer_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_session_settings_are_restored(spark):
    config_keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    original_values = [spark.conf.get(key) for key in config_keys]
    with pytest.raises(Stop), session_settings(spark, dict.fromkeys(config_keys, "77")):
        assert [spark.conf.get(key) for key in config_keys] == ["77", "77"]
        raise Stop
    assert [spark.conf.get(key) for key in config_keys] == original_values
