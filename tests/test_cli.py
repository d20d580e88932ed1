import json
from pathlib import Path

import pytest

from pullscribe.cli import JOBS, main
from pullscribe.schemas import REQUESTS
from pullscribe.sources.tables import table_path
from pullscribe.streaming.monitors import get_hourly_counts_table
from tests.support import (
    at,
    append_parquet_file,
    request,
    collect_sorted_rows,
    write_data_folder,
)


@pytest.fixture
def data_dir(out):
    tables = {
        "comment_requests": [request(1), request(2, number=9)],
        "pull_requests": [("a", "b", 1, "S1")],
    }
    return write_data_folder(f"{out}/data", tables)


@pytest.fixture
def inputs(data_dir):
    return {
        "requests": table_path(data_dir, "comment_requests"),
        "snapshot": table_path(data_dir, "pull_requests"),
    }


def run_cli(command: str, *flags: str, **options: str) -> int:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_command_help_shows_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_only_annotate_fixed_exits_nonzero_on_failures_by_default(
    spark, out, inputs, capsys
):
    outputs = {"comments": f"{out}/comments", "failures": f"{out}/failures"}
    assert run_cli("annotate-batch", **inputs, **outputs, default="Hi") == 0
    assert json.loads(capsys.readouterr().out) == {"posted": 1, "failed": 1}
    assert run_cli("annotate-fixed", **inputs, **outputs) == 1
    assert collect_sorted_rows(spark.read.parquet(f"{out}/comments"), "body") == [
        ("Hi",),
        ("Some Comment",),
    ]


@pytest.mark.parametrize(
    "command", ["annotate-batch", "annotate-files", "annotate-logged"]
)
def test_fail_on_error_exits_nonzero_after_writing_output(
    spark, out, data_dir, inputs, command
):
    record = {
        "request_id": 1,
        "repository": "a/b",
        "requested_at": "2025-03-09T00:00:00",
    }
    Path(out, "files").mkdir()
    Path(out, "files", "day.jsonl").write_text(json.dumps(record))
    requests, snapshot = inputs.values()
    lookups = table_path(data_dir, "lookup_responses")
    sources = {
        "annotate-batch": inputs,
        "annotate-files": {
            "files": f"{out}/files",
            "snapshot": snapshot,
            "quarantine": f"{out}/q",
        },
        "annotate-logged": {"requests": requests, "lookups": lookups},
    }
    options = {
        **sources[command],
        "comments": f"{out}/comments",
        "failures": f"{out}/failures",
    }
    assert run_cli(command, "--fail-on-error", **options) == 1
    assert not spark.read.parquet(f"{out}/failures").isEmpty()


@pytest.mark.parametrize("rows", [[], [request(1)]], ids=["no requests", "no failures"])
def test_fail_on_error_exits_zero_without_failures(spark, out, inputs, rows):
    options = {**inputs, "requests": append_parquet_file(f"{out}/good", REQUESTS, rows)}
    outputs = {"comments": f"{out}/comments", "failures": f"{out}/failures"}
    assert run_cli("annotate-batch", "--fail-on-error", **options, **outputs) == 0


def test_parses_date_options(spark, out, inputs, capsys):
    outputs = {"outcomes": f"{out}/outcomes", "finished_days": f"{out}/days"}
    run_cli("annotate-daily", **inputs, **outputs, last_day="2025-03-09")
    assert json.loads(capsys.readouterr().out) == ["2025-03-09"]


def test_monitors_consume_annotation_stream_output(spark, out, inputs):
    sources = {"requests": inputs["requests"], "pull_requests": inputs["snapshot"]}
    outputs = {"path": f"{out}/outcomes", "checkpoint": f"{out}/progress"}
    assert run_cli("annotate-stream", **sources, **outputs) == 0
    assert (
        run_cli("count-hourly", outcomes=f"{out}/outcomes", path=f"{out}/counts") == 0
    )
    append_parquet_file(inputs["requests"], REQUESTS, [request(3, received=at(days=1))])
    assert run_cli("annotate-stream", **sources, **outputs) == 0
    assert (
        run_cli("count-hourly", outcomes=f"{out}/outcomes", path=f"{out}/counts") == 0
    )
    counts_df = (
        get_hourly_counts_table(spark, f"{out}/counts").read().drop("hour_start")
    )
    assert collect_sorted_rows(counts_df) == [("not_found", 1, 0), ("posted", 2, 1)]
    assert (
        run_cli("raise-alerts", outcomes=f"{out}/outcomes", path=f"{out}/alerts") == 0
    )
    assert list(Path(out, "alerts", "counts").glob("upserts-*/*.parquet"))


def test_query_command_writes_named_query_result(spark, out, data_dir):
    assert (
        run_cli(
            "query", name="request_failures", data_dir=data_dir, output=f"{out}/result"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/result"), "request_id", "message"
    ) == [(2, "pull request not found")]
