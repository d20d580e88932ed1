"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from functools import partial
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pullscribe import schemas
from pullscribe.jobs import (
    annotation,
    comments,
    daily,
    exchange,
    learning,
    retries,
    snapshots,
)
from pullscribe.plans.catalog import NAMED_QUERIES
from pullscribe.session import build_session
from pullscribe.sources.comments import read_comments
from pullscribe.sources.scratch import scratch_scope
from pullscribe.sources.snapshots import index_snapshot, open_snapshot
from pullscribe.sources.tables import stream_table
from pullscribe.sources.upserts import superseded_folders
from pullscribe.streaming import bursts, changes, intake, lookups, monitors
from pullscribe.streaming.annotation import annotate_stream, follow_outcomes


def query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a named query on a data directory and write the result to a new Parquet directory."""
    NAMED_QUERIES[name](spark, data_dir).write.parquet(output_path)


JOBS = [
    annotation.annotate_batch,
    annotation.annotate_fixed,
    annotation.annotate_files,
    annotation.annotate_logged,
    daily.annotate_daily,
    retries.first_attempt,
    retries.retry_not_found,
    exchange.load_lines,
    exchange.export_payloads,
    exchange.load_receipts,
    snapshots.check_listing,
    snapshots.start_snapshot,
    snapshots.refresh_snapshot,
    snapshots.adopt_listing,
    index_snapshot,
    comments.append_batch,
    comments.append_unseen,
    comments.compact,
    comments.purge_orphans,
    comments.sketch_subjects,
    learning.backtest_forecast,
    learning.train_post_risk,
    learning.score_post_risk,
    annotate_stream,
    changes.resolve_with_changes,
    changes.maintain_snapshot,
    intake.drop_redeliveries,
    lookups.match_lookups,
    bursts.group_bursts,
    monitors.count_hourly,
    monitors.raise_alerts,
    monitors.track_latest_comments,
    superseded_folders,
    query,
]

# Readers that load a CLI path argument as a DataFrame, keyed by streaming job parameter name.
_SOURCE_READERS = {
    "requests": partial(stream_table, schema=schemas.REQUESTS),
    "changes": partial(stream_table, schema=schemas.CHANGES),
    "lines": partial(stream_table, schema=schemas.REQUEST_LINES),
    "lookup_responses": partial(stream_table, schema=schemas.RESPONSES),
    "outcomes": follow_outcomes,
    "pull_requests": open_snapshot,
    "comments": read_comments,
}
_OPTION_TYPES = {int: int, int | None: int, date | None: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. A ``comments_path`` parameter maps to ``--comments``."""
    parser = argparse.ArgumentParser(
        "pullscribe", description="Comment on pull requests in bulk."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        docstring = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(command, parameter, job)
    return parser


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, job: Callable
) -> None:
    option = "--" + parameter.name.removesuffix("_path").replace("_", "-")
    if parameter.annotation is bool:
        command.add_argument(option, action="store_true")
        return
    required = parameter.default is parameter.empty
    command.add_argument(
        option,
        dest=parameter.name,
        type=_OPTION_TYPES.get(parameter.annotation, str),
        choices=(
            sorted(NAMED_QUERIES) if job is query and parameter.name == "name" else None
        ),
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )


def _summarize_result(result: object) -> object:
    """Summarize a job result: the numeric fields of a dataclass or the row count of a DataFrame."""
    if is_dataclass(result):
        fields = vars(result).items()
        return {
            name: value
            for name, value in fields
            if type(value) in (int, float, NoneType)
        }
    return result.count() if isinstance(result, DataFrame) else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its summary as JSON and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif name in _SOURCE_READERS:
            arguments[name] = _SOURCE_READERS[name](spark, arguments[name])
    with scratch_scope(spark):
        result = job(**arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            print(json.dumps(_summarize_result(result), default=str))
    return getattr(result, "exit_status", 0)
