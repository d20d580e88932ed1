"""Merge-on-read upserts on plain Parquet, whose cost scales with batch size, not table size.

Each upsert publishes a new directory (a part), and reads merge the parts. Compaction is tiered:
every 16th upsert compacts the last 16 parts, every 256th the last 16 compacted parts, and so on.
This keeps the number of parts low while rewriting each row only a few times.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pullscribe.schemas import build_schema
from pullscribe.sources.by_key import LAYOUT_SCHEMA, write_by_key
from pullscribe.sources.folders import list_names, get_filesystem_and_path, publish
from pullscribe.sources.tables import empty_table, read_table

MERGE_EVERY = 16
# A key lookup reads a page from every part, so key-partitioned tables are compacted more often.
COMPACTION_THRESHOLD = 3
# When this setting is true, a job deletes the parts it wrote itself after compacting them.
# Readers that opened the table before the compaction must then restart.
EXPIRE_CONFIG_KEY = "spark.pullscribe.upserts.expire"


class Part(NamedTuple):
    """A directory holding the merged rows of upsert versions ``first`` through ``last``."""

    first: int
    last: int

    def under(self, path: str) -> str:
        """Return this part's directory under the table root ``path``."""
        return f"{path}/upserts-{self.first:08d}-{self.last:08d}"


def _list_parts(spark: SparkSession, path: str) -> list[Part]:
    return [
        Part(*map(int, name.split("-")[1:]))
        for name in list_names(spark, path, "upserts-*")
    ]


def list_active_parts(spark: SparkSession, path: str) -> list[Part]:
    """List the parts that have not been superseded by compaction, oldest first."""
    active_parts: list[Part] = []
    for part in sorted(
        _list_parts(spark, path), key=lambda part: (part.first, -part.last)
    ):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories superseded by compaction, which new readers no longer open.

    They are retained for queries that are still running. Delete them manually, or let
    long-running jobs expire them with :data:`EXPIRE_CONFIG_KEY`.
    """
    superseded = set(_list_parts(spark, path)) - set(list_active_parts(spark, path))
    return [part.under(path) for part in sorted(superseded)]


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table with atomic upserts.

    ``combine`` reduces rows matching the schema to one per key, and must give the same result
    when applied to its own partial results. Compacted parts are partitioned by ``day_column``
    so filters on it can prune historical data. If ``key_order`` is set, all parts are instead
    :mod:`clustered by lookup key <pullscribe.sources.by_key>` and then sorted by those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    day_column: str | None = None
    key_order: Sequence[str] = ()
    _written: set[Part] = field(default_factory=set, init=False, compare=False)

    def next_version(self) -> int:
        """Return the next version, which equals the number of committed upserts."""
        parts = list_active_parts(self.spark, self.path)
        return parts[-1].last + 1 if parts else 0

    def read(self) -> DataFrame:
        """Read the current table state, with one row per key."""
        parts = list_active_parts(self.spark, self.path)
        df = self._union(parts)
        return self._combined(df) if len(parts) > 1 else df.select(self.schema.names)

    def uncombined(self) -> DataFrame:
        """Read the active parts without merging, so callers can filter before combining."""
        return self._union(list_active_parts(self.spark, self.path))

    def upsert(
        self, df: DataFrame, version: int | None = None, unique: bool = False
    ) -> bool:
        """Commit ``df`` as the next upsert and return whether it was written.

        Versions start at 0, like streaming batch IDs. Retrying the latest version after a
        restart is idempotent. Any other out-of-sequence version means the caller and table are
        out of sync, and raises ``ValueError``. Set ``unique`` only if ``df`` already has one row
        per key; this skips the shuffle needed to combine rows.
        """
        expected_version = self.next_version()
        version = expected_version if version is None else version
        if version == expected_version:
            self._write(df, Part(version, version), unique)
        elif version < 0 or version != expected_version - 1:
            raise ValueError(
                f"{self.path} expects upsert {expected_version}, not {version}"
            )
        span = 1
        merge_factor = COMPACTION_THRESHOLD if self.key_order else MERGE_EVERY
        while (version + 1) % (span * merge_factor) == 0:
            span *= merge_factor
        self.merge(since=version + 1 - span)
        return version == expected_version

    def merge(self, since: int = 0) -> None:
        """Compact the parts from version ``since`` onward. A single part reads as a plain scan."""
        parts = [
            part
            for part in list_active_parts(self.spark, self.path)
            if part.first >= since
        ]
        if len(parts) < 2:
            return
        self._write(
            self._union(parts), Part(parts[0].first, parts[-1].last), unique=False
        )
        if self.spark.conf.get(EXPIRE_CONFIG_KEY, "false") == "true":
            for part in self._written.intersection(parts):
                fs, hadoop_path = get_filesystem_and_path(
                    self.spark, part.under(self.path)
                )
                fs.delete(hadoop_path, True)
        self._written.difference_update(parts)

    def _write(self, df: DataFrame, part: Part, unique: bool) -> None:
        output_df = self._conformed(df) if unique else self._combined(df)
        with publish(self.spark, part.under(self.path)) as staging:
            if self.key_order:
                write_by_key(output_df, staging, df.count(), self.key_order)
            elif self.day_column and part.first < part.last:
                rebalanced_df = output_df.hint("rebalance", self.day_column)
                rebalanced_df.write.parquet(staging, partitionBy=self.day_column)
            else:
                output_df.write.parquet(staging)
        self._written.add(part)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._conformed(self.combine(self._conformed(df)))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _union(self, parts: list[Part]) -> DataFrame:
        schema = (
            build_schema(self.schema, LAYOUT_SCHEMA) if self.key_order else self.schema
        )
        if not parts:
            return empty_table(self.spark, schema)
        part_dfs = [
            read_table(self.spark, part.under(self.path), schema) for part in parts
        ]
        return reduce(DataFrame.unionByName, part_dfs)
