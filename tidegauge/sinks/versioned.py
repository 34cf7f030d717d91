"""Versioned tables stored as immutable commit folders.

Every write goes to a new ``commit=<number>-<kind>-<tag>`` folder and becomes visible once Spark
writes its ``_SUCCESS`` marker. Writes are therefore atomic, and an interrupted write leaves the
table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from tidegauge.sinks.folders import get_folder_size, is_written, list_subfolders

# Upserting a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_deleted"

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)-(full|part)-(.*)")


class _Commit(NamedTuple):
    folder: str
    number: int
    is_full: bool
    tag: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table consisting of the latest full commit and all subsequent partial commits.

    If ``keys`` is set, each key's rows come from a single commit: the one that ranks highest by the
    ``newest`` columns, with ties going to the latest commit. The cost of an upsert therefore depends on
    the batch size, not the table size.

    For large tables, set ``spread_by`` to a subset of the keys. Reads repartition by these columns, with
    about one task per ``bytes_per_task`` of file data, before sorting to find each key's latest version.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    keys: Sequence[str] = ()
    newest: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 64
    spread_by: Sequence[str] = ()
    # Narrow rows take tens of times more space in a sort than in a compressed file.
    bytes_per_task: int = 3 * 2**20
    _completed: set[_Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return a snapshot of the current table. Later writes do not affect the returned DataFrame."""
        return self._present(self._resolved(self._live()))

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows of the latest commit with ``tag``, even if they have since been superseded."""
        return self._present(
            self._resolved(self._last(lambda commit: commit.tag == tag))
        )

    def lookup(
        self, lookup_df: DataFrame, keys: Sequence[str], time_key: str
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on ``keys`` and the key column ``time_key``.

        The minimum ``time_key`` in ``lookup_df`` is pushed down to the scan to skip files with older rows.
        """
        recent_df = self.read().filter(
            F.col(time_key) >= lookup_df.select(F.min(time_key)).scalar()
        )
        return recent_df.join(lookup_df, [*keys, time_key], "left_semi")

    def tags(self) -> list[str]:
        """Return the tags of completed commits, oldest first."""
        return [
            commit.tag
            for commit in self._commits()
            if commit.tag and self._is_complete(commit)
        ]

    def last_tag(self) -> str | None:
        """Return the tag of the latest completed tagged commit, without checking older commits."""
        return next(
            (commit.tag for commit in self._last(lambda commit: commit.tag)), None
        )

    def has(self, tag: str) -> bool:
        """Return whether a completed commit has this tag."""
        return bool(tag and self._last(lambda commit: commit.tag == tag))

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df``. Tagged writes are idempotent: repeating a completed ``tag`` is a no-op."""
        if not self.has(tag):
            self._write(df, "part", tag)

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df`` by key, keeping stored rows that are newer. ``df`` must have one version per key."""
        self.append(df, tag)
        self.compact_if_due()

    def compact_if_due(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the live commits into one, applying ``merge_fn``, if there are more than ``compact_after``."""
        live_commits = self._live()
        if len(live_commits) > self.compact_after:
            self.replace(merge_fn(self._resolved(live_commits)))

    def superseded(self) -> list[str]:
        """Return the commit folders that new readers no longer need, for a retention job to delete later.

        The latest tagged commit is always excluded because a restarted writer looks up its tag.
        """
        min_live_number = min((commit.number for commit in self._live()), default=0)
        last_tagged = self._last(lambda commit: commit.tag)
        stale_commits = [
            commit
            for commit in self._commits()
            if commit.number < min_live_number and commit not in last_tagged
        ]
        return [f"{self.path}/{commit.folder}" for commit in stale_commits]

    def _commits(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch, list_subfolders(self.spark, self.path)
            ),
        )
        return [
            _Commit(match[0], int(match[1]), match[2] == "full", match[3])
            for match in matches
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        if commit not in self._completed and is_written(
            self.spark, f"{self.path}/{commit.folder}"
        ):
            self._completed.add(commit)
        return commit in self._completed

    def _last(self, predicate: Callable[[_Commit], object]) -> list[_Commit]:
        """Return a list with the latest completed commit matching ``predicate``, or an empty list."""
        return list(
            islice(
                filter(self._is_complete, filter(predicate, reversed(self._commits()))),
                1,
            )
        )

    def _live(self) -> list[_Commit]:
        """Return the completed commits from the latest full commit onward, without checking older ones."""
        live_commits = []
        for commit in filter(self._is_complete, reversed(self._commits())):
            live_commits.append(commit)
            if commit.is_full:
                break
        return live_commits[::-1]

    def _fields(self) -> list[StructField]:
        return list(
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        commit_number = (
            max((commit.number for commit in self._commits()), default=0) + 1
        )
        columns = [column.name for column in self._fields()] + (
            [TOMBSTONE_COLUMN] if TOMBSTONE_COLUMN in df.columns else []
        )
        (
            df.select(columns)
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(f"{self.path}/commit={commit_number:09d}-{kind}-{tag}")
        )

    def _tasks_for(self, commits: list[_Commit]) -> int:
        """Return the partition count for ``commits``, rounded up to a multiple of the default parallelism."""
        parallelism = self.spark.sparkContext.defaultParallelism
        total_bytes = sum(
            get_folder_size(self.spark, f"{self.path}/{commit.folder}")
            for commit in commits
        )
        return parallelism * math.ceil(
            max(total_bytes, 1) / (self.bytes_per_task * parallelism)
        )

    def _resolved(self, commits: list[_Commit]) -> DataFrame:
        fields = self._fields() + (
            [StructField(TOMBSTONE_COLUMN, BooleanType())] if self.keys else []
        )
        if not commits:
            return (
                self.spark.range(0)
                .select(F.inline(F.array().cast(ArrayType(StructType(fields)))))
                .limit(0)
            )
        df = (
            self.spark.read.format(self.file_format)
            .schema(StructType([*fields, StructField("commit", StringType())]))
            .options(**self.options, basePath=self.path)
            .load([f"{self.path}/{commit.folder}" for commit in commits])
        )
        if self.keys and len(commits) > 1:
            if self.spread_by:
                df = df.repartition(self._tasks_for(commits), *self.spread_by)
            version_window = Window.partitionBy(*self.keys).orderBy(
                *map(F.desc, [*self.newest, "commit"])
            )
            df = df.withColumn("_age", F.rank().over(version_window)).filter("_age = 1")
        return df.select([column.name for column in fields])

    def _present(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
            if self.keys
            else df
        )


def publish_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the data read back from it."""
    table = VersionedTable(df.sparkSession, path, df.schema, file_format=file_format)
    table.replace(df)
    return table.read()
