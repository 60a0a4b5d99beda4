"""A Parquet table with immutable commits and idempotent writes for restartable jobs."""

import math
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.sources.folders import list_committed_writes, literal_path

_WHOLE = "whole"
_ADDED = "added"
_MERGED = "since"


class _Commit(NamedTuple):
    """A committed write. Its directory name is these four fields joined by dots."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def first(self) -> int:
        """The number of the earliest commit this one supersedes, or its own for an append."""
        if self.kind.startswith(_MERGED):
            return int(self.kind.removeprefix(_MERGED))
        return 0 if self.kind == _WHOLE else int(self.number)


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as a sequence of Parquet directories.

    Each write goes to a new directory and is committed only once Spark adds its ``_SUCCESS``
    marker, so an interrupted write leaves the table unchanged. Writes are idempotent: each has a
    label, and a write whose label is already committed is skipped.

    ``combine`` merges rows from different commits, for example by summing counts per key. It is
    applied on read, and must give the same result if some commits were already combined.
    ``order`` names the column that readers filter on. Setting either enables size-tiered
    compaction: ``max_parts`` directories covering similar numbers of writes are merged into one,
    sorted by ``order`` if set, so a row is rewritten only once each time the table grows by a
    factor of ``max_parts``.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_parts: int = 32
    order: str | None = None

    def labels(self) -> set[str]:
        """Return the labels of all commits, excluding compactions."""
        return {
            commit.label
            for commit in self._parts()
            if not commit.kind.startswith(_MERGED)
        }

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.combine(self.written()) if self.combine else self.written()

    def written(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the active commits without applying ``combine``, optionally filtered by label."""
        active_commits = _get_active_commits(self._parts())
        return self._scan(
            [
                commit
                for commit in active_commits
                if labels is None or commit.label in labels
            ]
        )

    def folder_of(self, label: str) -> str:
        """Return the directory of the commit with the given label."""
        return next(
            self._path(commit) for commit in self._parts() if commit.label == label
        )

    def add(self, label: str, rows: DataFrame) -> None:
        """Append rows to the table."""
        commits = self._parts()
        if (self.combine or self.order) and all(
            commit.label != label for commit in commits
        ):
            commits = self._compact(commits)
        self._write(commits, _ADDED, label, rows)

    def replace(self, label: str, rows: DataFrame) -> None:
        """Replace the table's contents. Readers of earlier snapshots are unaffected."""
        self._write(self._parts(), _WHOLE, label, rows)

    def _parts(self) -> list[_Commit]:
        return [
            _Commit(*name.split("."))
            for name in list_committed_writes(self.spark, self.folder)
        ]

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/{'.'.join(commit)}"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        paths = [literal_path(self._path(commit)) for commit in commits]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _compact(self, commits: list[_Commit]) -> list[_Commit]:
        while (
            len(candidates := _get_active_commits(commits)[-self.max_parts :])
            == self.max_parts
        ):
            write_counts = (
                int(commit.number) - commit.first + 1 for commit in candidates
            )
            if (
                len({int(math.log(count, self.max_parts)) for count in write_counts})
                > 1
            ):
                break
            merged_df = (
                self.combine(self._scan(candidates))
                if self.combine
                else self._scan(candidates)
            )
            compacted_df = merged_df.orderBy(self.order) if self.order else merged_df
            self._write(
                commits,
                f"{_MERGED}{candidates[0].first}",
                uuid.uuid4().hex,
                compacted_df,
            )
            commits = self._parts()
        return commits

    def _write(
        self, commits: list[_Commit], kind: str, label: str, rows: DataFrame
    ) -> None:
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, not {label!r}"
            )
        if any(commit.label == label for commit in commits):
            return
        commit_number = int(commits[-1].number) + 1 if commits else 0
        commit = _Commit(f"{commit_number:010d}", kind, label, uuid.uuid4().hex[:12])
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(commit))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later one."""
    active_commits: list[_Commit] = []
    for commit in reversed(commits):
        if not active_commits or int(commit.number) < active_commits[-1].first:
            active_commits.append(commit)
    return active_commits[::-1]
