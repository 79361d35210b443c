"""An output folder that a job fills in all-or-nothing steps.

Each step, a *commit*, writes plain Parquet tables and upload files into a new subfolder and then
drops an empty marker into ``_commits``. Readers see only marked subfolders, so a job that dies
half-way leaves no trace in the result, and a rerun replaces earlier output by superseding it.
A store that is added to for ever *folds* its newest commits into one from time to time, so that reading
stays cheap. Nothing is ever overwritten or deleted. One job at a time may write to a store.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.ordering import latest_per_key
from ledgerloom.paths import resolve_hadoop_path, qualify_path

MAX_COMMITS = 16

_MARKERS = "_commits"
# Markers are grouped into subdirectories so that a long-running stream does not have to list them all.
_MARKERS_PER_FOLDER = 500


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to the same store concurrently."""


@dataclass(frozen=True)
class Commit:
    """The output directory of one atomic write. It supersedes the other commits from ``first`` to ``number``."""

    spark: SparkSession
    path: str
    number: int
    first: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{table}")

    def folder(self, name: str) -> str:
        """Create a subdirectory, so that it exists even if no files are written, and return its path."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        fs.mkdirs(path)
        return path.toString()

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(f"{self.path}/{table}", "parquet", schema)

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a JSON sidecar file without running a Spark job."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}.json")
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(value).encode())

    def read_note(self, name: str) -> Any:
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}.json")
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())


def read_commits(commits: Sequence[Commit], table: str) -> DataFrame:
    """Read a table from one or more commits in a single scan."""
    return commits[0].spark.read.parquet(
        *(f"{commit.path}/{table}" for commit in commits)
    )


class Store:
    """The commits in one output folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first, without listing fully superseded marker groups."""
        commits, superseded_from = [], math.inf
        for group in self._listing(_MARKERS):
            for commit in (
                self._marked_in(group)
                if int(group) * _MARKERS_PER_FOLDER < superseded_from
                else []
            ):
                if commit.number < superseded_from:
                    commits.append(commit)
                    superseded_from = commit.first
        return commits[::-1]

    def latest(self) -> Commit | None:
        return next(self._newest_first(), None)

    def numbered(self, number: int) -> Commit:
        """Return the commit with the given number, even if a later one has superseded it."""
        for commit in self._newest_first():
            if commit.number == number:
                return commit
        raise FileNotFoundError(f"{self.path} has no commit {number}")

    def next_number(self) -> int:
        """Return the next commit number, or 0 if the store is empty."""
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def commit(
        self, replace: bool = False, number: int | None = None
    ) -> AbstractContextManager[Commit]:
        """Open a commit that becomes visible when the ``with`` block exits without an error.

        Args:
            replace: supersede all earlier commits instead of appending to them.
            number: an explicit commit number. Defaults to the next one.

        Raises:
            ConcurrentWriteError: another job committed in the meantime, so this commit may be based on stale data.
        """
        next_number = self.next_number()
        return self._open(
            next_number if number is None else number,
            "replace" if replace else "add",
            next_number,
        )

    def fold(
        self,
        merge_fn: Callable[[Sequence[Commit], Commit], None],
        max_commits: int | None = None,
    ) -> None:
        """Compact the newest commits into one with ``merge_fn`` if more than ``max_commits`` are active.

        Compaction is tiered: an older commit is included only once the newer ones span as many commit numbers as it
        does. Each row is rewritten O(log n) times and full rewrites get increasingly rare. No commit number is consumed.
        """
        commits = self.commits()
        max_commits = max_commits or MAX_COMMITS
        if len(commits) <= max_commits:
            return
        last_number = commits[-1].number
        start = len(commits) - max(2, max_commits // 2)
        while (
            start
            and commits[start - 1].number - commits[start - 1].first
            <= last_number - commits[start].first
        ):
            start -= 1
        with self._open(
            last_number, f"from{commits[start].first}", last_number + 1
        ) as commit:
            merge_fn(commits[start:], commit)

    def fold_tables(
        self, *tables: str, max_commits: int | None = None, **transforms: Callable
    ) -> None:
        """Compact with ``fold``, copying ``tables`` unchanged and applying ``transforms`` to the tables they name."""

        def merge_commits(commits: Sequence[Commit], target: Commit) -> None:
            for table in tables:
                target.write(table, read_commits(commits, table))
            for table, transform in transforms.items():
                target.write(table, transform(read_commits(commits, table)))

        self.fold(merge_commits, max_commits)

    @contextmanager
    def _open(
        self, number: int, kind: str, expected_next_number: int
    ) -> Iterator[Commit]:
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield self._named(name)
        if self.next_number() != expected_next_number:
            raise ConcurrentWriteError(
                f"another job wrote to {self.path}; {name} is not committed"
            )
        fs, marker = resolve_hadoop_path(
            self.spark,
            f"{self.path}/{_MARKERS}/{number // _MARKERS_PER_FOLDER:08d}/{name}",
        )
        fs.create(marker, False).close()

    def _named(self, name: str) -> Commit:
        number, kind, _ = name.split("-")
        first_number = {"add": number, "replace": 0}.get(
            kind, kind.removeprefix("from")
        )
        return Commit(self.spark, f"{self.path}/{name}", int(number), int(first_number))

    def _marked_in(self, group: str) -> list[Commit]:
        """List a group's commits, newest first. By name, a compaction precedes the append with the same number."""
        return list(map(self._named, self._listing(f"{_MARKERS}/{group}")))

    def _newest_first(self) -> Iterator[Commit]:
        for group in self._listing(_MARKERS):
            yield from self._marked_in(group)

    def _listing(self, subdir: str) -> list[str]:
        fs, directory = resolve_hadoop_path(self.spark, f"{self.path}/{subdir}")
        entries = fs.listStatus(directory) if fs.exists(directory) else []
        return sorted((entry.getPath().getName() for entry in entries), reverse=True)

    def read(self, table: str, if_empty: StructType | str | None = None) -> DataFrame:
        """Read a table from all active commits.

        If there are none, return an empty DataFrame with the ``if_empty`` schema, or raise if no schema is given.
        """
        if commits := self.commits():
            return read_commits(commits, table)
        if if_empty is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self.spark.createDataFrame([], if_empty)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the incoming rows, and reads select the highest ``version`` for each key, which
    defaults to its latest commit. Writing a batch is therefore idempotent.
    """

    store: Store
    keys: tuple[str, ...]
    version: tuple[str, ...] = ("commit_no",)
    max_commits: int = MAX_COMMITS

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows. ``rows`` must have at most one row per key."""
        with self.store.commit() as commit:
            commit.write(
                "rows",
                rows.withColumn("commit_no", F.lit(commit.number).cast("bigint")),
            )
        self.store.fold_tables(rows=self._latest, max_commits=self.max_commits)

    def read(self, if_empty: StructType | str | None = None) -> DataFrame:
        """Return the current row for each key. See ``Store.read`` for ``if_empty``."""
        rows = self.store.read("rows", if_empty)
        return (self._latest(rows) if len(self.store.commits()) > 1 else rows).drop(
            "commit_no"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.version)
