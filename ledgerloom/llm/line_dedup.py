"""Incremental line-level deduplication across documents.

A line's *key* is the line trimmed of ASCII whitespace, with A to Z lowercased. The first document containing
a key keeps all its lines with that key, and they are removed from every other document. Keys shorter
than ``min_chars`` are not deduplicated. Keys are compared by their SHA-256 hash, truncated to 128 bits.

Previously seen keys are stored in sorted, bucketed *runs*. Each batch is anti-joined against every run with a
sort-merge join that does not shuffle the run, and the remaining keys become a new level-0 run. Small runs are
periodically compacted into a single run on the next level, so the run count is logarithmic in the batch count.

A null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty.
Rows with the same id count as one document, and rows with a null id count as one document ordered last in its
batch. Every row is returned, and empty input produces empty output. Long texts are not truncated, and other
columns pass through regardless of their names.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import pack_documents, row_key, staged, unpack_documents
from ledgerloom.llm.text import (
    ASCII_WHITESPACE,
    ascii_lower,
    null_to_empty,
    drop_elements,
)
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.store import Commit, Store

MIN_CHARS = 10


class IndexRun(NamedTuple):
    level: int
    batches: int
    folder: str


class DedupResult(NamedTuple):
    """``documents`` has the input's columns; ``report`` has doc_id, n_lines, n_dropped and the deduplicated text."""

    documents: DataFrame
    report: DataFrame


class LineIndex:
    """An index of line hashes, stored as sorted runs in one folder. Each batch is committed atomically.

    Args:
        buckets: number of files per run, fixed by the first batch. Defaults to the session's shuffle partitions.
        fanout: number of level-0 runs that triggers compaction, and the size ratio between adjacent levels.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.store = Store(spark, folder)
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[IndexRun] = []
        if latest := self.store.latest():
            manifest = latest.read_note("runs")
            self.buckets = manifest["buckets"]
            self.runs = [IndexRun(*run) for run in manifest["runs"]]

    def dedup_batch(
        self, docs: DataFrame, batch_id: int, min_chars: int = MIN_CHARS
    ) -> DedupResult:
        """Remove lines seen in earlier batches or under a smaller ``doc_id`` in this one. Batch ids must increase.

        Retries are idempotent: replaying a batch with the same id changes nothing and returns the same rows.
        """
        lines = _hash_lines(docs, min_chars)
        return _keep_first_occurrences(docs, lines, self.admit(lines, batch_id))

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of ``(line_hash, doc_id)`` and return each new hash with its smallest ``doc_id``."""
        if batch_id < self.store.next_number():
            return self._read(f"{self.store.numbered(batch_id).name}/level-0")

        first_occurrences = lines.groupBy("line_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        unseen = first_occurrences.repartition(self.buckets, "line_hash")
        for run in self.runs:
            unseen = unseen.join(
                self._read(run.folder).hint("merge"), "line_hash", "anti"
            )
        with self.store.commit(number=batch_id) as commit:
            new_run = self._write(unseen, commit, level=0, batches=1)
            runs = self._compacted([*self.runs, new_run], commit)
            commit.write_note("runs", {"buckets": self.buckets, "runs": runs})
        self.runs = runs
        return self._read(new_run.folder)

    def _compacted(self, runs: list[IndexRun], commit: Commit) -> list[IndexRun]:
        """Compact level 0 into the next level once it is full, cascading through any levels that would fill up."""
        level = 0
        while sum(run.batches for run in runs if run.level <= level) >= self.fanout ** (
            level + 1
        ):
            level += 1
        if level == 0:
            return runs
        runs_to_merge = [run for run in runs if run.level <= level]
        rows = reduce(
            DataFrame.union, (self._read(run.folder) for run in runs_to_merge)
        )
        # Spark would optimise away a plain repartition of bucketed tables, making every task write to every bucket.
        rows = rows.repartitionById(
            self.buckets, F.pmod(F.hash("line_hash"), F.lit(self.buckets))
        )
        merged = self._write(
            rows, commit, level, batches=sum(run.batches for run in runs_to_merge)
        )
        return [*(run for run in runs if run.level > level), merged]

    def _write(
        self, rows: DataFrame, commit: Commit, level: int, batches: int
    ) -> IndexRun:
        run = IndexRun(level, batches, f"{commit.name}/level-{level}")
        with self._table_name() as name:
            writer = rows.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(name, "parquet", path=f"{self.store.path}/{run.folder}")
        return run

    def _read(self, folder: str) -> DataFrame:
        with self._table_name() as name:
            self.store.spark.sql(
                f"CREATE TABLE {name} (line_hash binary, doc_id bigint) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION :path",
                args={"path": f"{self.store.path}/{folder}"},
            )
            return self.store.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files intact.

        Spark reads bucketing metadata only from its catalog, so each run must be registered there briefly.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4
) -> DedupResult:
    """Deduplicate lines across documents, keeping each key only in the smallest ``doc_id`` that contains it.

    The corpus is hashed once and added to a new index in ascending id ranges. The number of batches bounds the
    size of each shuffle and does not affect the result.
    """
    index = LineIndex(docs.sparkSession, new_work_dir(docs.sparkSession, "line-index"))
    lines = _hash_lines(docs, min_chars)
    quantiles = [batch_id / batches for batch_id in range(1, batches + 1)]
    upper_bounds = (
        lines.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    batch = sum(
        (
            F.when(F.col("doc_id") <= bound, 0).otherwise(1)
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )
    first_occurrences = [
        index.admit(lines.filter(batch == batch_id), batch_id)
        for batch_id in range(batches)
    ]
    return _keep_first_occurrences(
        docs, lines, reduce(DataFrame.union, first_occurrences)
    )


def _lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    stripped = F.transform(
        _lines("text"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE))
    )
    lines = docs.select(
        row_key(), F.posexplode(stripped).alias("line_no", "line")
    ).filter(F.length("line") >= min_chars)
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    return staged(
        lines.select("key", "line_no", "key.doc_id", line_hash.alias("line_hash")),
        "lines",
    )


def _keep_first_occurrences(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DedupResult:
    """Remove each hashed line from all documents except the one it first occurred in.

    Joining on both hash and id avoids skew from lines that appear in most documents.
    """
    first_occurrences = first_occurrences.toDF("owned_hash", "owner")
    is_first = (F.col("line_hash") == F.col("owned_hash")) & F.col("doc_id").eqNullSafe(
        F.col("owner")
    )
    dropped_lines = (
        lines.join(first_occurrences, is_first, "anti")
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    rows = pack_documents(docs).join(
        staged(dropped_lines, "dropped-lines"), "key", "left"
    )

    text = F.col("doc.text")
    deduped_text = F.when(F.isnull("dropped"), text).otherwise(
        F.array_join(drop_elements(_lines(text), F.col("dropped")), "\n")
    )
    report = rows.select(
        "doc.doc_id",
        F.size(_lines(text)).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
        deduped_text.alias("text"),
    )
    return DedupResult(unpack_documents(rows, deduped_text), report)
