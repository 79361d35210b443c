"""Resumable batch processing for large sets of workbooks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.jobs.workbooks import (
    DEFAULT_OPTIONS,
    RUN_TABLES,
    UploadOptions,
    WorkbookRun,
    build_manifest,
    post_manifest,
)
from ledgerloom.operators.records import standard_sheets
from ledgerloom.rules import ENGINE_RULES
from ledgerloom.session import new_work_dir
from ledgerloom.settings import DEFAULT_SETTINGS, RunSettings
from ledgerloom.sinks.store import Store

_ROW_GROUP_BYTES = 256 * 1024


@dataclass(frozen=True)
class WorkbookBatch:
    """Processes workbooks that are not yet in the store's run log, one chunk at a time.

    Each chunk's log entries, lines and uploads are committed atomically, so rerunning after an
    interruption never loses or duplicates an upload.

    Attributes:
        workbooks_per_portion: Target chunk size. Chunks grow if their count would exceed ``max_portions``.
    """

    store: Store
    settings: RunSettings = DEFAULT_SETTINGS
    options: UploadOptions = DEFAULT_OPTIONS
    workbooks_per_portion: int = 500
    max_portions: int = 16

    def run(self, workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
        """Process all pending workbooks and return the full run log."""
        for _ in self.portions(workbooks, sheet_rows):
            pass
        return self.store.read("log")

    def portions(
        self, workbooks: DataFrame, sheet_rows: DataFrame
    ) -> Iterator[WorkbookRun]:
        """Process one chunk per iteration, yielding its result after it is committed."""
        is_resumed = bool(self.store.commits())
        pending = (
            workbooks.join(self.store.read("log"), "workbook_id", "anti")
            if is_resumed
            else workbooks
        )
        pending_count = pending.count()
        if is_resumed and not pending_count:
            return
        bounds = _compute_id_boundaries(
            pending,
            min(
                math.ceil(pending_count / self.workbooks_per_portion), self.max_portions
            ),
        )
        chunk_id = sum(
            ((F.col("workbook_id") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        chunked_df = (
            _write_partitioned_rows(sheet_rows, chunk_id)
            if bounds
            else sheet_rows.withColumn("portion_no", chunk_id)
        )
        for index in range(len(bounds) + 1):
            chunk_rows = chunked_df.filter(F.col("portion_no") == index)
            manifest = build_manifest(
                standard_sheets(chunk_rows),
                pending.filter(chunk_id == index),
                self.settings,
            )
            with self.store.commit() as commit:
                chunk_run = post_manifest(
                    commit, chunk_rows, manifest, ENGINE_RULES, self.options
                )
            self.store.fold_tables(*RUN_TABLES)
            yield chunk_run


def _compute_id_boundaries(workbooks: DataFrame, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of about ``num_ranges`` evenly sized id ranges, omitting the last."""
    if num_ranges <= 1:
        return []
    quantiles = F.percentile_approx(
        "workbook_id", [i / num_ranges for i in range(1, num_ranges)]
    )
    return sorted(set(workbooks.agg(quantiles).first()[0]))


def _write_partitioned_rows(sheet_rows: DataFrame, chunk_id: Column) -> DataFrame:
    """Write the rows partitioned by chunk and read them back, so each chunk scans only its own partition.

    A chunk is often a single file, and Spark assigns each row group to one task. Sheets compress so well that a
    default-sized row group would hold a million rows, so small row groups are used to spread work across all cores.
    """
    spark = sheet_rows.sparkSession
    chunked_df = sheet_rows.withColumn("portion_no", chunk_id)
    path = new_work_dir(spark, "portions")
    chunked_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "portion_no"
    ).parquet(path)
    return spark.read.schema(chunked_df.schema).parquet(path)
