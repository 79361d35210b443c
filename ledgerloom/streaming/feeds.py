"""Streaming ingestion into the batch jobs' stores. The streams need no state beyond those stores."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.jobs.corrections import BillingTable
from ledgerloom.jobs.files import FileJob
from ledgerloom.jobs.intake import quarantine_files
from ledgerloom.jobs.workbooks import RUN_TABLES
from ledgerloom.session import materialize, spread
from ledgerloom.sinks.store import Store
from ledgerloom.sources.files import read_folder
from ledgerloom.streaming.runner import start_stream


def start_corrections_stream(
    changes: DataFrame, table: BillingTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge changes into a billing table as they arrive. The merge is idempotent, so batches can be replayed."""
    return start_stream(
        changes,
        table.changes.store.path,
        lambda batch_df, _: table.merge(batch_df),
        trigger_interval,
    )


def start_file_posting_stream(
    files: DataFrame,
    store: Store,
    job: FileJob = FileJob(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Post files as they arrive, appending lines, log and uploads to ``store`` and quarantining unposted files.

    Each micro-batch is committed under its batch ID and skipped if that ID is already committed, so each
    file is posted exactly once. The store must have no other writer.
    """

    def post_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= store.next_number():
            _post_files(batch_df, store, job, batch_id)

    return start_stream(files, store.path, post_batch, trigger_interval)


def watch_folder(
    input_dir: str,
    store: Store,
    job: FileJob = FileJob(),
    poll_interval: str | None = None,
) -> None:
    """Like ``start_file_posting_stream``, but poll a directory, since Spark's file source would miss some files.

    A file is new until its path appears in the store's log, so each is posted exactly once, even across restarts.

    Args:
        poll_interval: an interval like '1 minute' at which to poll indefinitely. If omitted, the directory is read once.
    """
    poll_delay = (
        store.spark.sql(f"SELECT INTERVAL {poll_interval}").first()[0]
        if poll_interval
        else None
    )
    while True:
        new_files = read_folder(store.spark, input_dir)
        if store.latest():
            new_files = new_files.join(
                store.read("log").select(F.col("workbook_id").alias("file_id")),
                "file_id",
                "anti",
            )
        new_files = materialize(spread(new_files))
        if not new_files.isEmpty():
            _post_files(new_files, store, job, store.next_number())
        if poll_delay is None:
            return
        time.sleep(poll_delay.total_seconds())


def _post_files(files: DataFrame, store: Store, job: FileJob, commit_no: int) -> None:
    with store.commit(number=commit_no) as commit:
        run_log = job.post(commit, files).log.withColumnRenamed(
            "workbook_id", "file_id"
        )
        quarantine_files(commit, files, run_log.filter(F.col("status") != "posted"))
    store.fold_tables(*RUN_TABLES, "quarantine")
