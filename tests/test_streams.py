"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pytest

from ledgerloom.billing import AMOUNTS
from ledgerloom.jobs.corrections import BillingTable
from ledgerloom.plans import streams_sql
from ledgerloom.sinks.store import Store
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.feeds import (
    start_corrections_stream,
    start_file_posting_stream,
    watch_folder,
)
from ledgerloom.streaming.live_tables import (
    DAILY_CORRECTIONS,
    INVOICE_TOTALS,
    VOUCHER_CHECKS,
)
from tests.support.builders import (
    csv_bytes,
    make_data_row,
    delivered,
    sheet,
    xlsx_bytes,
)
from tests.support.tables import (
    assert_matches_sql,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so the last batch is replayed."""
    commit_file = max(
        Path(output_dir).rglob("_progress/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in (commit_file, commit_file.with_name(f".{commit_file.name}.crc")):
        path.unlink(missing_ok=True)


def deliver_with_simulated_crash(
    rows: list[dict], table: str, input_dir: Path, output_dir: str, run_stream
) -> None:
    """Stream the rows in random order as three files, simulating a crash after the second."""
    rows = Random(0).sample(rows, len(rows))
    for part in (0, 1):
        write_tables(input_dir, **{table: rows[part::3]})
    run_stream()
    remove_last_checkpoint_commit(output_dir)
    write_tables(input_dir, **{table: rows[2::3]})
    run_stream()


@pytest.mark.parametrize(
    ("live_table", "table", "sql"),
    [
        (INVOICE_TOTALS, "billing_records", streams_sql.STREAM_INVOICE_TOTALS),
        (DAILY_CORRECTIONS, "billing_changes", streams_sql.STREAM_DAILY_CORRECTIONS),
        (VOUCHER_CHECKS, "upload_lines", streams_sql.STREAM_UPLOAD_CHECKS),
    ],
    ids=["invoice totals", "daily corrections", "voucher checks"],
)
@pytest.mark.usefixtures("folding_early")
def test_live_table_counts_rows_exactly_once_without_state_store(
    spark, awkward_dir, tmp_path, output, live_table, table, sql
):
    def run_stream():
        query = live_table.start(
            stream_table(spark, str(tmp_path), table, files_per_batch=1), output
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []

    deliver_with_simulated_crash(
        read_rows(awkward_dir, table), table, tmp_path, output, run_stream
    )
    assert_matches_sql(live_table.read(spark, output), awkward_dir, sql)


def test_latest_corrections_are_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, output
):
    table = BillingTable(spark, output)

    def run_stream():
        changes_df = stream_table(
            spark, str(tmp_path), "billing_changes", files_per_batch=1
        )
        start_corrections_stream(changes_df, table).awaitTermination()

    deliver_with_simulated_crash(
        read_rows(awkward_dir, "billing_changes"),
        "billing_changes",
        tmp_path,
        output,
        run_stream,
    )
    latest_changes_df = table.changes.read().drop("received_at", *AMOUNTS)
    actual_df = latest_changes_df.select(
        "record_id", *latest_changes_df.drop("record_id").columns
    )
    assert_matches_sql(actual_df, awkward_dir, streams_sql.STREAM_LATEST_CORRECTIONS)


def test_each_file_is_posted_or_quarantined_exactly_once(spark, tmp_path, output):
    store = Store(spark, output)
    contents = [
        xlsx_bytes(sheet(make_data_row(1))),
        csv_bytes(sheet(make_data_row(0))),
        csv_bytes(sheet(make_data_row(2))),
        b"no zip",
    ]
    files = list(
        map(
            delivered,
            range(4),
            ["first.xlsx", "idle.csv", "second.csv", "broken.xlsx"],
            contents,
        )
    )

    def run_stream():
        start_file_posting_stream(
            stream_table(spark, str(tmp_path), "billing_files"), store
        ).awaitTermination()

    deliver_with_simulated_crash(files, "billing_files", tmp_path, output, run_stream)
    assert collect_sorted_tuples(store.read("lines"), "amount") == [
        (-2,),
        (-1,),
        (1,),
        (2,),
    ]
    quarantined = collect_sorted_tuples(store.read("quarantine"), "file_name", "status")
    assert quarantined == [("broken.xlsx", "unreadable"), ("idle.csv", "no_lines")]
    assert len(list(Path(output).rglob("*.xlsx"))) == 2


@pytest.mark.usefixtures("folding_early")
def test_watch_folder_ingests_underscore_prefixed_paths_and_empty_files(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    store = Store(spark, output)
    (input_dir / "_dir").mkdir(parents=True)
    file_batches = [
        {"_april.csv": csv_bytes(sheet(make_data_row(1))), "empty.csv": b""},
        {},
        {"_dir/x.xlsx": xlsx_bytes(sheet(make_data_row(2)))},
    ]
    for files in file_batches:
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        watch_folder(str(input_dir), store)

    log_rows = collect_sorted_tuples(
        store.read("log"), "file_name", "status", "credit_total"
    )
    assert log_rows == [
        ("_april.csv", "posted", 1),
        ("empty.csv", "empty", 0),
        ("x.xlsx", "posted", 2),
    ]
    assert collect_sorted_tuples(
        store.read("quarantine"), "file_name", "file_bytes"
    ) == [("empty.csv", b"")]
    assert (len(store.commits()), len(list(Path(output).rglob("*.xlsx")))) == (1, 2)
