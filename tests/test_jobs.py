"""Tests for batch job output, including reruns, interruptions and late-arriving data."""

import logging
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import gate, intake, workbooks
from ledgerloom.jobs.batch import WorkbookBatch, _write_partitioned_rows
from ledgerloom.jobs.consolidated import export_packages, run_consolidated
from ledgerloom.jobs.corrections import BillingTable
from ledgerloom.jobs.current_uploads import CurrentUploads
from ledgerloom.operators.checks import check_vouchers
from ledgerloom.rules import ENGINE_RULES, SCRIPT_RULES
from ledgerloom.sinks.store import Store
from ledgerloom.template import CAPTIONS
from tests.support.builders import (
    make_change,
    make_data_row,
    make_record,
    sheet,
    sheet_rows,
    workbook,
)
from tests.support.tables import to_dataframe, collect_sorted_tuples


@pytest.fixture
def records(spark):
    return lambda *rows: to_dataframe(spark, "billing_records", rows)


@pytest.fixture
def faulty_upload(spark):
    lines = [(1, "40", 5), (1, "50", -4), (2, "40", 999), *[(2, "50", -1)] * 999]
    rows = [
        dict(zip(["serial_no", "posting_key", "amount"], line), row_no=n)
        for n, line in enumerate(lines)
    ]
    return to_dataframe(
        spark,
        "upload_lines",
        [{"upload_id": 1, "currency": "EUR", **row} for row in rows],
    )


def test_workbook_run_logs_reason_for_skipped_workbooks(spark, output):
    valid_row = make_data_row(1)
    unbilled_row = make_data_row(1, billed_status="Unbilled")
    sheets = {
        1: sheet(valid_row, unbilled_row),
        2: sheet(valid_row),
        4: [valid_row],
        5: sheet(valid_row[:60]),
        6: sheet(valid_row[:88]),
    }
    workbook_records = [
        workbook(1, folder="../south"),
        workbook(2, company_code="6k"),
        *map(workbook, range(3, 8)),
    ]
    rows = to_dataframe(
        spark,
        "sheet_rows",
        sheet_rows(sheets | {7: sheet(unbilled_row), 8: sheet(valid_row)}),
    )
    run = workbooks.run_workbooks(
        rows, output, to_dataframe(spark, "workbooks", workbook_records)
    )

    statuses = [
        "posted",
        "bad_company_code",
        "no_sheet",
        "no_header",
        "needs_mapping",
        "incomplete",
        "no_lines",
    ]
    assert collect_sorted_tuples(run.log, "workbook_id", "status") == list(
        enumerate(statuses, 1)
    )
    assert collect_sorted_tuples(
        run.log.filter("workbook_id = 1"), "data_rows", "excluded_rows", "kept_rows"
    ) == [(2, 1, 1)]
    [upload] = Path(output).parent.rglob("*.xlsx")
    assert (upload.name, f"file:{upload.parent.parent}") == (
        "JV_Upload_Feb26_1.xlsx",
        run.upload_folder,
    )


@pytest.mark.parametrize(
    ("rules", "debits"), [(SCRIPT_RULES, [(Decimal("-310.50"),)]), (ENGINE_RULES, [])]
)
def test_only_script_rules_parse_amount_with_leading_nbsp(spark, output, rules, debits):
    rows = to_dataframe(
        spark, "sheet_rows", sheet_rows({1: sheet(make_data_row("\u00a0310.5"))})
    )
    assert (
        collect_sorted_tuples(
            workbooks.run_workbooks(rows, output, rules=rules).lines.filter(
                "amount < 0"
            ),
            "amount",
        )
        == debits
    )


def test_batch_reads_each_sheet_row_once_across_chunks(spark, output, counting_reads):
    workbooks_df = to_dataframe(spark, "workbooks", list(map(workbook, range(6))))
    sheets = dict.fromkeys(range(6), sheet(make_data_row(1)))
    rows, rows_read = counting_reads(
        to_dataframe(spark, "sheet_rows", sheet_rows(sheets))
    )
    batch = WorkbookBatch(Store(spark, output), workbooks_per_portion=1, max_portions=2)
    assert (len(list(batch.portions(workbooks_df, rows))), rows_read.value) == (
        2,
        6 * 4,
    )


def test_chunk_from_single_file_is_read_by_multiple_tasks(spark):
    cells = F.expr("transform(sequence(1, 10), n -> sha2(concat(id, '-', n), 256))")
    rows = spark.range(12_000, numPartitions=1).select(
        F.col("id").alias("workbook_id"), cells.alias("cells")
    )
    chunk_df = _write_partitioned_rows(
        rows, (F.col("workbook_id") >= 6_000).cast("int")
    ).filter("portion_no = 1")
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            chunk_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 3_000


def test_interrupted_batch_resumes_without_missing_or_duplicate_uploads(
    spark, output, monkeypatch
):
    workbooks_df = to_dataframe(spark, "workbooks", list(map(workbook, range(4))))
    rows = to_dataframe(
        spark, "sheet_rows", sheet_rows({n: sheet(make_data_row(n)) for n in range(4)})
    )
    batch = WorkbookBatch(Store(spark, output), workbooks_per_portion=2)
    chunks = batch.portions(workbooks_df, rows)
    next(chunks)

    def fail_after_writing_files(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workbooks, "WorkbookRun", fail_after_writing_files)
        next(chunks)
    assert collect_sorted_tuples(batch.store.read("log"), "workbook_id") == [(0,), (1,)]

    for _ in range(2):
        assert collect_sorted_tuples(
            batch.run(workbooks_df, rows), "workbook_id", "credit_total"
        ) == [(n, n) for n in range(4)]
        assert collect_sorted_tuples(batch.store.read("manifest"), "workbook_id") == [
            (1,),
            (2,),
            (3,),
        ]


@pytest.mark.parametrize(
    "batches",
    [[[1, 4], [2, 3], [2]], [[2, 3], [1, 4]]],
    ids=["in order, and again", "reversed"],
)
@pytest.mark.usefixtures("folding_early")
def test_current_uploads_keep_latest_workbook_with_vouchers(spark, output, batches):
    workbooks_by_id = {
        1: workbook(1, day=1),
        2: workbook(2, day=2),
        3: workbook(3, day=3),
        4: workbook(4, month_label="Apr'25"),
    }
    billing_rows = {
        1: [make_data_row(1), make_data_row(1, invoice_no="B")],
        2: [make_data_row(2)],
        3: [make_data_row(0)],
        4: [make_data_row(4)],
    }
    rows = to_dataframe(
        spark,
        "sheet_rows",
        sheet_rows(
            {workbook_id: sheet(*data) for workbook_id, data in billing_rows.items()}
        ),
    )
    uploads = CurrentUploads(Store(spark, output))
    for batch in batches:
        uploads.apply(
            to_dataframe(
                spark,
                "workbooks",
                [workbooks_by_id[workbook_id] for workbook_id in batch],
            ),
            rows,
        )
    credits = uploads.lines().filter("line_no = 0")
    assert collect_sorted_tuples(credits, "file_label", "workbook_id", "amount") == [
        ("Apr25", 4, 4),
        ("Feb26", 2, 2),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_consolidated_rerun_overwrites_upload_with_sorted_files(spark, records, output):
    run_consolidated(records(make_record(1, 9.0)), output)
    run = run_consolidated(
        records(*(make_record(n, 1.0, invoice_no=f"INV-{n % 7}") for n in range(700))),
        output,
    )

    upload = pq.ParquetDataset(
        sorted(Path(run.path.removeprefix("file:")).glob("upload/*.parquet"))
    ).read()
    assert upload.column_names == list(CAPTIONS.values())
    assert upload["Reference"].to_pylist() == [
        serial_no for serial_no in range(1, 8) for _ in range(101)
    ]
    assert upload["Amount"].to_pylist() == ([100] + [-1] * 100) * 7
    store = Store(spark, f"{output}/JV_Upload_Feb26")
    assert collect_sorted_tuples(store.read("control_total")) == [(7, 707, 700, 0)]
    assert collect_sorted_tuples(
        store.read("record_counts"), "loaded", "engine_kept"
    ) == [(700, 700)]


def test_consolidated_run_checkpoints_records_instead_of_lines(
    records, output, calls_to
):
    duplicates = [make_record(1, None, 2.0, emp_no_ref=None)] * 2
    billing_df = records(
        make_record(None, 2.675),
        *duplicates,
        make_record(2),
        make_record(3, 5.0, invoice_no=None),
    )
    checkpoints = calls_to(type(billing_df), "checkpoint")
    run = run_consolidated(billing_df, output, rules=SCRIPT_RULES)

    lines = collect_sorted_tuples(run.lines, "line_no", "amount", "ref_key_3")
    expected_nonzero = [
        (0, Decimal("6.67"), None),
        (1, Decimal("-2.67"), "E1"),
        (14, -2, "W1"),
        (20, -2, "W1"),
    ]
    assert (len(lines), [line for line in lines if line[1]]) == (25, expected_nonzero)
    assert max(df.count() for _, df in checkpoints) == 4


@pytest.mark.parametrize("job", [run_consolidated, export_packages])
def test_empty_run_raises_and_writes_nothing(records, output, job):
    with pytest.raises(gate.EmptyRunError):
        job(
            records(
                make_record(1, 0.009), make_record(2, 5.0, billed_status="Unbilled")
            ),
            output,
        )
    assert not Path(output).exists()


def test_invalid_vouchers_raise_in_strict_mode_and_are_logged_otherwise(
    spark, faulty_upload, caplog
):
    with pytest.raises(gate.FaultyVouchersError, match="2 vouchers") as exc_info:
        gate.report_invalid_vouchers(check_vouchers(faulty_upload))
    assert (
        spark.read.parquet(
            re.search("all listed in (.*?), among", str(exc_info.value))[1]
        ).count()
        == 2
    )
    with caplog.at_level(logging.WARNING):
        gate.report_invalid_vouchers(check_vouchers(faulty_upload), strict=False)
    assert "'line_count': 1000" in caplog.text


def test_stale_changes_do_not_override_newer_upserts_or_deletes(spark, records, output):
    newer = [
        make_change(1, 1, 9, 10.0),
        make_change(2, 2, 9),
        make_change(5, 4, 9, 40.0),
    ]
    older = [
        make_change(3, 1, 1),
        make_change(6, 2, 1, 20.0),
        make_change(4, 4, 9, 41.0),
    ]
    table = BillingTable(spark, output)
    table.load(records(make_record(1, 1.0), make_record(2, 2.0), make_record(3, 3.0)))
    assert table.read().count() == 3
    for batch in (newer, older, older):
        table.merge(to_dataframe(spark, "billing_changes", batch))
    assert collect_sorted_tuples(
        table.read(), "record_id", "gl_742234", "last_change_id"
    ) == [(1, 10, 1), (3, 3, None), (4, 40, 5)]


def test_excluded_records_are_quarantined_unmodified(spark, records, output):
    intake.quarantine_excluded(
        records(make_record(1, 1.0), make_record(2, 1e20, invoice_no=" INV ")), output
    )
    quarantined = collect_sorted_tuples(
        Store(spark, output).read("quarantine"),
        "record_id",
        "invoice_no",
        "gl_742234",
        "reason",
    )
    assert quarantined == [(2, " INV ", 1e20, "no_amounts")]


def test_sheets_that_cannot_be_loaded_are_quarantined(spark, output):
    rows = sheet_rows(
        {1: sheet(make_data_row(1)), 2: sheet(make_data_row(1, width=88))}
    )
    assert (
        intake.load_standard_records(
            to_dataframe(spark, "sheet_rows", rows), output
        ).count()
        == 1
    )
    assert collect_sorted_tuples(
        Store(spark, output).read("quarantine"), "workbook_id", "reason"
    ) == [(2, "incomplete")]
