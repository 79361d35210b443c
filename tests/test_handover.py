"""Tests for upload files generated from stored lines and corrections, as read by downstream consumers."""

from pathlib import Path

from ledgerloom.jobs.adjusting_vouchers import post_corrections
from ledgerloom.jobs.tie_out import reconcile_uploads
from ledgerloom.plans import runs, runs_sql
from ledgerloom.sinks.store import Store
from tests.support.builders import (
    make_change,
    make_data_row,
    make_record,
    sheet,
    sheet_rows,
    workbook,
)
from tests.support.tables import to_dataframe, assert_matches_sql, collect_sorted_tuples
from tests.test_writing_files import read_upload_rows


def read_voucher_lines(folder: str, *columns: str) -> dict[str, list[tuple]]:
    """Return the selected voucher line columns for each workbook under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): [
            tuple(map(row.get, columns))
            for row in read_upload_rows(path)[3:]
            if "serial_no" in row
        ]
        for path in Path(folder).rglob("*.xlsx")
    }


def test_published_files_contain_current_vouchers(spark, data_dir):
    expected_sql = f"""
        SELECT folder, file_label, 0 AS package_no, workbook_id, count(*) AS vouchers,
               sum(debit_lines + 1) AS line_count, sum(credit) AS credit_total
        FROM ({runs_sql.RERUN_REPLACES_UPLOAD}) GROUP BY ALL"""
    files = runs.publish_current_uploads(spark, data_dir)
    paths = {Path(path) for (path,) in collect_sorted_tuples(files, "file_path")}
    assert assert_matches_sql(files.drop("file_path"), data_dir, expected_sql) == len(
        paths
    )
    assert not any(path.is_absolute() or ".." in path.parts for path in paths)


def test_corrections_produce_balanced_vouchers_with_posting_keys_by_sign(spark, output):
    records = to_dataframe(
        spark,
        "billing_records",
        [make_record(1, 5.0, 1.0), make_record(2, 7.0, invoice_no="B", ic_code="IC_B")],
    )
    changes = [make_change(1, 1, 9, 1.0, 5.0, ic_code="IC_NEW"), make_change(2, 2, 9)]
    post_corrections(records, to_dataframe(spark, "billing_changes", changes), output)
    [lines] = read_voucher_lines(
        output, "serial_no", "posting_key", "account", "amount", "ref_key_1"
    ).values()
    assert lines == [
        ("1", "50", "500003", "-7.00", "IC_B"),
        ("1", "40", "742234", "7.00", "IC_B"),
        ("2", "40", "742234", "4.00", "IC_NEW"),
        ("2", "50", "742238", "-4.00", "IC_NEW"),
    ]


def test_writes_no_upload_without_adjustments(spark, output, caplog):
    records = to_dataframe(spark, "billing_records", [make_record(1, 5.0)])
    changes = [make_change(1, 1, 9, 5.0)]
    assert post_corrections(
        records, to_dataframe(spark, "billing_changes", changes), output
    ).isEmpty()
    assert read_voucher_lines(output) == {} and "nothing needs adjusting" in caplog.text


def test_reconciliation_reports_reason_for_missing_source(spark, output):
    tables = {
        "edited_uploads": [{"upload_id": n, "workbook_id": n} for n in range(1, 5)],
        "edited_upload_lines": [
            {
                "upload_id": 1,
                "row_no": 4,
                "invoice_no": " INV-1",
                "account": 742234,
                "amount": -2,
            }
        ],
        "workbooks": list(map(workbook, range(1, 4))),
        "sheet_rows": sheet_rows(
            {1: sheet(make_data_row(2)), 2: sheet(make_data_row(0))}
        ),
    }
    reconciliation = reconcile_uploads(
        *(to_dataframe(spark, *table) for table in tables.items()), output
    )
    assert collect_sorted_tuples(reconciliation, "account", "difference", "status") == [
        (500003, -2, "removed"),
        (742234, 0, "tied"),
    ]
    reasons = collect_sorted_tuples(
        Store(spark, output).read("without_source"), "upload_id", "reason"
    )
    assert reasons == [(2, "no_lines"), (3, "no_sheet"), (4, "unknown_workbook")]
