"""End-to-end CLI tests, from arguments to stored output."""

import csv
import re
from pathlib import Path

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs.corrections import BillingTable
from ledgerloom.plans.catalog import named_queries
from ledgerloom.sinks.store import Store
from tests.support.builders import (
    APRIL,
    make_change,
    csv_bytes,
    make_data_row,
    make_record,
    sheet,
    sheet_rows,
    workbook,
    xlsx_bytes,
)
from tests.support.tables import collect_sorted_tuples, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        billing_records=[make_record(1, 1.0), make_record(2, 2.0, billing_month=APRIL)],
        billing_changes=[make_change(1, 1, 9)],
        workbooks=[workbook(1)],
        sheet_rows=sheet_rows({1: sheet(make_data_row(1))}),
        column_labels=[{"workbook_id": 1, "field_name": "ic_code", "column_no": 80}],
        upload_lines=[
            {
                "upload_id": 1,
                "row_no": 4,
                "serial_no": 1,
                "posting_key": "50",
                "amount": -1,
            }
        ],
    )


def test_post_files_writes_upload_and_validate_detects_unbalanced_edit(
    spark, inbox, tmp_path, output
):
    (inbox / "Input.xlsx").write_bytes(xlsx_bytes(sheet(make_data_row(12.5))))
    assert (
        main(
            [
                "post-files",
                str(inbox),
                output,
                "--format",
                "csv",
                "--month-label",
                "Mar'25",
            ]
        )
        == 0
    )
    [upload] = Path(output).rglob("JV_Upload_Mar25_Input_*.csv")

    upload.write_bytes(upload.read_bytes().replace(b"-12.50", b"-13.50"))
    assert (
        main(["validate", str(upload.parent), str(tmp_path / "checks"), "--from-files"])
        == 1
    )
    assert collect_sorted_tuples(
        Store(spark, str(tmp_path / "checks")).read("unbalanced"), "serial_no", "diff"
    ) == [(1, -1)]


def test_validate_fails_on_unreadable_files_and_rows(spark, inbox, tmp_path, output):
    (inbox / "Input.csv").write_bytes(csv_bytes(sheet(make_data_row(12.5))))
    assert main(["post-files", str(inbox), output, "--format", "csv"]) == 0
    [upload] = Path(output).rglob("JV_Upload_*.csv")
    results_store = Store(spark, str(tmp_path / "checks"))
    valid_csv = upload.read_bytes()
    assert (
        main(["validate", str(upload.parent), results_store.path, "--from-files"]) == 0
    )

    debit_line = valid_csv.splitlines(keepends=True)[4]
    invalid_files = {
        "_off.csv": valid_csv.replace(b"\n1,", b"\n1.0,").replace(
            b"-12.50", b"-112.50"
        ),
        "empty.csv": b"",
        "extra.csv": valid_csv.replace(
            debit_line, debit_line + debit_line.replace(b"-12.50", b'"-5,000.00"')
        ),
    }
    for name, content in invalid_files.items():
        (upload.parent / name).write_bytes(content)
    assert (
        main(["validate", str(upload.parent), results_store.path, "--from-files"]) == 1
    )

    def read_results(table_name, *columns):
        return [
            (Path(path).name, *values)
            for path, *values in collect_sorted_tuples(
                results_store.read(table_name), "upload_id", *columns
            )
        ]

    assert read_results("verdicts", "passed") == [
        (upload.name, True),
        *((name, False) for name in invalid_files),
    ]
    assert read_results("unbalanced", "diff") == [("_off.csv", -100)]
    expected_unreadable = [
        ("empty.csv", None, "the file has no bytes"),
        ("extra.csv", 6, "-5,000.00"),
    ]
    assert read_results("unreadable", "row_no", "detail") == expected_unreadable


def test_truncated_summary_shows_count_and_path_and_only_current_uploads_are_listed(
    inbox, output, capsys
):
    (inbox / "Input.csv").write_bytes(
        csv_bytes(sheet(*(make_data_row(1, invoice_no=f"I{n:02}") for n in range(25))))
    )
    assert [main(["post-files", str(inbox), output]) for _ in range(2)] == [0, 0]
    summary_dir = Path(
        re.findall(
            "25 vouchers in all; the whole table is in file:(.*)",
            capsys.readouterr().out,
        )[-1]
    )
    rows = [
        row
        for part in sorted(summary_dir.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [(row["Invoice No."], row["file_name"]) for row in rows] == [
        (f"I{n:02}", "Input.csv") for n in range(25)
    ]

    assert main(["list-uploads", output]) == 0
    [current_upload] = summary_dir.parent.rglob("*.xlsx")
    assert capsys.readouterr().out == f"file:{current_upload}\t50\t25.00\n"


@pytest.mark.parametrize(
    ("storing", "handing_over", "written"),
    [
        (
            "update-current",
            ["publish-current", "--place", "north", "Feb26"],
            "north/JV_Upload_Feb26.xlsx",
        ),
        (
            "post-months",
            ["export-months", "--months", "2025-04"],
            "2025-04/JV_Upload_Apr25_0.xlsx",
        ),
        ("rebuild", ["export-rebuilt", "--uploads", "1"], "JV_Upload_1_0.xlsx"),
    ],
)
def test_stored_lines_are_exported_as_files(
    tables, tmp_path, output, storing, handing_over, written
):
    command, *options = handing_over
    assert main([storing, tables, str(tmp_path / "store")]) == 0
    assert main([command, str(tmp_path / "store"), output, *options]) == 0
    assert list(Path(output).rglob("*.xlsx")) == [Path(output, written)]


def test_post_files_fails_on_missing_input_or_no_uploads(inbox, output):
    assert main(["post-files", str(inbox / "absent"), output]) == 1
    assert not Path(output).exists()
    (inbox / "idle.csv").write_bytes(csv_bytes(sheet(make_data_row(0))))
    assert main(["post-files", str(inbox), output]) == 1


@pytest.mark.parametrize(
    ("command", "options", "written"),
    [
        (
            "post-workbooks",
            ["--rules", "script", "--month-label", "May'25"],
            "*/uploads/JV_Upload_May25_1.xlsx",
        ),
        ("resume-batch", ["--format", "csv"], "*/uploads/north/JV_Upload_Feb26_1.csv"),
        ("consolidate", ["--format", "csv"], "JV_Upload_Feb26/*/upload/*.csv"),
        (
            "consolidate",
            ["--format", "xlsx"],
            "JV_Upload_Feb26.packages/*/packages/JV_Upload_Feb26_0.xlsx",
        ),
        ("adjust", [], "*/adjustments/*.parquet"),
        ("post-adjustments", [], "*/uploads/JV_Upload_Feb26_corrections_0.xlsx"),
        ("train-mapping", [], "*/model/*.parquet"),
        ("watch-files", [], "*/quarantine/*.parquet"),
        ("track", ["--table", "invoice-totals"], "*/rows/*.parquet"),
    ],
)
def test_commands_write_their_output(tables, output, command, options, written):
    assert main([command, tables, output, *options]) == 0
    assert list(Path(output).glob(written))


def test_merge_changes_is_idempotent(spark, tables, output):
    assert [main(["merge-changes", tables, output]) for _ in range(2)] == [0, 0]
    assert collect_sorted_tuples(BillingTable(spark, output).read(), "record_id") == [
        (2,)
    ]


def test_query_writes_named_query_result(spark, tables, output):
    assert main(["query", "run_totals", tables, output]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(output), "loaded", "credit_total"
    ) == [(2, 3)]


def test_named_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())
