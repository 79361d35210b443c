"""Validate generated upload files by parsing them with independent readers."""

import zipfile
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from ledgerloom.jobs.consolidated import export_packages
from ledgerloom.jobs.workbooks import UploadOptions, run_workbooks
from ledgerloom.rules import SCRIPT_RULES
from ledgerloom.settings import RunSettings
from ledgerloom.template import CAPTIONS, TEMPLATE_COLUMNS
from tests.support import by_hand
from tests.support.builders import (
    make_data_row,
    make_record,
    sheet,
    sheet_rows,
    workbook,
)
from tests.support.tables import to_dataframe, collect_sorted_tuples

MARCH_RUN_SETTINGS = RunSettings(
    month_label="Mar '25", month_end_date="31032025", company_code=7, doc_type="AB"
)


def get_manifest_paths(manifest_df) -> list[Path]:
    return [
        Path(path.removeprefix("file:"))
        for _, path in collect_sorted_tuples(manifest_df, "first_serial_no", "path")
    ]


def read_upload_rows(path: Path) -> list[dict[str, str]]:
    """Read every upload row, including blank rows, as a dict of its non-empty cell text by column name."""
    content = path.read_bytes()
    values = (
        by_hand.read_xlsx_values(content, "JV")
        if path.suffix == ".xlsx"
        else by_hand.read_csv_values(content)
    )
    rows = [{} for _ in range(max(values)[0] + 1)]
    for (row_no, column_no), value in values.items():
        rows[row_no][TEMPLATE_COLUMNS[column_no]] = str(value)
    return rows


@pytest.fixture
def run(spark, output):
    def run_job(sheets, **kwargs):
        return run_workbooks(
            to_dataframe(spark, "sheet_rows", sheet_rows(sheets)),
            output,
            settings=MARCH_RUN_SETTINGS,
            **kwargs,
        )

    return run_job


@pytest.mark.parametrize("file_format", ["xlsx", "csv"])
def test_upload_has_header_rows_vouchers_spacers_and_control_total(run, file_format):
    billing_sheet = sheet(
        make_data_row(1.5, -2.675), make_data_row(4, invoice_no="INV-2")
    )
    [path] = get_manifest_paths(
        run({5: billing_sheet}, options=UploadOptions(file_format)).manifest
    )
    label_row, blank_row, caption_row, *body = read_upload_rows(path)

    assert [file.name for file in path.parent.iterdir()] == [
        f"JV_Upload_Mar_25_5.{file_format}"
    ]
    assert [label_row[name] for name in TEMPLATE_COLUMNS[:5]] == [
        "Unique S.No.",
        "31032025",
        "AB",
        "7",
        "31032025",
    ]
    assert (blank_row, caption_row) == ({}, CAPTIONS)
    assert [row.get("amount") for row in body] == [
        "4.18",
        "-1.50",
        "-2.68",
        None,
        "4.00",
        "-4.00",
        None,
        "0.00",
    ]
    assert (body[3], body[-1]) == ({}, {"amount": "0.00"})
    assert body[1] == {
        **dict.fromkeys(["document_date", "posting_date", "receipt_date"], "31032025"),
        **dict.fromkeys(["header_text", "item_text"], "Revenue Reclass Mar '25"),
        **dict.fromkeys(["invoice_no", "assignment_no"], "INV-1"),
        **{"serial_no": "1", "doc_type": "AB", "company_code": "7", "currency": "INR"},
        **{"amount": "-1.50", "posting_key": "50", "account": "742234"},
        **{"cost_center": "682490C510", "profit_center": "682490C5"},
        **{"ref_key_1": "IC_A", "ref_key_2": "FIN", "ref_key_3": "E1"},
    }


def test_workbook_is_well_formed_with_numeric_amounts_and_total_formula(run):
    [path] = get_manifest_paths(
        run({1: sheet(make_data_row(1.5))}, rules=SCRIPT_RULES).manifest
    )
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {
        entry.get("PartName")[1:]
        for entry in parts["[Content_Types].xml"].findall("{*}Override")
    }
    cells = {
        cell.get("r"): cell
        for cell in parts["xl/worksheets/sheet1.xml"].findall(".//{*}c")
    }
    number_formats = [
        style.get("numFmtId") for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]

    assert path.name == "JV_Upload_Mar 25_1.xlsx"
    assert declared_parts <= parts.keys()
    assert "".join(cells["B1"].itertext()) == "End of Month date"
    assert (cells["J4"].get("t"), number_formats[int(cells["J4"].get("s"))]) == (
        None,
        "4",
    )
    assert cells["J12"].findtext("{*}f") == "ROUND(SUM(J4:J11),2)"


@pytest.mark.parametrize("split", [True, False])
def test_upload_exceeding_row_limit_is_split_or_rejected(run, split):
    sheets = {
        1: sheet(make_data_row(1)),
        2: sheet(*[make_data_row(1, 1, 1, 1, 1)] * 500),
    }
    result = run(sheets, options=UploadOptions(max_rows=2004, split=split))
    row_counts = {
        path.name.removeprefix("JV_Upload_Mar_25_"): len(read_upload_rows(path))
        for path in get_manifest_paths(result.manifest)
    }
    assert row_counts == {"1.xlsx": 7} | (
        {"2.part0.xlsx": 2004, "2.part1.xlsx": 510} if split else {}
    )
    assert collect_sorted_tuples(result.log, "workbook_id", "status") == [
        (1, "posted"),
        (2, "posted" if split else "too_large"),
    ]
    for df in (result.lines, result.vouchers):
        assert df.filter("workbook_id = 2").isEmpty() != split


@pytest.mark.usefixtures("as_if_large")
def test_packages_contain_complete_vouchers_and_match_manifest(spark, output):
    records = [
        make_record(n, 1.0, 2.0, invoice_no=f"INV-{min(n, 14):02}") for n in range(1200)
    ]
    manifest_df = export_packages(
        to_dataframe(spark, "billing_records", records),
        output,
        MARCH_RUN_SETTINGS,
        vouchers_per_package=2,
    )
    manifest_rows = collect_sorted_tuples(
        manifest_df,
        "package_no",
        "first_serial_no",
        "last_serial_no",
        "line_count",
        "credit_total",
    )
    assert len(manifest_rows) == 9
    for path, (
        package_no,
        first_serial_no,
        last_serial_no,
        line_count,
        credit_total,
    ) in zip(get_manifest_paths(manifest_df), manifest_rows):
        lines = [row for row in read_upload_rows(path)[3:] if "serial_no" in row]
        amounts = [Decimal(line["amount"]) for line in lines]
        assert path.name == f"JV_Upload_Mar_25_{package_no}.xlsx"
        assert (lines[0]["serial_no"], lines[-1]["serial_no"], len(lines)) == (
            str(first_serial_no),
            str(last_serial_no),
            line_count,
        )
        assert (sum(amounts), sum(amount for amount in amounts if amount > 0)) == (
            0,
            credit_total,
        )


@pytest.mark.parametrize(
    "options", [{"file_format": "ods"}, {"max_rows": 2**21}, {"max_rows": 1003}]
)
def test_invalid_upload_options_are_rejected(options):
    with pytest.raises(ValueError):
        UploadOptions(**options)
