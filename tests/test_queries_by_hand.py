"""Compare named queries that cannot be expressed in SQL with a brute-force reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.billing import FIELD_POSITIONS
from ledgerloom.plans import files, mapping, runs, sheets, streams
from tests.support import by_hand
from tests.support.tables import assert_same_rows, read_rows


@pytest.fixture
def headed(data_dir) -> dict[int, by_hand.Sheet]:
    return by_hand.build_sheets_with_headers(read_rows(data_dir, "sheet_rows"))


@pytest.fixture
def mappings(data_dir, headed) -> dict[int, dict]:
    replies = by_hand.get_latest_replies(read_rows(data_dir, "mapping_replies"))
    return {
        workbook_id: by_hand.choose_mapping(sheet, replies.get(workbook_id, {}))
        for workbook_id, sheet in headed.items()
    }


def read_sheets_from_files(
    data_dir: str, extension: str = ""
) -> dict[int, by_hand.Sheet]:
    matching_files = [
        file
        for file in read_rows(data_dir, "billing_files")
        if file["file_name"].lower().endswith(extension)
    ]
    return {
        file["file_id"]: by_hand.read_file(file["file_name"], file["file_bytes"])[1]
        for file in matching_files
    }


def test_unique_header_names(spark, data_dir, headed):
    expected = [
        {
            "workbook_id": workbook_id,
            "column_no": column_no,
            "caption": sheet.captions[column_no],
            "column_name": name,
        }
        for workbook_id, sheet in headed.items()
        for column_no, name in enumerate(sheet.column_names())
    ]
    assert_same_rows(sheets.unique_header_names(spark, data_dir), expected)


def test_mapper_sample(spark, data_dir, headed):
    expected = []
    for workbook_id, sheet in headed.items():
        for sample_no, (row_no, cells) in enumerate(sheet.data[:3], 1):
            names = sheet.column_names()
            values = [
                by_hand.written(cells, column_no) for column_no in range(sheet.width)
            ]
            array_columns = {
                "column_names": names,
                "json_names": names,
                "cell_values": values,
                "json_values": values,
            }
            expected.append(
                {
                    "workbook_id": workbook_id,
                    "sample_no": sample_no,
                    "row_no": row_no,
                    **array_columns,
                }
            )
    parsed = F.from_json("sample_json", "map<string, string>")
    json_columns = {
        "json_names": F.map_keys(parsed),
        "json_values": F.map_values(parsed),
    }
    assert_same_rows(
        mapping.mapper_sample(spark, data_dir)
        .withColumns(json_columns)
        .drop("sample_json"),
        expected,
    )


def test_mapping_reply_parse(spark, data_dir):
    expected = {}
    for reply in read_rows(data_dir, "mapping_replies"):
        status, positions = by_hand.parse_reply(reply["reply_text"])
        expected[reply["reply_id"]] = {
            **reply,
            "status": status,
            **by_hand.to_position_columns(positions),
        }
    assert_same_rows(mapping.mapping_reply_parse(spark, data_dir), expected.values())


def test_effective_mapping(spark, data_dir, mappings):
    expected = [
        {
            "workbook_id": workbook_id,
            **column_mapping,
            **by_hand.to_position_columns(column_mapping["positions"]),
        }
        for workbook_id, column_mapping in mappings.items()
    ]
    assert_same_rows(mapping.effective_mapping(spark, data_dir), expected)


def test_mapping_reply_accuracy(spark, data_dir):
    replies = by_hand.get_latest_replies(read_rows(data_dir, "mapping_replies"))
    counts_by_field = defaultdict(Counter)
    for label in read_rows(data_dir, "column_labels"):
        field, true_position = label["field_name"], label["column_no"]
        prediction = by_hand.parse_reply(
            replies.get(label["workbook_id"], {}).get("reply_text")
        )[1].get(field)
        if field in FIELD_POSITIONS:
            counts_by_field[field].update(
                labelled=1,
                answered=prediction is not None,
                reply_right=prediction == true_position,
            )
            counts_by_field[field].update(
                standard_right=FIELD_POSITIONS[field] == true_position
            )
    expected = [
        {
            "field_name": field,
            **counts,
            "reply_accuracy": (
                counts["reply_right"] / counts["answered"]
                if counts["answered"]
                else None
            ),
        }
        for field, counts in counts_by_field.items()
    ]
    assert_same_rows(mapping.mapping_reply_accuracy(spark, data_dir), expected)


def test_mapped_billing_records(spark, data_dir, headed, mappings):
    expected = [
        {"workbook_id": workbook_id, **record}
        for workbook_id, column_mapping in mappings.items()
        if column_mapping["status"] == "ok"
        for record in headed[workbook_id].records(column_mapping["positions"])
    ]
    assert_same_rows(mapping.mapped_billing_records(spark, data_dir), expected)


def test_mapped_workbook_run(spark, data_dir, headed, mappings):
    valid_settings_df = sheets.run_settings(spark, data_dir).filter("status = 'ok'")
    settings = {row.workbook_id: row.asDict() for row in valid_settings_df.collect()}
    expected = [
        settings[workbook_id] | line
        for workbook_id, column_mapping in mappings.items()
        if column_mapping["status"] == "ok" and workbook_id in settings
        for voucher in headed[workbook_id].vouchers(column_mapping["positions"])
        for line in voucher["lines"]
    ]
    assert_same_rows(runs.mapped_workbook_run(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "ending"),
    [(files.xlsx_sheet_scan, ".xlsx"), (files.csv_sheet_scan, ".csv")],
)
def test_sheet_scan(spark, data_dir, query, ending):
    expected = [
        {"file_id": file_id, "row_no": row_no, "cells": cells}
        for file_id, sheet in read_sheets_from_files(data_dir, ending).items()
        for row_no, cells in sheet.rows.items()
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_file_intake_report(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "billing_files"):
        status, sheet = by_hand.read_file(file["file_name"], file["file_bytes"])
        file_format = (
            "other"
            if status == "unsupported"
            else file["file_name"].lower().rpartition(".")[2]
        )
        dimensions = {"filled_rows": len(sheet.rows), "width": sheet.width}
        file_info = {
            **file,
            "file_format": file_format,
            "size_bytes": len(file["file_bytes"] or b""),
            "status": status,
        }
        expected.append(
            file_info | (dimensions if status == "ok" else dict.fromkeys(dimensions))
        )
    assert_same_rows(files.file_intake_report(spark, data_dir), expected)


def test_xlsx_to_upload_run(spark, data_dir):
    expected = [
        {"file_id": file_id, **line}
        for file_id, sheet in read_sheets_from_files(data_dir, ".xlsx").items()
        for voucher in sheet.vouchers()
        for line in voucher["lines"]
    ]
    assert_same_rows(files.xlsx_to_upload_run(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "ending"),
    [(files.csv_to_upload_run, ".csv"), (streams.stream_file_vouchers, "")],
)
def test_file_vouchers(spark, data_dir, query, ending):
    expected = [
        {"file_id": file_id, **voucher}
        for file_id, sheet in read_sheets_from_files(data_dir, ending).items()
        for voucher in sheet.vouchers()
    ]
    assert_same_rows(query(spark, data_dir), expected)
