"""Builders for small, valid input rows and files that tests can customize. All names and amounts are synthetic."""

import csv
import datetime
import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

from ledgerloom.billing import (
    AMOUNT_POSITIONS,
    AMOUNTS,
    FIELD_POSITIONS,
    FULL_SHEET_WIDTH,
    SHEET_NAME,
)
from tests.support.tables import utc

MARCH = datetime.date(2025, 3, 1)
APRIL = datetime.date(2025, 4, 1)

VALID_FIELDS = {
    "workday_id": "W1",
    "cap_center": "Finance",
    "legal_entity": "Example Ltd",
    "classification": "Billable",
    "billed_status": "Billed",
    "ic_code": "IC_A",
    "invoice_no": "INV-1",
    "emp_no_ref": "E1",
    "cap_center_ref": "FIN",
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def make_record(record_id: int, *amounts: float | None, **values: object) -> dict:
    """Build an eligible billing record, filling the leading amount columns from ``amounts``."""
    metadata = {
        "source_file": "march.xlsx",
        "billing_month": MARCH,
        "received_at": utc(2025, 4, 1),
    }
    return {
        "record_id": record_id,
        **metadata,
        **VALID_FIELDS,
        **dict(zip(AMOUNTS, amounts)),
        **values,
    }


def make_change(
    change_id: int, record_id: int, day: int, *amounts: float, **values: object
) -> dict:
    """Build a change event for the given day in April. The event is a delete if no amounts are given."""
    timestamps = {"changed_at": utc(2025, 4, day), "received_at": utc(2025, 4, day, 1)}
    new_row = make_record(record_id, *amounts) if amounts else {"record_id": record_id}
    return {
        **new_row,
        "change_id": change_id,
        "is_delete": not amounts,
        **timestamps,
        **values,
    }


def workbook(workbook_id: int, day: int = 1, **values: str) -> dict:
    metadata = {
        "folder": "north",
        "file_name": "billing.xlsx",
        "received_at": utc(2025, 4, day),
    }
    return {"workbook_id": workbook_id, **metadata, **values}


def make_data_row(
    *amounts: object, width: int = FULL_SHEET_WIDTH, **fields: str | None
) -> list[str | None]:
    """Build the cells of an eligible row using the standard column positions."""
    cells = {
        FIELD_POSITIONS[field]: value
        for field, value in (VALID_FIELDS | fields).items()
    }
    cells |= dict(zip(AMOUNT_POSITIONS.values(), map(str, amounts)))
    return [cells.get(position) for position in range(width)]


def sheet(*rows: Sequence[str | None]) -> list[Sequence[str | None]]:
    """Prepend a preamble and a header row to the given data rows."""
    return [
        ["Billing"],
        [],
        [f"Column {position}" for position in range(max(map(len, rows)))],
        *rows,
    ]


def sheet_rows(sheets: Mapping[int, Sequence[Sequence[str | None]]]) -> list[dict]:
    return [
        {"workbook_id": workbook_id, "row_no": row_no, "cells": cells}
        for workbook_id, rows in sheets.items()
        for row_no, cells in enumerate(rows)
    ]


def delivered(file_id: int, file_name: str, file_bytes: bytes | None) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "received_at": utc(2025, 4, 1),
        "file_bytes": file_bytes,
    }


def csv_bytes(rows: Sequence[Sequence[str | None]]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def xlsx_bytes(
    rows: Sequence[Sequence[str | None]], sheet_name: str = SHEET_NAME
) -> bytes:
    """Serialize rows to an XLSX workbook, storing every value as a shared string."""
    string_indexes = {}

    def build_cell_xml(value: str | None) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="s"><v>{string_indexes.setdefault(value, len(string_indexes))}</v></c>'
        )

    sheet_data = "".join(
        f"<row>{''.join(map(build_cell_xml, cells))}</row>" for cells in rows
    )
    string_items = [
        f'<t xml:space="preserve">{escape(text, {"\r": "&#13;", "\x1f": "_x001F_"})}</t>'
        for text in string_indexes
    ]
    return workbook_bytes(sheet_data, string_items, sheet_name)


def workbook_bytes(
    sheet_data: str, string_items: Sequence[str] = (), sheet_name: str = SHEET_NAME
) -> bytes:
    """Build an XLSX workbook with a cover sheet followed by a sheet containing the given XML rows."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        tags = [
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{"".join(tags)}</Relationships>'

    sheets = f'<sheet name="Cover" sheetId="2" r:id="r1"/><sheet name="{sheet_name}" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "/xl/billing.xml"),
            ("worksheet", "cover.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/cover.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/billing.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{si}</si>" for si in string_items)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()
