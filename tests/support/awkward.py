"""Small synthetic input tables that cover as many edge cases as their key constraints allow.

The data is skewed: about a third of each table shares one invoice, employee, folder, sheet, upload
or voucher. The remaining rows are dense with boundary values for the business rules.
"""

import datetime
import json
import math
from collections.abc import Sequence
from decimal import Decimal
from random import Random

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNT_POSITIONS,
    AMOUNTS,
    FIELD_POSITIONS,
    FIELDS,
    REQUIRED_FIELDS,
)
from tests.support.builders import csv_bytes, delivered, xlsx_bytes
from tests.support.tables import utc

BLANKS = [
    None,
    "",
    " ",
    "nan",
    " nan ",
    "None",
    " None",
    "NaN",
    "NaN ",
    "N/A",
    "\u00a0\u3000",
    "\u200b",
]
EDGE_CASE_TEXTS = [
    *BLANKS,
    "9",
    "10",
    "é",
    "\uff5e",
    "\U0001f600",
    "\tA\x1f",
    'a,"b"\r\nc',
    "<&>",
    "back\\slash",
    "x" * 30,
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.004,
    0.005,
    0.009,
    0.01,
    -0.01,
    0.125,
    0.375,
    1.005,
    2.675,
    -2.675,
    -50.0,
]
EXTREME_AMOUNTS = [
    math.nan,
    math.inf,
    -math.inf,
    1e13,
    -1e300,
    9999999999999.99,
    9999999999999.995,
    9999999999999.998,
]
INVALID_NUMERIC_STRINGS = [
    "1,234",
    "(4.00)",
    "1d",
    "inf",
    "\u00a012",
    "\uff11\uff12",
    "0x1p3",
]
EDGE_CASE_NUMERIC_STRINGS = [
    *BLANKS,
    *INVALID_NUMERIC_STRINGS,
    "1e400",
    "1e3",
    " 12 ",
    ".5",
    "5.",
    "-0",
]
EDGE_CASE_LABELS = [None, "", "Mar25", "Mar '25", "../../up", "März <&>", "L" * 300]
EDGE_CASE_DATES = [None, "", "31022025", "30032025", "2025-03-31", "00012025"]
EDGE_CASE_CODES = [None, " +12\u00a0", "-7", "", "60.0", "6e3", "1234567890", "\uff16"]
SHEET_WIDTHS = [91, 91, 91, 91, 96, 85, 85, 86, 90, 84, 83, 82, 81, 80, 43]
MONTHS = [
    datetime.date(2024, 12, 1),
    datetime.date(2025, 1, 1),
    datetime.date(2025, 2, 1),
    datetime.date(2025, 4, 1),
]
SKEWED_WORKBOOK_ID = 1


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    layouts = {workbook_id: generator.layout() for workbook_id in range(-2, 45)} | {
        SKEWED_WORKBOOK_ID: (91, FIELD_POSITIONS)
    }
    gl_accounts = [
        {"gl_column": f"gl_{code}", "account": code, "account_name": f"Account {code}"}
        for code in ACCOUNTS
    ]
    captions = [
        *zip(FIELDS, FIELDS),
        ("IC-CODE", "ic_code"),
        ("ic code", "invoice_no"),
        ("--", "cap_center"),
    ]
    tables = {
        "billing_records": generator.records(),
        "billing_changes": generator.changes(),
        "workbooks": [generator.workbook(workbook_id) for workbook_id in range(48)],
        "sheet_rows": generator.sheet_rows(layouts),
        "billing_files": generator.files(),
        "mapping_replies": generator.replies(layouts),
        "column_labels": generator.labels(layouts),
        "upload_lines": generator.upload_lines(),
        "gl_accounts": [
            *gl_accounts[1:],
            {"gl_column": "credit", "account": 1, "account_name": "Stray"},
        ],
        "header_captions": [
            {"caption": caption, "field_name": field} for caption, field in captions
        ],
    }
    for workbook_id, last_row in {50: 40, 51: 60}.items():
        _add_skewed_workbook_resubmission(tables, workbook_id, last_row)
    source_ids = [SKEWED_WORKBOOK_ID, 99, *range(30)]
    edited_uploads = [
        {"upload_id": upload_id, "workbook_id": source_id}
        for upload_id, source_id in enumerate(source_ids)
    ]
    return tables | {
        "edited_uploads": edited_uploads,
        "edited_upload_lines": tables["upload_lines"],
    }


def _add_skewed_workbook_resubmission(
    tables: dict[str, list[dict]], workbook_id: int, last_row: int
) -> None:
    """Add a truncated copy of the largest workbook with the same ``received_at`` timestamp."""
    for rows in (tables["workbooks"], tables["sheet_rows"]):
        originals = [
            row
            for row in rows
            if row["workbook_id"] == SKEWED_WORKBOOK_ID
            and row.get("row_no", 0) <= last_row
        ]
        rows += [row | {"workbook_id": workbook_id} for row in originals]


class _EdgeCaseGenerator(Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def skewed(self, num_keys: int) -> int:
        return self.mostly(self.randrange(num_keys), [0], 1 / 3)

    def instant(self) -> datetime.datetime:
        return utc(2025, 3, self.randint(1, 4), self.choice([0, 23]))

    def amount(self) -> float | None:
        return self.mostly(
            self.mostly(self.randrange(1, 900_000) / 1000, EDGE_CASE_AMOUNTS),
            EXTREME_AMOUNTS,
            0.02,
        )

    def fields(self) -> dict:
        employee_no = self.skewed(150)
        base_fields = {
            "workday_id": f"W{employee_no}",
            "cap_center": f"Center {self.skewed(4)}",
            "legal_entity": f"Entity {self.skewed(3)}",
            "classification": self.mostly(
                "Billable", ["Non Billable", "BILLABLE", "Bill able", "\u00a0Billable "]
            ),
            "billed_status": self.mostly(
                "Billed",
                ["Unbilled", "Accruals", "billed", " Billed\n", "Billed\u200b"],
            ),
            "ic_code": f"IC_{self.skewed(4)}",
            "invoice_no": f"INV-{self.skewed(40)}",
            "emp_no_ref": f"E{employee_no + self.mostly(0, [1])}",
            "cap_center_ref": f"C{self.skewed(4)}",
        }
        return {
            field: self.mostly(value, EDGE_CASE_TEXTS, 0.06)
            for field, value in base_fields.items()
        }

    def billing_values(self) -> dict:
        return {
            "billing_month": self.choice(MONTHS),
            **self.fields(),
            **{name: self.amount() for name in AMOUNTS},
        }

    def records(self) -> list[dict]:
        rows = [self.billing_values() for _ in range(1500)]
        rows += [rows[self.skewed(40)] for _ in range(60)]
        rows += [
            self.billing_values()
            | dict.fromkeys(AMOUNTS, 0.0)
            | {"invoice_no": "INV-0a"}
            for _ in range(5)
        ]
        records = []
        for record_id, row in zip(self.sample(range(-500, 5000), len(rows)), rows):
            next_month = row["billing_month"] + datetime.timedelta(days=31)
            delay_micros = self.choice([-(10**11), -1, -1, 0, 10**12])
            received_at = utc(
                next_month.year, next_month.month, 8
            ) + datetime.timedelta(microseconds=delay_micros)
            source_file = self.mostly(f"file {self.skewed(300)}", ["", " file 0"], 0.01)
            records.append(
                {
                    "record_id": record_id,
                    "source_file": source_file,
                    "received_at": received_at,
                    **row,
                }
            )
        return records

    def changes(self) -> list[dict]:
        rows = []
        for change_id in self.sample(range(1000), 300):
            changed_at = self.instant()
            is_delete = self.random() < 0.3
            received_at = changed_at + datetime.timedelta(
                days=self.choice([0, 1, 20]), microseconds=self.randrange(2)
            )
            key = {
                "change_id": change_id,
                "record_id": self.skewed(250),
                "is_delete": is_delete,
            }
            values = {} if is_delete else self.billing_values()
            rows.append(
                {**key, "changed_at": changed_at, "received_at": received_at, **values}
            )
        return rows + self.choices(rows, k=40)

    def workbook(self, workbook_id: int) -> dict:
        settings = {
            "month_label": self.mostly("Mar'25", EDGE_CASE_LABELS, 0.4),
            "month_end_date": self.mostly("31032025", EDGE_CASE_DATES, 0.4),
            "company_code": self.mostly("6000", EDGE_CASE_CODES, 0.3),
            "currency": self.mostly(None, ["", " eur"]),
            "doc_type": self.mostly(None, ["AB", " "]),
        }
        folder = self.mostly(f"unit {self.skewed(4)}", ["", "/abs", "..", "UNIT 0"])
        metadata = {
            "workbook_id": workbook_id,
            "folder": folder,
            "file_name": "b.xlsx",
            "received_at": self.instant(),
        }
        return metadata if workbook_id == SKEWED_WORKBOOK_ID else metadata | settings

    def layout(self) -> tuple[int, dict[str, int]]:
        """Return a random sheet width and the positions of the fields that fit within it."""
        width = self.choice(SHEET_WIDTHS)
        overrides = dict(
            zip(
                self.sample(FIELDS, self.mostly(0, [1, 2, 9], 0.4)),
                self.sample(range(1, 14), 9),
            )
        )
        return width, {
            field: pos
            for field, pos in (FIELD_POSITIONS | overrides).items()
            if pos < width
        }

    def sheet(
        self, width: int, positions: dict[str, int], data_rows: int
    ) -> list[list[str | None]]:
        captions = {
            pos: field.replace("_", " ").title() for field, pos in positions.items()
        }
        edge_case_captions = [
            *BLANKS,
            "a",
            "a",
            "a",
            "a_1",
            "a_3",
            "a_01",
            "nan_1",
            "Ic Code",
        ]
        header = [
            self.mostly(captions.get(pos, f"Column {pos}"), edge_case_captions, 0.02)
            for pos in range(width)
        ]
        rows = [
            ["Billing"],
            [],
            self.mostly(
                header, [[], header[:20], self.choices(edge_case_captions, k=width)]
            ),
        ]
        for _ in range(data_rows):
            amounts = {
                pos: str(self.amount())
                for pos in [*range(14, 38), *AMOUNT_POSITIONS.values()]
            }
            cells = {
                pos: self.mostly(text, EDGE_CASE_NUMERIC_STRINGS, 0.1)
                for pos, text in amounts.items()
            }
            cells |= {
                positions[field]: value
                for field, value in self.fields().items()
                if field in positions
            }
            length = min(width, self.mostly(width, [0, 50, 85, 88], 0.1))
            rows.append(
                self.mostly([cells.get(pos) for pos in range(length)], rows[-1:], 0.05)
            )
        return rows

    def sheet_rows(self, layouts: dict[int, tuple[int, dict[str, int]]]) -> list[dict]:
        rows = []
        for workbook_id, layout in layouts.items():
            cells = self.sheet(
                *layout,
                data_rows=(
                    700
                    if workbook_id == SKEWED_WORKBOOK_ID
                    else self.choice([0, 1, 9, 30, 60])
                ),
            )
            dropped_row_no = (
                5 if workbook_id == SKEWED_WORKBOOK_ID else self.mostly(5, [2, 3])
            )
            rows += [
                {"workbook_id": workbook_id, "row_no": row_no, "cells": row}
                for row_no, row in enumerate(cells)
                if row_no != dropped_row_no
            ]
        rows.append({"workbook_id": 45, "row_no": 2, "cells": []})
        return self.sample(rows, len(rows))

    def files(self) -> list[dict]:
        contents = []
        for width in (91, 91, 85, 96, 88, 60):
            rows = self.sheet(width, FIELD_POSITIONS, data_rows=self.choice([10, 40]))
            contents += [("same.xlsx", xlsx_bytes(rows)), ("same.CSV", csv_bytes(rows))]
        (_, valid_xlsx), (_, valid_csv) = contents[:2]
        contents += [
            ("copy.XLSX", valid_xlsx),
            ("mark.csv", b"\xef\xbb\xbf" + valid_csv),
            ("blank.csv", b",,\n"),
        ]
        # Intentionally malformed files.
        contents += [
            ("cut.xlsx", valid_xlsx[:-40]),
            ("open.csv", valid_csv + b'"'),
            ("latin.csv", b"caf\xe9"),
        ]
        contents += [("null.xlsx", None), ("empty.csv", b""), ("notes.txt", b"x")]
        contents += [("misnamed.xlsx", xlsx_bytes([["x"]], "billing sheet"))]
        return [
            delivered(file_id, *content) for file_id, content in enumerate(contents)
        ]

    def replies(self, layouts: dict[int, tuple[int, dict[str, int]]]) -> list[dict]:
        """Generate synthetic column-mapping replies from an assistant, about half of them invalid."""
        rows = []
        for reply_id in range(140):
            workbook_id = self.skewed(40)
            positions = layouts[workbook_id][1]
            valid_json = json.dumps(
                {
                    f: pos
                    for f, pos in positions.items()
                    if f in REQUIRED_FIELDS or self.random() < 0.8
                }
            )
            wrapped = [
                f"Here:\n```json\n{valid_json}\n```\n```json{{}}",
                f"```json {valid_json}",
                f"\u00a0{valid_json}\x1c",
            ]
            values = [
                "6",
                '"6"',
                "6.0",
                "null",
                "true",
                "-0",
                "1e1",
                "500",
                "1234567890",
                "[6]",
                "NaN",
                "06",
            ]
            mutated = [
                f'{valid_json[:-1]}, "Extra": null, "ic_code": {value}}}'
                for value in values
            ]
            malformed = [
                f"```\n{valid_json}\n```",
                f"```JSON{valid_json}```",
                f"{valid_json} Done.",
                valid_json.replace('"', "'"),
                valid_json[:-1],
            ]
            without_mapping = [
                None,
                "",
                "{}",
                "[]",
                '""',
                "0",
                "-0.0",
                "false",
                "null",
                "true",
                "[1]",
                '"x"',
                '{"a": 1}',
            ]
            text = self.mostly(
                valid_json,
                [*wrapped, *wrapped, *mutated, *malformed, *without_mapping],
                0.6,
            )
            key = {"reply_id": reply_id, "workbook_id": workbook_id}
            rows.append({**key, "replied_at": self.instant(), "reply_text": text})
        return rows + self.choices(rows, k=10)

    def labels(self, layouts: dict[int, tuple[int, dict[str, int]]]) -> list[dict]:
        confirmed_mappings = {
            workbook_id: layouts[workbook_id][1] for workbook_id in range(0, 45, 2)
        }
        confirmed_mappings |= {
            3: {"shoe_size": 3, "ic_code": 500, "invoice_no": -1},
            99: {"ic_code": 80},
        }
        return [
            {"workbook_id": workbook_id, "field_name": field, "column_no": pos}
            for workbook_id, positions in confirmed_mappings.items()
            for field, pos in positions.items()
        ]

    def voucher(self, num_debits: int) -> list[dict]:
        invoice_no = self.mostly(f"INV-{self.skewed(5)}", EDGE_CASE_TEXTS)
        common_fields = {
            "invoice_no": invoice_no,
            "assignment_no": invoice_no,
            "posting_date": "29022024",
            "ref_key_1": "IC_1",
        }
        amounts = [Decimal(-self.randrange(5000)) / 100 for _ in range(num_debits)]
        credit = Decimal(self.mostly(0, [5, -5, 6, -6])) / 100 - sum(amounts)
        lines = [{"posting_key": "40", "account": 500003, "amount": credit}]
        lines += [
            {"posting_key": "50", "account": self.choice(ACCOUNTS), "amount": amount}
            for amount in amounts
        ]
        dates = [
            None,
            "29022025",
            "31121899",
            "01011900",
            "1012025",
            "01132025",
            "99012025",
            "01012025\n",
        ]
        edits = [{"posting_date": date} for date in dates] + [
            {"posting_key": key} for key in (None, "40", "50", "50 ")
        ]
        edits += [
            {name: None}
            for name in (
                "amount",
                "account",
                "serial_no",
                "invoice_no",
                "assignment_no",
            )
        ]
        edits += [
            {"item_text": "é" * 51},
            {"ref_key_3": "\U0001f600" * 20},
            {"amount": Decimal("9" * 16)},
        ]
        return [
            common_fields
            | line
            | self.mostly({}, edits, 0.1 if num_debits < 100 else 0)
            for line in lines
        ]

    def upload_lines(self) -> list[dict]:
        vouchers = [
            self.voucher(num_debits)
            for num_debits in [998, 999, 2100, *self.choices(range(7), k=200)]
        ]
        vouchers += [
            self.sample(duplicate, len(duplicate))
            for duplicate in self.choices(vouchers[3:12], k=30)
        ]
        uploads = {99: [{}]}
        for voucher_no, lines in enumerate(vouchers, 1):
            serial_no = self.mostly(voucher_no, [0, -1, 5, 2**63 - 1], 0.05)
            uploads.setdefault(self.skewed(30), []).extend(
                [*({"serial_no": serial_no} | line for line in lines), {}]
            )
        return [
            {
                "upload_id": upload_id,
                "row_no": row_no,
                "uploaded_at": self.instant(),
                **line,
            }
            for upload_id, lines in uploads.items()
            for row_no, line in enumerate(lines, 4)
        ]
