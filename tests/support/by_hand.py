"""Brute-force reference implementations, in plain Python, of logic that cannot be expressed in SQL."""

import contextlib
import csv
import io
import itertools
import json
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property, reduce
from operator import add, itemgetter
from xml.etree import ElementTree

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNT_POSITIONS,
    AMOUNTS,
    COMPONENT_POSITIONS,
    FIELD_POSITIONS,
    FIELDS,
    REQUIRED_FIELDS,
    SHEET_NAME,
)
from ledgerloom.functions.cells import MISSING_TOKENS


def round_half_up(amount: float) -> Decimal:
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def written(cells: list, position: int, default: str = "") -> str:
    value = cells[position] if position < len(cells) else None
    return default if value is None or value in MISSING_TOKENS else value


def sanitize_amount(amount: float) -> float:
    return amount if abs(amount) < 1e13 else 0.0


def number(text: str) -> float:
    text = text.strip(" \t\n\v\f\r")
    with contextlib.suppress(ValueError):
        if set(text) <= set("0123456789+-.eE"):
            return sanitize_amount(float(text))
    return 0.0


@dataclass
class Sheet:
    rows: dict[int, list]

    @cached_property
    def width(self) -> int:
        return max(map(len, self.rows.values()), default=0)

    @cached_property
    def data(self) -> list[tuple[int, list]]:
        return [
            (row_no, self.rows[row_no]) for row_no in sorted(self.rows) if row_no > 2
        ]

    @cached_property
    def captions(self) -> list[str]:
        return [
            written(self.rows[2], position, "nan") for position in range(self.width)
        ]

    def column_names(self) -> list[str]:
        names = []
        for caption in self.captions:
            suffixed_names = (
                f"{caption}_{n}"
                for n in itertools.count(1)
                if f"{caption}_{n}" not in self.captions
            )
            names.append(
                next(
                    name
                    for name in itertools.chain([caption], suffixed_names)
                    if name not in names
                )
            )
        return names

    def fits(self, positions: dict[str, int]) -> bool:
        return (
            2 in self.rows
            and max(positions.values()) < self.width
            and not 86 <= self.width <= 90
        )

    def records(self, positions: dict[str, int]) -> Iterator[dict]:
        component_positions = {
            name: [position] for name, position in AMOUNT_POSITIONS.items()
        }
        if self.width <= 85:
            component_positions = COMPONENT_POSITIONS
            fixed_positions = {
                field: pos
                for field, pos in {"ic_code": 80, "invoice_no": 82}.items()
                if pos < self.width
            }
            positions = {
                field: positions[field] for field in REQUIRED_FIELDS
            } | fixed_positions
        for row_no, cells in self.data:
            mapped_fields = {
                field: written(cells, position).strip()
                for field, position in positions.items()
            }
            ref_defaults = {
                "emp_no_ref": mapped_fields["workday_id"],
                "cap_center_ref": mapped_fields["cap_center"],
            }
            fields = {
                "billed_status": "Billed",
                "ic_code": "UNKNOWN",
                "invoice_no": "",
                **ref_defaults,
                **mapped_fields,
            }
            amounts = {
                name: sanitize_amount(
                    reduce(
                        add,
                        [
                            number(written(cells, pos))
                            for pos in component_positions[name]
                        ],
                    )
                )
                for name in component_positions
            }
            yield {"row_no": row_no, **fields, **amounts}

    def vouchers(self, positions: dict[str, int] = FIELD_POSITIONS) -> list[dict]:
        return post(self.records(positions)) if self.fits(positions) else []


def build_sheets_with_headers(sheet_rows: Iterable[dict]) -> dict[int, Sheet]:
    rows_by_workbook = defaultdict(dict)
    for row in sheet_rows:
        rows_by_workbook[row["workbook_id"]][row["row_no"]] = row["cells"]
    return {
        workbook_id: Sheet(cells)
        for workbook_id, cells in rows_by_workbook.items()
        if 2 in cells
    }


def post(records: Iterable[dict]) -> list[dict]:
    """Build vouchers from cleaned records using the engine rules, including ``lines`` and each line's ``sheet_row``."""
    get_status = itemgetter("classification", "billed_status")
    eligible = [
        record
        for record in records
        if record["workday_id"] and get_status(record) == ("Billable", "Billed")
    ]
    eligible.sort(key=itemgetter("invoice_no", "workday_id", "row_no"))
    first_ic_codes = {
        record["invoice_no"]: record["ic_code"] for record in reversed(eligible)
    }
    debits = [
        {
            "invoice_no": record["invoice_no"],
            "posting_key": "50",
            "account": account,
            "amount": -round_half_up(abs(record[name])),
            "ref_key_1": first_ic_codes[record["invoice_no"]],
            "ref_key_2": record["cap_center_ref"],
            "ref_key_3": record["emp_no_ref"],
        }
        for record, (name, account) in itertools.product(
            eligible, zip(AMOUNTS, ACCOUNTS)
        )
        if abs(record[name]) >= 0.01
    ]
    debits_by_invoice = itertools.groupby(debits, itemgetter("invoice_no"))
    batches = [
        batch
        for _, invoice_debits in debits_by_invoice
        for batch in itertools.batched(invoice_debits, 998)
    ]
    credit_rows = itertools.accumulate([len(batch) + 2 for batch in batches], initial=4)
    return list(map(_build_voucher, batches, itertools.count(1), credit_rows))


def _build_voucher(debits: tuple[dict, ...], serial_no: int, credit_row: int) -> dict:
    total = -sum(debit["amount"] for debit in debits)
    credit = debits[0] | {
        "posting_key": "40",
        "account": 500003,
        "amount": total,
        "ref_key_2": None,
        "ref_key_3": None,
    }
    return {
        "serial_no": serial_no,
        "credit_row": credit_row,
        "invoice_no": credit["invoice_no"],
        "ic_code": credit["ref_key_1"],
        "debit_lines": len(debits),
        "credit": total,
        "lines": [
            line
            | {
                "serial_no": serial_no,
                "line_no": line_no,
                "sheet_row": credit_row + line_no,
            }
            for line_no, line in enumerate([credit, *debits])
        ],
    }


class _RawJsonInteger(str):
    """A JSON integer literal preserved as its source text."""

    def __bool__(self) -> bool:
        return int(self) != 0


def parse_reply(text: str | None) -> tuple[str, dict[str, int]]:
    """Parse a mapping reply and return its status and field positions."""
    if text is None:
        return "failed", {}
    _, fence, after_fence = text.partition("```json")
    body = after_fence.partition("```")[0] if fence else text
    try:
        parsed = json.loads(
            body.strip(), parse_int=_RawJsonInteger, parse_constant={}.__getitem__
        )
    except (KeyError, ValueError):
        return "not_json", {}
    if not parsed or not isinstance(parsed, dict):
        return "not_object" if parsed else "empty", {}
    raw_positions = {field: parsed[field] for field in FIELDS if field in parsed}
    if not raw_positions.keys() >= set(REQUIRED_FIELDS):
        return "missing_field", {}
    if not all(
        isinstance(pos, _RawJsonInteger) and pos.isdigit() and len(pos) <= 9
        for pos in raw_positions.values()
    ):
        return "bad_position", {}
    return "ok", {field: int(pos) for field, pos in raw_positions.items()}


def to_position_columns(positions: dict[str, int]) -> dict[str, int | None]:
    return {f"{field}_col": positions.get(field) for field in FIELDS}


def get_latest_replies(replies: Iterable[dict]) -> dict[int, dict]:
    return {
        reply["workbook_id"]: reply
        for reply in sorted(replies, key=itemgetter("replied_at", "reply_id"))
    }


def choose_mapping(sheet: Sheet, reply: dict) -> dict:
    status, positions = parse_reply(reply.get("reply_text"))
    source = "standard" if status in ("failed", "not_json", "empty") else "reply"
    if source == "standard":
        status, positions = "ok", FIELD_POSITIONS
    if status != "ok":
        status = "bad_reply"
    elif not sheet.fits(positions):
        status = (
            "out_of_range" if max(positions.values()) >= sheet.width else "incomplete"
        )
        positions = {}
    return {
        "reply_id": reply.get("reply_id"),
        "mapping_source": source,
        "status": status,
        "positions": positions,
    }


def read_file(file_name: str, content: bytes | None) -> tuple[str, Sheet]:
    """A delivered file's status and its billing sheet."""
    extension = file_name.lower().rpartition(".")[2]
    if extension not in ("xlsx", "csv") or not content:
        return "empty" if extension in ("xlsx", "csv") else "unsupported", Sheet({})
    try:
        values = (
            read_xlsx_values(content, SHEET_NAME)
            if extension == "xlsx"
            else read_csv_values(content)
        )
    except (UnicodeDecodeError, csv.Error, zipfile.BadZipFile):
        return "unreadable", Sheet({})
    rows = defaultdict(list)
    for (row_no, column_no), value in sorted((values or {}).items()):
        if isinstance(value, Decimal):
            value = f"{Decimal(repr(float(value) or 0.0)).normalize():f}"
        rows[row_no] += [None] * (column_no - len(rows[row_no])) + [value]
    return "no_sheet" if values is None else "ok", Sheet(dict(rows))


def read_csv_values(content: bytes) -> dict[tuple[int, int], str]:
    """Return the non-empty CSV fields keyed by (row, column)."""
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    return {
        (row, column): text
        for row, fields in enumerate(records)
        for column, text in enumerate(fields)
        if text
    }


def read_xlsx_values(
    content: bytes, sheet_name: str
) -> dict[tuple[int, int], str | Decimal] | None:
    """Return a worksheet's non-empty cells keyed by (row, column), or None if the sheet does not exist."""
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[ElementTree.Element]:
        xml = package.read(part) if part in package.namelist() else "<absent/>"
        return ElementTree.fromstring(xml).findall(f".//{{*}}{tag}")

    def extract_text(item: ElementTree.Element) -> str:
        text = "".join(
            node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda escape_match: chr(int(escape_match[1], 16)), text
        )

    matching_sheets = [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet.get("name") == sheet_name
    ]
    if not matching_sheets:
        return None
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.get("Target")
        for rel in relationships
        if rel.get("Id") in matching_sheets[0].attrib.values()
    ]
    shared_strings = [
        extract_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    values = {}
    for row_no, row in enumerate(
        find_elements(f"xl/{target.removeprefix('/xl/')}", "row")
    ):
        for column_no, cell in enumerate(row):
            if letters := re.sub("[0-9]", "", cell.get("r", "")):
                column_no = (
                    sum(
                        (int(letter, 36) - 9) * 26**power
                        for power, letter in enumerate(letters[::-1])
                    )
                    - 1
                )
            match cell.get("t", "n"), cell.findtext("{*}v"):
                case "inlineStr", _:
                    value = extract_text(cell.find("{*}is"))
                case ("e", _) | (_, None | ""):
                    value = ""
                case "s", index:
                    value = shared_strings[int(index)]
                case "b", flag:
                    value = str(flag == "1")
                case cell_type, raw_value:
                    value = Decimal(raw_value) if cell_type == "n" else raw_value
            if value != "":
                values[int(row.get("r", row_no + 1)) - 1, column_no] = value
    return values
