"""Shared DuckDB SQL fragments for whitespace trimming, cell parsing, rounding and posting.

This SQL favors clear correctness over performance. It deliberately uses global windows and
string-based rounding to stay independent of the Spark implementation that it validates.
"""

from collections.abc import Iterable

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNT_POSITIONS,
    AMOUNTS,
    COMPONENT_POSITIONS,
    FIELDS,
)
from ledgerloom.functions.cells import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_PATTERN = (
    r"[\x09-\x0D ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x09-\x0D ]*"
)


def comma_join(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def sanitize_amount(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) AND abs({amount}) < 1e13 THEN {amount} ELSE 0::DOUBLE END)"


def rounded(amount: str) -> str:
    return f"(CASE WHEN abs({amount}) < 0.001 THEN '0' ELSE ({amount})::VARCHAR END)::DECIMAL(18,2)"


def rounded_in_binary(amount: str) -> str:
    return f"printf('%.2f', {amount})::DECIMAL(18,2)"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def null_if_missing(cell: str) -> str:
    return f"(CASE WHEN {cell} NOT IN ({comma_join(map(repr, MISSING_TOKENS))}) THEN {cell} END)"


def clean_cell_text(cell: str) -> str:
    return f"coalesce({strip(null_if_missing(cell))}, '')"


def try_parse_number(cell: str) -> str:
    number = f"coalesce(try_cast({strip(cell)} AS DOUBLE), 'inf')"
    return (
        f"(CASE WHEN regexp_full_match({cell}, '{_NUMBER_PATTERN}') THEN {number} END)"
    )


def cell_at(position: int | str) -> str:
    return f"cells[{position} + 1]"


def number_at(position: int) -> str:
    return sanitize_amount(try_parse_number(cell_at(position)))


def derived(amount: str) -> str:
    return sanitize_amount(
        f"({' + '.join(map(number_at, COMPONENT_POSITIONS[amount]))})"
    )


def select_cleaned(table: str, fill_value: str = "") -> str:
    fields = [
        f"coalesce({strip(field)}, '{fill_value}') AS {field}" for field in FIELDS
    ]
    amounts = [f"{sanitize_amount(amount)} AS {amount}" for amount in AMOUNTS]
    return f"SELECT * REPLACE ({comma_join(fields + amounts)}) FROM {table}"


def select_unpivoted(table: str) -> str:
    return f"""
        SELECT *, unnest(range(6)) AS gl_no, unnest([{comma_join(ACCOUNTS)}]) AS account,
               unnest([{comma_join(AMOUNTS)}]) AS source_amount
        FROM {table}"""


BILLABLE_BILLED = "classification = 'Billable' AND billed_status = 'Billed'"
ENGINE_FILTER = f"workday_id <> '' AND {BILLABLE_BILLED}"
SCRIPT_EMPLOYEE_FILTER = "workday_id NOT IN ('', 'nan', 'None')"
SCRIPT_FILTER = f"{SCRIPT_EMPLOYEE_FILTER} AND {BILLABLE_BILLED} AND invoice_no NOT IN ('', 'nan', 'None')"


def engine_charges_ctes(table: str = "billing_records") -> str:
    """Build the ``clean``, ``eligible`` and ``charges`` CTEs using the engine rules."""
    return f"""
    clean AS ({select_cleaned(table)}),
    eligible AS (SELECT *, workday_id AS sort_key FROM clean WHERE {ENGINE_FILTER}),
    charges AS (
        SELECT *, {rounded("abs(source_amount)")} AS charge, NULL::VARCHAR AS own_ic_code
        FROM ({select_unpivoted("eligible")}) WHERE abs(source_amount) >= 0.01::DOUBLE)"""


def script_charges_ctes(table: str = "billing_records") -> str:
    """Build the ``clean``, ``eligible`` and ``charges`` CTEs using the script rules."""
    return f"""
    clean AS (SELECT *, emp_no_ref IN ('', 'nan', 'None', 'NaN') AS used_fallback FROM ({select_cleaned(table, "nan")})),
    eligible AS (
        SELECT * REPLACE (if(used_fallback, workday_id, emp_no_ref) AS emp_no_ref),
               if(used_fallback, workday_id, emp_no_ref) AS sort_key
        FROM clean WHERE {SCRIPT_FILTER}),
    charges AS (
        SELECT *, {rounded_in_binary("abs(source_amount)")} AS charge, ic_code AS own_ic_code
        FROM ({select_unpivoted("eligible")}))"""


def posted(*run_keys: str, record_key: str = "record_id") -> str:
    """Build the ``debits``, ``vouchers`` and ``lines`` CTEs from ``eligible`` and ``charges``."""
    invoice_key = comma_join([*run_keys, "invoice_no"])
    voucher_key = comma_join([*run_keys, "serial_no"])
    partition_clause = f"PARTITION BY {comma_join(run_keys)}" if run_keys else ""
    return f"""
    first_codes AS (
        SELECT {invoice_key}, first(ic_code ORDER BY sort_key, {record_key}) AS first_code FROM eligible GROUP BY ALL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {invoice_key} ORDER BY sort_key, {record_key}, gl_no) AS n
        FROM charges JOIN first_codes USING ({invoice_key})),
    debits AS (
        SELECT *, (n - 1) // 998 + 1 AS batch_no, ((n - 1) % 998 + 1)::INT AS line_no,
               dense_rank() OVER ({partition_clause} ORDER BY invoice_no, (n - 1) // 998) AS serial_no
        FROM numbered),
    vouchers AS (
        SELECT {voucher_key}, invoice_no, batch_no, first_code AS ic_code, count(*) AS debit_lines,
               sum(charge)::DECIMAL(18,2) AS credit
        FROM debits GROUP BY ALL),
    lines AS (
        SELECT {voucher_key}, line_no, invoice_no, '50' AS posting_key, account, -charge AS amount,
               coalesce(own_ic_code, first_code) AS ref_key_1, cap_center_ref AS ref_key_2, emp_no_ref AS ref_key_3
        FROM debits
        UNION ALL
        SELECT {voucher_key}, 0, invoice_no, '40', 500003, credit, ic_code, NULL, NULL FROM vouchers)"""


# CTEs: ``sheets`` (only those with a header row), their ``data`` rows, ``columns`` and ``data_cells``.
SHEET_CTES = f"""
    sheets AS (
        SELECT workbook_id, max(len(cells))::INT AS width, count(*) FILTER (row_no > 2) AS data_rows,
               any_value(cells) FILTER (row_no = 2) AS header
        FROM sheet_rows GROUP BY ALL HAVING bool_or(row_no = 2)),
    data AS (SELECT * FROM sheet_rows JOIN sheets USING (workbook_id) WHERE row_no > 2),
    columns AS (
        SELECT workbook_id, column_no::INT AS column_no, {clean_cell_text("header[column_no + 1]")} AS caption
        FROM (SELECT *, unnest(range(width)) AS column_no FROM sheets)),
    data_cells AS (
        SELECT *, {clean_cell_text("cell")} AS cell_text
        FROM (SELECT workbook_id, row_no, width, unnest(range(len(cells)))::INT AS column_no, unnest(cells) AS cell
              FROM data))"""

SHEET_AMOUNTS = comma_join(
    f"if(width <= 85, {derived(amount)}, {number_at(position)}) AS {amount}"
    for amount, position in AMOUNT_POSITIONS.items()
)
