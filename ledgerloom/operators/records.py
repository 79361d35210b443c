"""Load sheet rows into billing records, using the standard positions or a column mapping.

The records are not cleaned yet: each field holds its raw cell value, or null if that is missing, so
either rule set can be applied downstream. If a sheet is too narrow to have amount columns, its
amounts are derived from the pay and overhead columns and all its rows are treated as billed.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import (
    BILLED,
    FIELD_POSITIONS,
    FIELDS,
    MAPPING_COLUMNS,
    BASE_SHEET_WIDTH,
    UNKNOWN_IC_CODE,
)
from ledgerloom.functions.cells import (
    amount_columns,
    cell,
    sum_cells,
    cell_value,
    component_positions,
    stated_positions,
    value_at,
)
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.operators.sheets import data_rows, index_sheets, with_sheet_metadata

# Defaults for the five optional fields when a sheet omits them: a literal or another field's value.
_FIELD_DEFAULTS = {
    "billed_status": BILLED,
    "ic_code": UNKNOWN_IC_CODE,
    "invoice_no": "",
}
_FALLBACK_FIELDS = {"emp_no_ref": "workday_id", "cap_center_ref": "cap_center"}

# Narrow sheets have only these two optional fields, read at their standard positions regardless of the mapping.
_FIXED_IN_NARROW_SHEETS = ("ic_code", "invoice_no")

_ROW_KEY = ("workbook_id", "row_no")


def standard_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheet index with a ``status``: 'ok' if the standard positions fit, else the sheet's layout."""
    layout = F.col("layout")
    status = F.when(layout.isin("direct", "derived"), "ok").otherwise(layout)
    return index_sheets(sheet_rows).withColumn("status", status)


def full_width_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheet index with a ``status`` for runs that derive no amounts: 'ok', 'no_header' or 'too_narrow'."""
    layout = F.col("layout")
    status = first_matching_label(
        {"ok": layout == "direct", "no_header": layout == "no_header"}, "too_narrow"
    )
    return index_sheets(sheet_rows).withColumn("status", status)


def derive_amounts(sheet_rows: DataFrame) -> DataFrame:
    """Sum the pay and overhead columns into the six amounts for each data row of sheets that have a header."""
    rows = data_rows(sheet_rows).select(
        *_ROW_KEY, sum_cells(component_positions()).alias("amounts")
    )
    sheets_with_header = index_sheets(sheet_rows).filter(F.col("layout") != "no_header")
    return with_sheet_metadata(rows, sheets_with_header).select(
        *_ROW_KEY, *amount_columns("amounts")
    )


def standard_records(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    keep: Sequence[str] = (),
    strip_amounts: bool = False,
) -> DataFrame:
    """Return one record per data row of the indexed ``sheets``, including their ``keep`` columns.

    The positions are known up front, so the needed fields are projected before the join with the index.
    """
    fields = [
        value_at(position).alias(field) for field, position in FIELD_POSITIONS.items()
    ]
    rows = data_rows(sheet_rows).select(
        *_ROW_KEY, *fields, *_row_amounts(strip_amounts)
    )
    is_narrow = F.col("is_narrow")
    defaults = {
        "billed_status": F.lit(BILLED),
        **{field: F.col(source) for field, source in _FALLBACK_FIELDS.items()},
    }
    records = with_sheet_metadata(
        rows, sheets, _is_narrow().alias("is_narrow"), *keep
    ).withColumns(
        {
            field: F.when(is_narrow, value).otherwise(F.col(field))
            for field, value in defaults.items()
        }
    )
    return _select_record(records, keep)


def mapped_records(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    keep: Sequence[str] = (),
    strip_amounts: bool = False,
) -> DataFrame:
    """Like ``standard_records``, but use each sheet's ``<field>_col`` positions; null means unmapped."""

    def read_field(field: str) -> Column:
        position = F.col(MAPPING_COLUMNS[field])
        value = cell_value(cell(position))
        return (
            F.when(position.isNull(), _FIELD_DEFAULTS[field]).otherwise(value)
            if field in _FIELD_DEFAULTS
            else value
        )

    rows = data_rows(sheet_rows).select(
        *_ROW_KEY, "cells", *_row_amounts(strip_amounts)
    )
    mapped_rows = with_sheet_metadata(
        rows,
        sheets,
        _is_narrow().alias("is_narrow"),
        *_resolve_field_positions(),
        *keep
    )
    return _select_record(
        mapped_rows.withColumns({field: read_field(field) for field in FIELDS}), keep
    )


def _is_narrow() -> Column:
    return F.col("width") <= BASE_SHEET_WIDTH


def _resolve_field_positions() -> list[Column]:
    """Return each field's effective position in a mapped sheet, or null if the field uses its default."""
    positions = {field: F.col(name) for field, name in MAPPING_COLUMNS.items()}
    is_narrow = _is_narrow()
    positions["billed_status"] = F.when(~is_narrow, positions["billed_status"])
    for field, source in _FALLBACK_FIELDS.items():
        positions[field] = F.coalesce(
            F.when(~is_narrow, positions[field]), positions[source]
        )
    for field in _FIXED_IN_NARROW_SHEETS:
        fixed_position = FIELD_POSITIONS[field]
        positions[field] = F.when(~is_narrow, positions[field]).when(
            F.col("width") > fixed_position, fixed_position
        )
    return [
        position.alias(MAPPING_COLUMNS[field]) for field, position in positions.items()
    ]


@cache
def _row_amounts(strip: bool) -> tuple[Column, Column]:
    """Return ``is_short`` (the row fits a narrow sheet) and ``amounts`` (derived if short, else read directly)."""
    is_short = F.size("cells") <= BASE_SHEET_WIDTH
    positions = F.when(is_short, component_positions()).otherwise(stated_positions())
    return is_short.alias("is_short"), sum_cells(positions, strip).alias("amounts")


def _select_record(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    is_narrow = F.col("is_narrow")
    # A short row in a full-width sheet has blank amounts, so discard the derived values.
    amounts = F.when(is_narrow | ~F.col("is_short"), F.col("amounts"))
    source = F.when(is_narrow, "derived").otherwise("direct").alias("amount_source")
    return rows.select(*_ROW_KEY, source, *FIELDS, *amount_columns(amounts), *keep)
