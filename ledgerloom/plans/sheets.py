"""Queries over raw sheets and workbook settings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.intake import load_standard_records
from ledgerloom.operators import sheets
from ledgerloom.operators.records import derive_amounts
from ledgerloom.reports import preflight, sheet_audit
from ledgerloom.session import new_work_dir
from ledgerloom.settings import resolve_settings
from ledgerloom.sinks.uploads import build_header_rows
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.template import SETTING_COLUMNS


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the preamble, renumber the data rows, clear missing-value tokens and trim whitespace."""
    return sheets.clean_rows(_read_sheet_rows(spark, data_dir))


def unique_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique name for each column of each sheet, handling duplicate and blank headers."""
    return sheets.list_column_names(_read_sheet_rows(spark, data_dir))


def promote_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data cell with its column header."""
    return sheets.promote_headers(_read_sheet_rows(spark, data_dir))


def positional_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 21 known columns from full-width sheets by position."""
    return sheets.extract_by_position(_read_sheet_rows(spark, data_dir))


def layout_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each workbook's layout: direct amounts, derived amounts, or not processable as is."""
    workbooks, sheet_rows = read_tables(spark, data_dir, "workbooks", "sheet_rows")
    return sheets.with_sheet_index(
        workbooks.select("workbook_id"), sheets.index_sheets(sheet_rows), "full"
    )


def derived_gl_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six ledger amounts for each data row by summing its pay and overhead columns."""
    return derive_amounts(_read_sheet_rows(spark, data_dir))


def sheet_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize sheets of different widths to the billing record schema and store them as one table."""
    return load_standard_records(
        _read_sheet_rows(spark, data_dir), new_work_dir(spark, "records")
    )


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the settings, header text and output label for each workbook's run."""
    resolved = resolve_settings(read_table(spark, data_dir, "workbooks"))
    return resolved.select(
        "workbook_id", "status", *SETTING_COLUMNS, "file_label", "script_file_label"
    )


def run_setting_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-entered settings that the ledger would reject or that would post to the wrong period."""
    return preflight.find_invalid_settings(read_table(spark, data_dir, "workbooks"))


def upload_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label, blank and column header rows for each workbook's upload, in engine and script styles."""
    return build_header_rows(
        run_settings(spark, data_dir).filter("status = 'ok'"), "workbook_id"
    )


def unreadable_amount_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty amount cells that a run silently coerces to zero."""
    return sheet_audit.find_unreadable_amounts(_read_sheet_rows(spark, data_dir))


def stated_vs_derived_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stated amounts that do not match the sum of their pay and overhead columns."""
    return sheet_audit.compare_stated_with_derived(_read_sheet_rows(spark, data_dir))


def total_billable_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's stated billable totals with its six ledger amounts, by invoice."""
    return sheet_audit.tie_out_billable_totals(_read_sheet_rows(spark, data_dir))


def resubmission_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose charges changed when a month's workbook was resubmitted."""
    return sheet_audit.compare_resubmissions(
        *read_tables(spark, data_dir, "workbooks", "sheet_rows")
    )
