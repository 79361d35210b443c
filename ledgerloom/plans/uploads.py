"""Queries over ``upload_lines``, which holds uploads from other units that are pending validation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import upload_repair
from ledgerloom.operators.checks import check_vouchers
from ledgerloom.reports import upload_audit
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance and line limit check results for each upload, and store the failing vouchers."""
    return upload_repair.validate(
        _lines(spark, data_dir), new_work_dir(spark, "validation")
    )


def rebuild_faulty_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild uploads that fail validation into balanced vouchers within the line limit."""
    rebuilt = upload_repair.rebuild_faulty(
        _lines(spark, data_dir), new_work_dir(spark, "rebuilt")
    )
    return rebuilt.select(
        "upload_id",
        "serial_no",
        "line_no",
        "invoice_no",
        "posting_key",
        "account",
        "amount",
        "source_row_no",
    )


def upload_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload's control, credit and debit totals to the control table and return them."""
    return upload_repair.write_control_totals(
        _lines(spark, data_dir), new_work_dir(spark, "control")
    )


def upload_balance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers whose lines do not sum to zero within a tolerance of 0.05."""
    return (
        check_vouchers(_lines(spark, data_dir))
        .filter("NOT balanced")
        .select("upload_id", "serial_no", "diff")
    )


def upload_line_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers that exceed the ledger's 999-line limit."""
    violations = check_vouchers(_lines(spark, data_dir)).filter("NOT within_limit")
    return violations.select("upload_id", "serial_no", "line_count")


def upload_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice, intercompany code, amount and invoice total for each credit line."""
    return upload_audit.summarize_invoices(_lines(spark, data_dir))


def upload_serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each upload's serial numbers."""
    return upload_audit.find_serial_gaps(_lines(spark, data_dir))


def upload_voucher_shape_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers not structured as one credit line immediately followed by a single invoice's debit lines."""
    return upload_audit.find_shape_faults(_lines(spark, data_dir))


def upload_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a missing value, overlong text, or an invalid posting key, sign, account or date."""
    return upload_audit.find_line_faults(
        _lines(spark, data_dir), read_table(spark, data_dir, "gl_accounts")
    )


def duplicate_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vouchers within and across uploads."""
    return upload_audit.find_duplicate_vouchers(_lines(spark, data_dir))
