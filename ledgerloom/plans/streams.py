"""Streaming queries that process all available data in a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.billing import FIELDS
from ledgerloom.jobs.corrections import BillingTable
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.store import Store
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.feeds import (
    start_corrections_stream,
    start_file_posting_stream,
)
from ledgerloom.streaming.live_tables import (
    DAILY_CORRECTIONS,
    INVOICE_TOTALS,
    VOUCHER_CHECKS,
)

_FILE_VOUCHER_SCHEMA = (
    "workbook_id bigint, serial_no bigint, invoice_no string, ic_code string, "
    "debit_lines bigint, credit decimal(18,2)"
)


def stream_file_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each billing file exactly once as it arrives and return the resulting vouchers."""
    store = Store(spark, new_work_dir(spark, "file-feed"))
    start_file_posting_stream(
        stream_table(spark, data_dir, "billing_files"), store
    ).awaitTermination()
    vouchers = store.read("vouchers", if_empty=_FILE_VOUCHER_SCHEMA).withColumnRenamed(
        "workbook_id", "file_id"
    )
    return vouchers.select(
        "file_id", "serial_no", "invoice_no", "ic_code", "debit_lines", "credit"
    )


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each record from a stream with duplicate and late-arriving rows."""
    changes = stream_table(spark, data_dir, "billing_changes")
    table = BillingTable(spark, new_work_dir(spark, "billing"))
    start_corrections_stream(changes, table).awaitTermination()
    latest_changes = table.changes.read(if_empty=changes.schema)
    return latest_changes.select(
        "record_id", "change_id", "changed_at", "is_delete", "billing_month", *FIELDS
    )


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each invoice's credit total and required voucher count as records arrive."""
    records = stream_table(spark, data_dir, "billing_records")
    return INVOICE_TOTALS.catch_up(records, new_work_dir(spark, "invoice-totals"))


def stream_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct corrections by event date, regardless of how late they arrive."""
    changes = stream_table(spark, data_dir, "billing_changes")
    return DAILY_CORRECTIONS.catch_up(changes, new_work_dir(spark, "daily-corrections"))


def stream_upload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each voucher's balance and line count as upload lines arrive."""
    lines = stream_table(spark, data_dir, "upload_lines")
    return VOUCHER_CHECKS.catch_up(lines, new_work_dir(spark, "voucher-checks"))
