"""Queries over ``billing_files``, the raw source spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.jobs.files import SINGLE_CSV_OPTIONS, SINGLE_WORKBOOK_OPTIONS, FileJob
from ledgerloom.jobs.intake import ingest_files
from ledgerloom.jobs.workbooks import UploadOptions
from ledgerloom.operators.vouchers import summarize_vouchers
from ledgerloom.session import new_work_dir
from ledgerloom.sources.files import file_format
from ledgerloom.sources.tables import read_table
from ledgerloom.template import DEBIT_KEY, LINE_COLUMNS


def _read_billing_files(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_files").filter(file_format() == ending)


def _run_and_read_uploads(
    spark: SparkSession, data_dir: str, options: UploadOptions
) -> DataFrame:
    """Process files of one format and read the uploads back. Blank cells in populated columns become ''."""
    job = FileJob(options=options, formats=[options.file_format])
    lines = job.read_back(
        job.run(
            _read_billing_files(spark, data_dir, options.file_format),
            new_work_dir(spark, "files"),
        )
    )
    blank_if_debit = F.when(F.col("posting_key") == DEBIT_KEY, "")
    return lines.fillna("", ["invoice_no", "ref_key_1"]).withColumns(
        {name: F.coalesce(name, blank_if_debit) for name in ("ref_key_2", "ref_key_3")}
        | {"amount": F.col("amount").cast(MONEY_TYPE)}
    )


def xlsx_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing worksheet of each .xlsx file as rows of untyped cells."""
    return ingest_files(
        _read_billing_files(spark, data_dir, "xlsx"),
        new_work_dir(spark, "intake"),
        ["xlsx"],
    ).rows


def csv_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV billing sheet as rows of untyped cells, each with its place in its file."""
    return ingest_files(
        _read_billing_files(spark, data_dir, "csv"),
        new_work_dir(spark, "intake"),
        ["csv"],
    ).rows


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every delivered file, whether a billing sheet can be read from it."""
    ingest_result = ingest_files(
        read_table(spark, data_dir, "billing_files"), new_work_dir(spark, "intake")
    )
    return ingest_result.report.select(
        "file_id", "file_format", "size_bytes", "status", "filled_rows", "width"
    )


def xlsx_to_upload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write .xlsx uploads for the source workbooks and read back their voucher lines."""
    lines = _run_and_read_uploads(spark, data_dir, SINGLE_WORKBOOK_OPTIONS)
    return lines.select(
        "file_id", F.col("row_no").alias("sheet_row"), "serial_no", *LINE_COLUMNS
    )


def csv_to_upload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV uploads for the source CSV files, then read back and summarize their vouchers."""
    credit_row = F.min("row_no").cast("bigint").alias("credit_row")
    vouchers = summarize_vouchers(
        _run_and_read_uploads(spark, data_dir, SINGLE_CSV_OPTIONS),
        ["file_id"],
        credit_row,
    )
    return vouchers.select(
        "file_id",
        "serial_no",
        "credit_row",
        "invoice_no",
        "ic_code",
        "debit_lines",
        "credit",
    )
