"""Queries that run a job end to end and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import consolidated, handover
from ledgerloom.jobs.adjusting_vouchers import post_corrections
from ledgerloom.jobs.batch import WorkbookBatch
from ledgerloom.jobs.corrections import BillingTable, write_adjustments
from ledgerloom.jobs.current_uploads import UPLOAD_KEY, CurrentUploads
from ledgerloom.jobs.invoice_summary import write_invoice_summary
from ledgerloom.jobs.ledger import MonthlyLedger
from ledgerloom.jobs.month_close import compute_close_status
from ledgerloom.jobs.tie_out import reconcile_uploads
from ledgerloom.jobs.upload_repair import rebuild_faulty
from ledgerloom.jobs.workbooks import run_workbooks
from ledgerloom.mapping.learned import train_column_model
from ledgerloom.mapping.strategies import (
    make_caption_mapper,
    make_reply_mapper,
    make_table_mapper,
)
from ledgerloom.operators.vouchers import summarize_vouchers
from ledgerloom.rules import SCRIPT_RULES
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.store import Store
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.template import LINE_COLUMNS, SETTING_COLUMNS, template_columns

_WORKBOOK_LINE = ("workbook_id", "serial_no", "line_no", *LINE_COLUMNS)
_VOUCHER = ("serial_no", "invoice_no", "ic_code", "debit_lines", "credit")


def engine_workbook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one upload per workbook using the engine rules and the workbook's settings."""
    sheet_rows, workbooks = read_tables(spark, data_dir, "sheet_rows", "workbooks")
    run = run_workbooks(sheet_rows, new_work_dir(spark, "workbooks"), workbooks)
    return run.lines.select(*_WORKBOOK_LINE, *SETTING_COLUMNS)


def script_workbook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one upload per full-width sheet using the script rules."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    run = run_workbooks(
        sheet_rows, new_work_dir(spark, "workbooks"), rules=SCRIPT_RULES
    )
    return run.lines.select(*_WORKBOOK_LINE)


def mapped_workbook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one upload per workbook using its LLM mapping, falling back to the standard positions."""
    sheet_rows, replies, workbooks = read_tables(
        spark, data_dir, "sheet_rows", "mapping_replies", "workbooks"
    )
    run = run_workbooks(
        sheet_rows,
        new_work_dir(spark, "workbooks"),
        workbooks,
        map_sheets=make_reply_mapper(replies),
    )
    return run.lines.select(*_WORKBOOK_LINE, *SETTING_COLUMNS)


def self_mapped_workbook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sheet's vouchers using a mapping inferred from its header captions and cell values."""
    sheet_rows, known_captions = read_tables(
        spark, data_dir, "sheet_rows", "header_captions"
    )
    run = run_workbooks(
        sheet_rows,
        new_work_dir(spark, "workbooks"),
        map_sheets=make_caption_mapper(known_captions),
    )
    return run.vouchers.select("workbook_id", *_VOUCHER)


def learned_workbook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sheet's vouchers using its column labels, falling back to a model trained on the other sheets."""
    sheet_rows, labels = read_tables(spark, data_dir, "sheet_rows", "column_labels")
    positions = train_column_model(
        sheet_rows, labels, new_work_dir(spark, "column-model")
    ).positions
    run = run_workbooks(
        sheet_rows,
        new_work_dir(spark, "workbooks"),
        map_sheets=make_table_mapper(positions),
    )
    return run.vouchers.select("workbook_id", *_VOUCHER)


def rerun_replaces_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current vouchers per folder and month label after resent workbooks replace earlier uploads."""
    uploads = CurrentUploads(Store(spark, new_work_dir(spark, "current-uploads")))
    uploads.apply(*read_tables(spark, data_dir, "workbooks", "sheet_rows"))
    vouchers = summarize_vouchers(uploads.lines(), [*UPLOAD_KEY, "workbook_id"])
    return vouchers.select(
        *UPLOAD_KEY, "serial_no", "workbook_id", "invoice_no", "debit_lines", "credit"
    )


def resumable_workbook_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all workbooks and return the persistent run log used to resume an interrupted batch."""
    batch = WorkbookBatch(Store(spark, new_work_dir(spark, "batch")))
    run_log = batch.run(*read_tables(spark, data_dir, "workbooks", "sheet_rows"))
    return run_log.select(
        "workbook_id", "status", "vouchers", "line_count", "credit_total"
    )


def consolidated_engine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all billing records in one validated run using the engine rules, with all upload template columns."""
    records = read_table(spark, data_dir, "billing_records")
    run = consolidated.run_consolidated(records, new_work_dir(spark, "consolidated"))
    serial_no, *other_columns = template_columns()
    return run.lines.select(serial_no, "line_no", *other_columns)


def consolidated_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all billing records in one validated run using the script rules."""
    records = read_table(spark, data_dir, "billing_records")
    run = consolidated.run_consolidated(
        records, new_work_dir(spark, "consolidated"), rules=SCRIPT_RULES
    )
    return run.lines.select("serial_no", "line_no", *LINE_COLUMNS)


def export_upload_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the consolidated run as .xlsx packages that each fit in one worksheet, and return the manifest."""
    records = read_table(spark, data_dir, "billing_records")
    return consolidated.export_packages(records, new_work_dir(spark, "packages")).drop(
        "upload_name", "path"
    )


def monthly_ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ledger with one run per billing month and return the stored vouchers."""
    ledger = MonthlyLedger(Store(spark, new_work_dir(spark, "ledger")))
    ledger.backfill(read_table(spark, data_dir, "billing_records"))
    return ledger.vouchers().select(
        "billing_month", *_VOUCHER, "posting_date", "header_text"
    )


def late_billing_supplement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each month, post the late-arriving records, and return the stored vouchers."""
    records = read_table(spark, data_dir, "billing_records")
    ledger = MonthlyLedger(Store(spark, new_work_dir(spark, "ledger")))
    ledger.close(records)
    ledger.supplement(records)
    return ledger.vouchers().select(
        "billing_month", "serial_no", "run_kind", "invoice_no", "debit_lines", "credit"
    )


def merge_billing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates, inserts and deletes into the stored billing table and return the result."""
    table = BillingTable(spark, new_work_dir(spark, "billing"))
    table.load(read_table(spark, data_dir, "billing_records"))
    table.merge(read_table(spark, data_dir, "billing_changes"))
    return table.read()


def correction_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjustments per invoice and account for corrections made after the vouchers were issued."""
    records, changes = read_tables(
        spark, data_dir, "billing_records", "billing_changes"
    )
    return write_adjustments(records, changes, new_work_dir(spark, "adjustments"))


def correction_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the upload lines for correction adjustments, with one balanced voucher per invoice."""
    records, changes = read_tables(
        spark, data_dir, "billing_records", "billing_changes"
    )
    return post_corrections(records, changes, new_work_dir(spark, "corrections"))


def run_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vouchers posted using the script rules, in order, with their workbook and invoice total."""
    sheet_rows, workbooks = read_tables(spark, data_dir, "sheet_rows", "workbooks")
    run = run_workbooks(
        sheet_rows, new_work_dir(spark, "workbooks"), rules=SCRIPT_RULES
    )
    return write_invoice_summary(run, workbooks)


def export_stored_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly ledger and the rebuilt uploads, and return the vouchers in the exported files."""
    ledger = MonthlyLedger(Store(spark, new_work_dir(spark, "ledger")))
    ledger.backfill(read_table(spark, data_dir, "billing_records"))
    rebuilt_store = Store(spark, new_work_dir(spark, "rebuilt"))
    output_dir = new_work_dir(spark, "outbox")
    rebuild_faulty(read_table(spark, data_dir, "upload_lines"), rebuilt_store.path)

    ledger_df = handover.export_months(ledger, output_dir).vouchers.withColumn(
        "store", F.lit("ledger")
    )
    rebuilt_df = handover.export_rebuilt(rebuilt_store, output_dir).vouchers.withColumn(
        "store", F.lit("rebuilt")
    )
    source_keys = ["store", "billing_month", "upload_id"]
    return ledger_df.unionByName(rebuilt_df, allowMissingColumns=True).select(
        *source_keys, *ledger_df.drop(*source_keys).columns
    )


def publish_current_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current upload per folder and month label under a stable file name, and list the files."""
    uploads = CurrentUploads(Store(spark, new_work_dir(spark, "current-uploads")))
    uploads.apply(*read_tables(spark, data_dir, "workbooks", "sheet_rows"))
    return handover.publish_current(uploads, new_work_dir(spark, "outbox"))


def month_close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the upload for each folder and month is ready, missing, failed, overwritten or duplicated."""
    return compute_close_status(
        *read_tables(spark, data_dir, "workbooks", "sheet_rows")
    )


def upload_billing_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each edited upload against its source workbook, by invoice and account."""
    tables = read_tables(
        spark,
        data_dir,
        "edited_uploads",
        "edited_upload_lines",
        "workbooks",
        "sheet_rows",
    )
    return reconcile_uploads(*tables, new_work_dir(spark, "tie-out"))
