"""Export the full invoice summary of a workbook run, for reviewers to reconcile against their invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_sum
from ledgerloom.jobs.workbooks import WorkbookRun
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.session import materialize
from ledgerloom.sinks.uploads import CSV_OPTIONS

SUMMARY_FOLDER = "invoice_summary"

# Column headers used in the exported CSV.
_CAPTIONS = {
    "invoice_no": "Invoice No.",
    "ic_code": "IC Code",
    "total_credit": "Total Credit",
}


def write_invoice_summary(
    run: WorkbookRun, workbooks: DataFrame | None = None
) -> DataFrame:
    """Write each voucher and its invoice total as CSV next to the run's uploads, ordered by workbook and serial.

    Args:
        workbooks: provides each workbook's ``folder`` and ``file_name``. Defaults to the run log.
    """
    metadata = run.log if workbooks is None else workbooks
    metadata = metadata.select(
        "workbook_id",
        *(name for name in ("folder", "file_name") if name in metadata.columns),
    )
    invoice_key = ["workbook_id", "invoice_no"]
    aggregations = [
        money_sum("credit").alias("invoice_credit"),
        F.count("*").alias("count"),
    ]
    invoices = run.vouchers.groupBy(*invoice_key).agg(*aggregations)
    vouchers = skew_safe_join(
        run.vouchers,
        invoices.join(metadata, "workbook_id", "left"),
        invoice_key,
        "count",
        ["serial_no"],
    )
    summary = with_row_number(
        vouchers, "summary_no", ["workbook_id", "serial_no"], superset=run.vouchers
    ).select(
        *(
            "workbook_id",
            "serial_no",
            "summary_no",
            *metadata.columns[1:],
            "invoice_no",
            "ic_code",
        ),
        F.col("credit").alias("total_credit"),
        "invoice_credit",
    )
    summary = materialize(summary)
    summary.orderBy("summary_no").withColumnsRenamed(_CAPTIONS).write.csv(
        f"{run.path}/{SUMMARY_FOLDER}", **CSV_OPTIONS
    )
    return summary
