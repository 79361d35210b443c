"""Build the corrections upload, with one balanced voucher for each invoice whose debits have changed."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import ACCOUNTS
from ledgerloom.functions.money import MONEY_SUM_TYPE, money_sum
from ledgerloom.functions.text import file_token
from ledgerloom.jobs.corrections import build_before_after_records, find_adjustments
from ledgerloom.jobs.gate import report_invalid_vouchers
from ledgerloom.operators.checks import check_vouchers
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.session import materialize, materialize_with_metrics
from ledgerloom.settings import DEFAULT_SETTINGS, UPLOAD_NAME_PREFIX, RunSettings
from ledgerloom.sinks.store import Store
from ledgerloom.sinks.uploads import lay_out_files, package_no, write_upload_files
from ledgerloom.template import CREDIT_ACCOUNT, CREDIT_KEY, DEBIT_KEY

log = logging.getLogger(__name__)

# A voucher uses at most eight rows, including its spacer row, so this many fit in one worksheet.
VOUCHERS_PER_FILE = 125_000


def post_corrections(
    records: DataFrame,
    changes: DataFrame,
    output: str,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate and write the adjusting vouchers, overwriting any in ``output``, and return their lines.

    Each adjustment becomes a signed line, and line 0 balances them unless they net to zero. The sign determines the
    posting key, so a debit reversal uses the credit key. No upload is written if there are no adjustments.

    Raises:
        FaultyVouchersError: If a voucher fails ledger validation. Nothing is written.
    """
    lines = _build_adjusting_lines(build_before_after_records(records, changes))
    lines, metrics = materialize_with_metrics(lines, F.count("*").alias("lines"))
    report_invalid_vouchers(check_vouchers(lines, run_by=()))
    if not metrics["lines"]:
        log.warning("nothing needs adjusting, so no upload is written")

    label = file_token(settings.columns()["file_label"])
    package = package_no(VOUCHERS_PER_FILE)
    upload_name = F.concat_ws(
        "_", F.lit(UPLOAD_NAME_PREFIX), label, F.lit("corrections"), package
    )
    null_ref_keys = dict.fromkeys(
        ("ref_key_2", "ref_key_3"), F.lit(None).cast("string")
    )
    layout_df = lay_out_files(
        lines.withColumns(
            {**settings.columns(), **null_ref_keys, "upload_name": upload_name}
        )
    )
    with Store(records.sparkSession, output).commit(replace=True) as commit:
        commit.write(
            "manifest",
            write_upload_files(layout_df, commit.folder("uploads"), "xlsx", "engine"),
        )
        return commit.write("lines", lines)


def _build_adjusting_lines(before_after_df: DataFrame) -> DataFrame:
    sortable_entry = F.struct(
        F.array_position(F.lit(list(ACCOUNTS)), F.col("account")),
        "account",
        "adjustment",
    )
    entries = F.sort_array(F.collect_list(sortable_entry)).alias("parts")
    invoices = (
        find_adjustments(before_after_df)
        .groupBy("invoice_no")
        .agg(entries, money_sum("adjustment").alias("net"))
    )
    # Use the ic_code of the invoice's first current record, falling back to its first record before the changes.
    first_record = F.min(
        F.struct(
            (~F.col("stands")).alias("is_gone"), "workday_id", "record_id", "ic_code"
        )
    )
    ic_codes = before_after_df.groupBy("invoice_no").agg(
        first_record["ic_code"].alias("ref_key_1")
    )
    vouchers = with_row_number(
        materialize(invoices.join(ic_codes, "invoice_no")), "serial_no", ["invoice_no"]
    )

    def build_line(account: Column, amount: Column) -> Column:
        return F.struct(
            account.alias("account"), amount.cast(MONEY_SUM_TYPE).alias("amount")
        )

    balance = build_line(F.lit(CREDIT_ACCOUNT), -F.col("net"))
    lines = F.array_prepend(
        F.transform("parts", lambda entry: build_line(entry.account, entry.adjustment)),
        balance,
    )
    posting_key = F.when(F.col("line.amount") < 0, DEBIT_KEY).otherwise(CREDIT_KEY)
    return (
        vouchers.select(
            "serial_no",
            "invoice_no",
            "ref_key_1",
            F.posexplode(lines).alias("line_no", "line"),
        )
        .filter(F.col("line.amount") != 0)
        .select(
            "serial_no",
            "line_no",
            "invoice_no",
            posting_key.alias("posting_key"),
            "line.*",
            "ref_key_1",
        )
    )
