"""Reconcile manually edited uploads against their source workbooks to show what the edits changed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import MONEY_SUM_TYPE, money_sum
from ledgerloom.functions.text import stripped
from ledgerloom.jobs.workbooks import (
    build_manifest,
    load_manifest_records,
    propagate_failure_status,
)
from ledgerloom.operators.cleaning import unpivot_charges
from ledgerloom.operators.records import standard_sheets
from ledgerloom.operators.vouchers import vouchers_needed
from ledgerloom.rules import ENGINE_RULES
from ledgerloom.session import materialize
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sinks.store import Store
from ledgerloom.template import CREDIT_ACCOUNT

log = logging.getLogger(__name__)

_RECONCILIATION_KEY = ["upload_id", "invoice_no", "account"]


def reconcile_uploads(
    uploads: DataFrame,
    lines: DataFrame,
    workbooks: DataFrame,
    sheet_rows: DataFrame,
    output: str,
) -> DataFrame:
    """Compare each upload with its workbook's expected totals per invoice and account, and write ``tie_out``.

    Only counts and sums are compared, so no serial numbers are assigned and those in the upload do not matter.
    Uploads whose workbook is unknown or produces no lines are written to ``without_source`` with the reason.
    """
    manifest = materialize(
        build_manifest(standard_sheets(sheet_rows), workbooks, DEFAULT_SETTINGS)
    )
    expected = _compute_expected_totals(
        load_manifest_records(sheet_rows, manifest, ENGINE_RULES, [])
    )
    posted = expected.select("workbook_id", F.lit(True).alias("has_lines")).distinct()
    reason = F.when(
        F.isnull("has_lines"),
        F.coalesce(
            propagate_failure_status(F.lit("no_lines")), F.lit("unknown_workbook")
        ),
    )
    sources = uploads.join(
        manifest.join(posted, "workbook_id", "left"), "workbook_id", "left"
    )
    sources = materialize(
        sources.select("upload_id", "workbook_id", reason.alias("reason"))
    )

    combined = sources.join(expected, "workbook_id").unionByName(
        _filter_posting_lines(lines), allowMissingColumns=True
    )
    totals = combined.groupBy(*_RECONCILIATION_KEY).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("expected_lines", "uploaded_lines")
        ),
        *(
            money_sum(name).alias(name)
            for name in ("expected_amount", "uploaded_amount")
        ),
    )
    difference = (F.col("uploaded_amount") - F.col("expected_amount")).cast(
        MONEY_SUM_TYPE
    )
    status_rules = {
        "no_source": F.isnotnull("reason"),
        "added": F.col("expected_lines") == 0,
        "removed": F.col("uploaded_lines") == 0,
        "amount_changed": difference != 0,
        "lines_changed": F.col("expected_lines") != F.col("uploaded_lines"),
    }
    result_columns = [
        difference.alias("difference"),
        first_matching_label(status_rules, "tied").alias("status"),
    ]
    report = totals.join(sources, "upload_id").select(
        *_RECONCILIATION_KEY,
        "workbook_id",
        *totals.columns[len(_RECONCILIATION_KEY) :],
        *result_columns,
    )

    with Store(lines.sparkSession, output).commit(replace=True) as commit:
        if unmatched_count := commit.write(
            "without_source", sources.filter(F.isnotnull("reason"))
        ).count():
            log.warning(
                "%d uploads have no source; see %s/without_source",
                unmatched_count,
                commit.path,
            )
        return commit.write("tie_out", report)


def _compute_expected_totals(records: DataFrame) -> DataFrame:
    """Compute the expected voucher line count and amount per workbook, invoice and account."""
    debits = materialize(
        unpivot_charges(records)
        .groupBy("workbook_id", "invoice_no", "account")
        .agg(
            F.count("*").alias("expected_lines"),
            money_sum(-F.col("charge")).alias("expected_amount"),
        )
    )
    credits = debits.groupBy("workbook_id", "invoice_no").agg(
        F.lit(CREDIT_ACCOUNT),
        vouchers_needed(F.sum("expected_lines")),
        money_sum(-F.col("expected_amount")),
    )
    return debits.union(credits)


def _filter_posting_lines(lines: DataFrame) -> DataFrame:
    """Return the posting lines, dropping spacer and note rows."""
    return lines.dropna(
        "all", subset=["serial_no", "amount", "posting_key", "account"]
    ).select(
        "upload_id",
        stripped(F.coalesce("invoice_no", F.lit(""))).alias("invoice_no"),
        "account",
        F.lit(1).alias("uploaded_lines"),
        F.col("amount").alias("uploaded_amount"),
    )
