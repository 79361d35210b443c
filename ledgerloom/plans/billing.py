"""Queries over ``billing_records``: posting stages, audits, and month-end summaries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.intake import quarantine_excluded
from ledgerloom.operators.vouchers import post
from ledgerloom.reports import (
    anomalies,
    billing_audit,
    employees,
    finance,
    posting,
    preflight,
)
from ledgerloom.rules import ENGINE_RULES, SCRIPT_RULES
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import read_table


def _read_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_records")


def engine_clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records that pass the engine rules, numbered in posting order."""
    return posting.records_in_posting_order(
        _read_billing_records(spark, data_dir), ENGINE_RULES
    )


def script_clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that pass the script rules in posting order, applying the employee number fallback."""
    return posting.records_in_posting_order(
        _read_billing_records(spark, data_dir), SCRIPT_RULES
    )


def numbered_debit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debit lines numbered within their invoice and batch, with the source record ID for lineage."""
    debits = post(_read_billing_records(spark, data_dir)).debits
    return debits.select(
        "record_id",
        "account",
        "invoice_no",
        "amount",
        "invoice_line_no",
        "batch_no",
        "line_no",
    )


def invoice_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices in posting order with their intercompany code, counts and first serial number."""
    return posting.list_invoices(_read_billing_records(spark, data_dir))


def voucher_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the consolidated run's vouchers with serial number, invoice, intercompany code and balancing credit."""
    return post(_read_billing_records(spark, data_dir)).vouchers()


def signed_voucher_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vouchers with reversal signs preserved, and the amount by which the standard rule overstates each."""
    return posting.list_signed_vouchers(_read_billing_records(spark, data_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consolidated run's record, invoice, voucher and row counts, and its control total."""
    return posting.compute_run_totals(_read_billing_records(spark, data_dir))


def upload_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated run's sheet rows: headers, credits, debits, spacers and the control total."""
    return posting.lay_out_upload(_read_billing_records(spark, data_dir))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records loaded and the records remaining after each filter, per source file."""
    return billing_audit.count_filter_stages(
        _read_billing_records(spark, data_dir), "source_file"
    )


def excluded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records excluded from posting and return them with the exclusion reason."""
    return quarantine_excluded(
        _read_billing_records(spark, data_dir), new_work_dir(spark, "excluded")
    )


def status_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billing excluded only because of a nonstandard spelling of 'Billable' or 'Billed'."""
    return billing_audit.find_near_misses(_read_billing_records(spark, data_dir))


def overlong_billing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice and employee numbers that exceed the length limit and would fail the upload."""
    return preflight.find_overlong_texts(_read_billing_records(spark, data_dir))


def variant_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line counts, voucher counts and credit per invoice between the script and engine rules."""
    return billing_audit.compare_rule_sets(_read_billing_records(spark, data_dir))


def rounding_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that the two rule sets round differently."""
    return billing_audit.compare_roundings(_read_billing_records(spark, data_dir))


def billing_to_ledger_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's billed total to its voucher credits."""
    return billing_audit.bridge_to_ledger(_read_billing_records(spark, data_dir))


def ic_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with multiple intercompany codes and total the charges posted under the wrong code."""
    return billing_audit.find_ic_code_conflicts(_read_billing_records(spark, data_dir))


def repeated_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, within or across source files, that would be charged twice."""
    return billing_audit.find_repeated_records(_read_billing_records(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges over ten times the median for their center and account, e.g. from a misplaced decimal point."""
    return billing_audit.find_amount_outliers(_read_billing_records(spark, data_dir))


def employee_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of three posted employees per source file for manual review."""
    return billing_audit.sample_spot_checks(_read_billing_records(spark, data_dir))


def learned_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's posted records by their deviation from the learned history and charge mix."""
    return anomalies.rank_anomalies(_read_billing_records(spark, data_dir))


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve changed or mistyped employee numbers to a single identity per person."""
    return employees.group_identities(_read_billing_records(spark, data_dir))


def account_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trial balance by general ledger account."""
    return finance.compute_trial_balance(
        _read_billing_records(spark, data_dir),
        read_table(spark, data_dir, "gl_accounts"),
    )


def intercompany_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly charges by posted code, center and account for intercompany reconciliation."""
    return finance.roll_up_intercompany(_read_billing_records(spark, data_dir))


def unbilled_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billable work excluded from runs as unbilled or accrued, with a running total."""
    return finance.compute_unbilled_backlog(_read_billing_records(spark, data_dir))


def employee_month_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month differences by employees whose charges started, stopped or changed."""
    return finance.find_employee_movements(_read_billing_records(spark, data_dir))


def approx_billed_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees billed to each intercompany code, by month and overall."""
    return finance.estimate_headcount(_read_billing_records(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge quantiles per month and account, for setting thresholds."""
    return finance.estimate_charge_quantiles(_read_billing_records(spark, data_dir))
