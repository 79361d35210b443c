"""Reports on the consolidated run, which posts all billing records together."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS, FIELDS
from ledgerloom.functions.money import (
    GRAND_TOTAL_TYPE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    money_sum,
)
from ledgerloom.operators.cleaning import (
    clean_records,
    debit_count,
    filter_eligible_records,
    is_eligible,
    record_charge,
)
from ledgerloom.operators.ordering import with_row_number, with_prefix_sums
from ledgerloom.operators.vouchers import first_record, post, vouchers_needed
from ledgerloom.rules import ENGINE_RULES, PostingRules
from ledgerloom.session import materialize
from ledgerloom.template import CREDIT_ACCOUNT, HEADER_ROW_KINDS, HEADER_ROW_COUNT


def records_in_posting_order(
    records: DataFrame, rules: PostingRules = ENGINE_RULES
) -> DataFrame:
    """Return cleaned, eligible records with their row number in posting order as ``sort_no``."""
    eligible = filter_eligible_records(
        records.select("record_id", *FIELDS, *AMOUNTS), rules
    )
    numbered = with_row_number(
        eligible,
        "sort_no",
        ["invoice_no", rules.sort_field, "record_id"],
        superset=records,
    )
    flag_cols = ["used_fallback"] if rules.employee_fallback else []
    return numbered.select("record_id", "sort_no", *FIELDS, *flag_cols, *AMOUNTS)


def list_invoices(records: DataFrame) -> DataFrame:
    """Return each invoice's posting sequence number, intercompany code, counts and first voucher serial number."""
    by_employee = filter_eligible_records(records).groupBy("invoice_no", "workday_id")
    invoices = (
        by_employee.agg(
            first_record().alias("first"),
            F.count("*").alias("records"),
            F.sum(debit_count()).alias("debits"),
        )
        .groupBy("invoice_no")
        .agg(
            F.min("first")["ic_code"].alias("ic_code"),
            F.sum("records").alias("record_count"),
            F.count("*").alias("employees"),
            F.sum("debits").alias("debit_lines"),
            vouchers_needed(F.sum("debits")).alias("vouchers"),
        )
    )
    voucher_count = F.col("vouchers")
    offsets = with_prefix_sums(
        materialize(invoices),
        [],
        ["invoice_no"],
        invoices=F.lit(1),
        serials=voucher_count,
    )
    return offsets.select(
        "invoice_no",
        (F.col("invoices") + 1).alias("invoice_seq"),
        *invoices.columns[1:],
        F.when(voucher_count > 0, F.col("serials") + 1).alias("first_serial_no"),
    )


def list_signed_vouchers(records: DataFrame) -> DataFrame:
    """Return vouchers with negative amounts posted as reversals, and the overstatement if posted as charges."""
    is_reversal = F.col("amount") > 0
    vouchers = post(records, replace(ENGINE_RULES, keep_sign=True)).vouchers(
        F.count_if(is_reversal).alias("reversal_lines"),
        (2 * money_sum("amount", where=is_reversal))
        .cast(MONEY_SUM_TYPE)
        .alias("overstated_by"),
    )
    net_credit = F.col("credit").alias("net_credit")
    return vouchers.select(
        "serial_no",
        "invoice_no",
        "debit_lines",
        "reversal_lines",
        net_credit,
        "overstated_by",
    )


def compute_run_totals(
    records: DataFrame, rules: PostingRules = ENGINE_RULES
) -> DataFrame:
    """Return the run's counts and totals as one row. No row numbering is needed, so this takes a single scan."""
    eligible_flag = F.col("counts")
    invoices = (
        clean_records(records, rules)
        .withColumn("counts", is_eligible(rules))
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("loaded"),
            F.count_if(eligible_flag).alias("eligible"),
            F.sum(F.when(eligible_flag, debit_count(rules))).alias("debit_lines"),
            money_sum(record_charge(rules), where=eligible_flag).alias("credit"),
        )
    )

    def sum_or_zero(value: Column | str) -> Column:
        return F.zeroifnull(F.sum(value))

    voucher_count = sum_or_zero(vouchers_needed(F.col("debit_lines"), rules.max_debits))
    debits = money_sum(-F.col("credit"), as_type=GRAND_TOTAL_TYPE)
    credits = money_sum("credit", as_type=GRAND_TOTAL_TYPE)
    return invoices.agg(
        sum_or_zero("loaded").alias("loaded"),
        sum_or_zero("eligible").alias("eligible"),
        F.count_if(F.col("eligible") > 0).alias("invoices"),
        sum_or_zero("debit_lines").alias("debit_lines"),
        voucher_count.alias("vouchers"),
        (sum_or_zero("debit_lines") + 2 * voucher_count).alias("rows_built"),
        debits.alias("debit_total"),
        credits.alias("credit_total"),
        (debits + credits).cast(GRAND_TOTAL_TYPE).alias("control_total"),
    )


def lay_out_upload(records: DataFrame, rules: PostingRules = ENGINE_RULES) -> DataFrame:
    """Return every row of the run's upload with its ``sheet_row``, ignoring the worksheet row limit."""
    # Each debit is preceded by the header rows, earlier debits, one credit per voucher up to and
    # including its own, and one spacer per earlier voucher.
    debit_row = (
        HEADER_ROW_COUNT + F.col("run_line_no") + 2 * F.col("serial_no") - 1
    ).alias("debit_row")
    debits = materialize(
        post(records, rules).debits.select(
            debit_row, "serial_no", "invoice_no", "account", "amount"
        )
    )
    vouchers = materialize(
        debits.groupBy("serial_no", "invoice_no").agg(
            (F.min("debit_row") - 1).alias("credit_row"),
            (F.max("debit_row") + 1).alias("spacer_row"),
            F.sum("amount").alias("debited"),
            (-F.sum("amount")).cast(MONEY_TYPE).alias("credit"),
        )
    )
    run_summary = vouchers.agg(
        F.max("spacer_row").alias("last_row"),
        F.sum(F.col("credit") + F.col("debited")).cast(MONEY_TYPE).alias("amount"),
    ).filter(F.isnotnull("last_row"))
    header_rows = run_summary.select(
        F.posexplode(F.lit(list(HEADER_ROW_KINDS))).alias("above", "kind")
    )

    def build_rows(
        source: DataFrame, sheet_row: Column, kind: Column | str, *cols: Column | str
    ) -> DataFrame:
        return source.select(
            sheet_row.alias("sheet_row"), F.lit(kind).alias("row_kind"), *cols
        )

    credit_cols = [
        F.lit(CREDIT_ACCOUNT).alias("account"),
        F.col("credit").alias("amount"),
    ]
    layout = build_rows(
        debits,
        F.col("debit_row"),
        "debit",
        "serial_no",
        "invoice_no",
        "account",
        "amount",
    )
    for part in (
        build_rows(
            vouchers,
            F.col("credit_row"),
            "credit",
            "serial_no",
            "invoice_no",
            *credit_cols,
        ),
        build_rows(vouchers, F.col("spacer_row"), "spacer"),
        build_rows(header_rows, F.col("above") + 1, F.col("kind")),
        build_rows(run_summary, F.col("last_row") + 1, "control", "amount"),
    ):
        layout = layout.unionByName(part, allowMissingColumns=True)
    return layout
