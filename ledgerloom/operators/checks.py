"""Validate the ledger's two hard constraints: a voucher must balance and stay within the line limit."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import GRAND_TOTAL_TYPE, money_sum
from ledgerloom.template import (
    BALANCE_TOLERANCE,
    CREDIT_KEY,
    DEBIT_KEY,
    MAX_VOUCHER_LINES,
)


def voucher_checks(tolerance: Decimal = BALANCE_TOLERANCE) -> list[Column]:
    """Return aggregates over a voucher's lines: ``line_count``, ``diff``, ``balanced`` and ``within_limit``."""
    return build_voucher_checks(F.count("*"), money_sum("amount"), tolerance)


def build_voucher_checks(
    line_count: Column, diff: Column, tolerance: Decimal = BALANCE_TOLERANCE
) -> list[Column]:
    return [
        line_count.alias("line_count"),
        diff.alias("diff"),
        (F.abs(diff) <= F.lit(tolerance)).alias("balanced"),
        (line_count <= MAX_VOUCHER_LINES).alias("within_limit"),
    ]


def is_invalid_voucher() -> Column:
    """Return whether a checked voucher is unbalanced or exceeds the line limit."""
    return ~(F.col("balanced") & F.col("within_limit"))


def check_vouchers(
    lines: DataFrame, run_by: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Return check results per voucher for batch or streaming input, ignoring rows with a null ``serial_no``."""
    return (
        lines.filter(F.col("serial_no").isNotNull())
        .groupBy(*run_by, "serial_no")
        .agg(*voucher_checks())
    )


def compute_control_totals(
    lines: DataFrame, run_by: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Compute each run's control total, which should be zero, and its credit, debit and other subtotals."""
    posting_key = F.coalesce("posting_key", F.lit(""))
    filters = {
        "credit_total": posting_key == CREDIT_KEY,
        "debit_total": posting_key == DEBIT_KEY,
        "other_total": ~posting_key.isin(CREDIT_KEY, DEBIT_KEY),
        "control_total": None,
    }
    totals = [
        money_sum("amount", condition, GRAND_TOTAL_TYPE).alias(name)
        for name, condition in filters.items()
    ]
    return (
        lines.groupBy(*run_by)
        .agg(*totals)
        .withColumn("is_zero", F.col("control_total") == 0)
    )
