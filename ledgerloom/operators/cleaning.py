"""Clean billing records, filter to those eligible for posting, and unpivot their amounts.

Building a large column expression takes many calls into the JVM, so those that depend only on the
rules are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNTS,
    BILLABLE,
    BILLED,
    FIELDS,
    MISSING_EMPLOYEE_NUMBER_TOKENS,
)
from ledgerloom.functions.money import from_cents, usable_or_zero
from ledgerloom.functions.text import stripped
from ledgerloom.rules import ENGINE_RULES, PostingRules


def clean_records(records: DataFrame, rules: PostingRules = ENGINE_RULES) -> DataFrame:
    """Trim the nine fields, fill nulls and replace invalid amounts with zero. No rows are dropped.

    Also adds ``used_fallback`` if the rules enable the employee fallback.
    """
    cleaned = records.withColumns(_clean_columns(rules.missing_text))
    if not rules.employee_fallback:
        return cleaned
    is_number_missing = F.col("emp_no_ref").isin(*MISSING_EMPLOYEE_NUMBER_TOKENS)
    employee_number = F.when(is_number_missing, F.col("workday_id")).otherwise(
        F.col("emp_no_ref")
    )
    return cleaned.withColumns(
        {"emp_no_ref": employee_number, "used_fallback": is_number_missing}
    )


@cache
def _clean_columns(missing_text: str) -> dict[str, Column]:
    fields = {
        field: stripped(F.coalesce(field, F.lit(missing_text))) for field in FIELDS
    }
    return fields | {amount: usable_or_zero(F.col(amount)) for amount in AMOUNTS}


def has_employee(rules: PostingRules = ENGINE_RULES) -> Column:
    return ~F.col("workday_id").isin(*rules.blank_texts)


def is_billable() -> Column:
    return F.col("classification") == BILLABLE


def is_billed() -> Column:
    return F.col("billed_status") == BILLED


@cache
def is_eligible(rules: PostingRules = ENGINE_RULES) -> Column:
    """Return whether a cleaned record is eligible for posting."""
    eligible = is_billed() & is_billable() & has_employee(rules)
    return (
        eligible & ~F.col("invoice_no").isin(*rules.blank_texts)
        if rules.require_invoice
        else eligible
    )


def filter_eligible_records(
    records: DataFrame, rules: PostingRules = ENGINE_RULES
) -> DataFrame:
    """Clean the records and keep those eligible for posting."""
    return clean_records(records, rules).filter(is_eligible(rules))


def is_postable(amount: Column, rules: PostingRules = ENGINE_RULES) -> Column:
    """Return whether a cleaned amount meets the posting threshold before rounding, so 0.009 is below one cent."""
    return F.abs(amount) >= rules.smallest_line


def charge(amount: Column, rules: PostingRules = ENGINE_RULES) -> Column:
    """Return the charge for a cleaned amount: its absolute value at cent precision."""
    return from_cents(rules.to_cents(F.abs(amount)))


@cache
def debit_count(rules: PostingRules = ENGINE_RULES) -> Column:
    """Count how many of a cleaned record's six amounts are postable."""
    return sum(is_postable(F.col(amount), rules).cast("int") for amount in AMOUNTS)


@cache
def record_cents(rules: PostingRules = ENGINE_RULES) -> Column:
    """Return a cleaned record's total charge in whole cents. Each amount is converted to cents before summing."""
    abs_amounts = [F.abs(amount) for amount in AMOUNTS]
    return sum(
        rules.to_cents(abs_amount) * is_postable(abs_amount, rules).cast("int")
        for abs_amount in abs_amounts
    )


def record_charge(rules: PostingRules = ENGINE_RULES) -> Column:
    return from_cents(record_cents(rules))


def account_at(amount_no: str) -> Column:
    """Look up an amount's account by its zero-based index in posting order."""
    return F.get(F.lit(list(ACCOUNTS)), amount_no)


def unpivot_charges(
    records: DataFrame, rules: PostingRules = ENGINE_RULES
) -> DataFrame:
    """Unpivot cleaned records to one row per postable amount.

    Adds ``amount_no`` (0 to 5), ``source_amount``, ``account``, ``charge`` and ``charge_cents``.
    """
    return (
        records.select(
            "*", F.posexplode(F.array(*AMOUNTS)).alias("amount_no", "source_amount")
        )
        .filter(is_postable(F.col("source_amount"), rules))
        .withColumns(
            {
                "account": account_at("amount_no"),
                "charge_cents": rules.to_cents(F.abs("source_amount")),
            }
        )
        .withColumn("charge", from_cents(F.col("charge_cents")))
    )
