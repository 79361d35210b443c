"""Billing record audits: exclusions, rule set comparisons, reconciliation and anomaly detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS, BILLABLE, BILLED, FIELDS
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import (
    MONEY_SUM_TYPE,
    from_cents,
    money_sum,
    signed_cents,
    usable_or_zero,
)
from ledgerloom.functions.text import letters_key, stripped
from ledgerloom.operators.cleaning import (
    charge,
    clean_records,
    debit_count,
    filter_eligible_records,
    is_postable,
    has_employee,
    is_billable,
    is_billed,
    is_eligible,
    record_cents,
    record_charge,
    unpivot_charges,
)
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import top_n_per_group
from ledgerloom.operators.quantiles import lower_medians
from ledgerloom.operators.vouchers import first_record, vouchers_needed
from ledgerloom.rules import ENGINE_RULES, SCRIPT_RULES
from ledgerloom.session import materialize


def count_filter_stages(records: DataFrame, *group_by: str) -> DataFrame:
    """Count the records left after each filter of the script rules, and those eligible under the engine rules."""
    has_employee_id = has_employee(SCRIPT_RULES)
    has_eligible_status = is_billable() & is_billed()
    return (
        clean_records(records)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("loaded"),
            F.count_if(has_employee_id).alias("with_employee"),
            F.count_if(has_employee_id & has_eligible_status).alias("billable_billed"),
            F.count_if(is_eligible(SCRIPT_RULES)).alias("with_invoice"),
            F.count_if(has_employee_id & ~has_eligible_status).alias(
                "excluded_by_status"
            ),
            F.count_if(is_eligible(ENGINE_RULES)).alias("engine_kept"),
        )
    )


def find_excluded_records(records: DataFrame) -> DataFrame:
    """Return records that produce no voucher line under the engine rules.

    Each row has the exclusion reason, the unposted amount and the raw record in ``as_stored``.
    """
    exclusion_reasons = {
        "no_employee": ~has_employee(),
        "not_billable": ~is_billable(),
        "not_billed": ~is_billed(),
        "no_amounts": debit_count() == 0,
    }
    return (
        clean_records(records.withColumn("as_stored", F.struct("*")))
        .select(
            "record_id",
            "source_file",
            "workday_id",
            "invoice_no",
            first_matching_label(exclusion_reasons).alias("reason"),
            record_charge().alias("unposted_amount"),
            "as_stored",
        )
        .filter(F.isnotnull("reason"))
    )


def find_near_misses(records: DataFrame) -> DataFrame:
    """Summarize records excluded only by a nonstandard spelling of 'Billable' or 'Billed', per spelling."""
    matches_billable = letters_key(F.col("classification")) == BILLABLE.lower()
    matches_billed = letters_key(F.col("billed_status")) == BILLED.lower()
    return (
        clean_records(records)
        .filter(
            ~(is_billable() & is_billed())
            & has_employee()
            & matches_billable
            & matches_billed
        )
        .groupBy("classification", "billed_status")
        .agg(
            F.count("*").alias("record_count"),
            money_sum(record_charge()).alias("missed_credit"),
        )
    )


def compare_rule_sets(records: DataFrame) -> DataFrame:
    """Compare each invoice's line count, voucher count and credit under the engine and script rules."""
    # The script rules keep a subset of the records that the engine rules keep.
    by_invoice = (
        filter_eligible_records(records)
        .withColumn("in_script_run", is_eligible(SCRIPT_RULES).cast("int"))
        .groupBy("invoice_no")
    )
    line_aggs, voucher_aggs, credit_aggs = [], [], []
    for name, rules, weight in (
        ("engine", ENGINE_RULES, 1),
        ("script", SCRIPT_RULES, F.col("in_script_run")),
    ):
        line_count = F.sum(debit_count(rules) * weight)
        line_aggs.append(line_count.alias(f"{name}_lines"))
        voucher_aggs.append(
            vouchers_needed(line_count, rules.max_debits).alias(f"{name}_vouchers")
        )
        credit_aggs.append(
            money_sum(from_cents(record_cents(rules) * weight)).alias(f"{name}_credit")
        )
    return (
        by_invoice.agg(*line_aggs, *voucher_aggs, *credit_aggs)
        .filter(F.col("engine_lines") + F.col("script_lines") > 0)
        .withColumn(
            "credit_diff",
            (F.col("script_credit") - F.col("engine_credit")).cast(MONEY_SUM_TYPE),
        )
    )


def compare_roundings(records: DataFrame) -> DataFrame:
    """Return posted amounts that round differently under the engine and script rules."""
    return (
        unpivot_charges(filter_eligible_records(records))
        .select(
            "record_id",
            "account",
            "source_amount",
            (-F.col("charge")).alias("engine_amount"),
            (-charge(F.col("source_amount"), SCRIPT_RULES)).alias("script_amount"),
        )
        .filter(F.col("engine_amount") != F.col("script_amount"))
    )


def bridge_to_ledger(records: DataFrame) -> DataFrame:
    """Reconcile each invoice's net billed amount to its ledger credit.

    The result is exact to the cent: credit = billed_net - excluded_net - dust_net + sign_flip.
    ``dust_net`` is the net of eligible amounts below the posting threshold.
    """
    cents_df = clean_records(records).withColumns(
        {f"{name}_cents": signed_cents(F.col(name)) for name in AMOUNTS}
    )
    amounts = [(is_postable(F.col(name)), F.col(f"{name}_cents")) for name in AMOUNTS]

    def sum_as_money(cents: list[Column], where: Column | None = None) -> Column:
        return money_sum(from_cents(sum(cents)), where)

    signed = [cents for _, cents in amounts]
    below_threshold = [
        F.when(is_posted, 0).otherwise(cents) for is_posted, cents in amounts
    ]
    posted = [F.when(is_posted, cents).otherwise(0) for is_posted, cents in amounts]
    eligible = is_eligible()
    return cents_df.groupBy("invoice_no").agg(
        sum_as_money(signed).alias("billed_net"),
        sum_as_money(signed, ~eligible).alias("excluded_net"),
        sum_as_money(below_threshold, eligible).alias("dust_net"),
        sum_as_money([F.abs(cents) - cents for cents in posted], eligible).alias(
            "sign_flip"
        ),
        sum_as_money([F.abs(cents) for cents in posted], eligible).alias("credit"),
    )


def find_ic_code_conflicts(records: DataFrame) -> DataFrame:
    """Return intercompany codes that differ from their invoice's posted code, with the misposted amount."""
    code_totals = materialize(
        filter_eligible_records(records)
        .groupBy("invoice_no", "ic_code")
        .agg(
            first_record().alias("first"),
            F.count("*").alias("record_count"),
            money_sum(record_charge()).alias("misposted"),
        )
    )
    invoices = code_totals.groupBy("invoice_no").agg(
        F.min("first")["ic_code"].alias("posted_ic_code"), F.count("*").alias("codes")
    )
    return (
        skew_safe_join(
            code_totals,
            invoices.filter(F.col("codes") > 1),
            ["invoice_no"],
            "codes",
            ["ic_code"],
        )
        .filter(F.col("ic_code") != F.col("posted_ic_code"))
        .select("invoice_no", "ic_code", "posted_ic_code", "record_count", "misposted")
    )


def find_repeated_records(records: DataFrame) -> DataFrame:
    """Return eligible records that duplicate an earlier one's month, fields and amounts, with the overcharge."""
    dedup_keys = ["billing_month", *FIELDS, *AMOUNTS]
    # Hash a subset of the columns as a cheap prefilter; only candidate duplicates are compared in full.
    abs_amounts = [F.abs(usable_or_zero(F.col(name))) for name in AMOUNTS]
    id_cols = [
        stripped(F.coalesce(name, F.lit(""))) for name in ("workday_id", "invoice_no")
    ]
    hashed = records.withColumn(
        "digest", F.xxhash64("billing_month", *id_cols, *abs_amounts)
    )
    duplicate_hashes = (
        hashed.groupBy("digest")
        .agg(F.count("*").alias("suspects"))
        .filter(F.col("suspects") > 1)
    )
    candidates = filter_eligible_records(
        materialize(
            skew_safe_join(
                hashed, duplicate_hashes, ["digest"], "suspects", ["record_id"]
            )
        )
    )
    originals = candidates.groupBy(*dedup_keys).agg(
        F.min(F.struct("record_id", "source_file")).alias("original"),
        F.count("*").alias("copies"),
    )
    return (
        skew_safe_join(candidates, originals, dedup_keys, "copies", ["record_id"])
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select(
            "record_id",
            F.col("original.record_id").alias("original_record_id"),
            (F.col("source_file") == F.col("original.source_file")).alias("same_file"),
            "invoice_no",
            "workday_id",
            record_charge().alias("overcharge"),
        )
    )


def find_amount_outliers(records: DataFrame, factor: int = 10) -> DataFrame:
    """Return charges above ``factor`` times the exact median charge for their center and account."""
    keys = ["cap_center", "account"]
    charges = unpivot_charges(filter_eligible_records(records))
    return (
        skew_safe_join(
            charges,
            lower_medians(charges, keys, "charge_cents"),
            keys,
            "group_rows",
            ["record_id"],
        )
        .filter(F.col("charge_cents") > factor * F.col("median"))
        .select(
            "record_id",
            "account",
            "cap_center",
            "charge",
            from_cents(F.col("median")).alias("median_charge"),
        )
    )


def sample_spot_checks(
    records: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of posted employees from each source file for manual review."""
    employees = (
        filter_eligible_records(records)
        .groupBy("source_file", "workday_id")
        .agg(
            F.sum(debit_count()).alias("debit_lines"),
            money_sum(record_charge()).alias("charged"),
        )
    )
    employees = materialize(employees.filter(F.col("debit_lines") > 0))
    sample_hash = F.xxhash64(F.lit(seed), "source_file", "workday_id")
    population_sizes = employees.groupBy("source_file").agg(
        F.count("*").alias("population")
    )
    return (
        top_n_per_group(
            employees,
            sample_size,
            "pick_no",
            ["source_file"],
            [sample_hash, "workday_id"],
        )
        .join(population_sizes, "source_file")
        .select(
            "source_file",
            "pick_no",
            "population",
            "workday_id",
            "debit_lines",
            "charged",
        )
    )
