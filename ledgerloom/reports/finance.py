"""Month-end summaries of posted charges and open billing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.billing import ACCOUNTS, AMOUNTS, OPEN_STATUSES
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import (
    MONEY_SUM_TYPE,
    cents_half_up,
    from_cents,
    money_sum,
    signed_cents,
)
from ledgerloom.functions.sketches import distinct_sketch
from ledgerloom.operators.cleaning import (
    charge,
    clean_records,
    filter_eligible_records,
    is_postable,
    has_employee,
    is_billable,
    record_charge,
    unpivot_charges,
)
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.vouchers import first_record
from ledgerloom.template import CREDIT_ACCOUNT

_QUANTILE_ACCURACY = 5_000


def _account_totals(eligible: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``debit_lines`` and ``charged`` per group and account, aggregating before unpivoting."""

    def aggregate_account(name: str, account: int) -> Column:
        is_posted = is_postable(F.col(name))
        return F.struct(
            F.lit(name).alias("gl_column"),
            F.lit(account).alias("account"),
            F.count_if(is_posted).alias("debit_lines"),
            money_sum(charge(F.col(name)), where=is_posted).alias("charged"),
        )

    totals = eligible.groupBy(*group_by).agg(
        F.array(*map(aggregate_account, AMOUNTS, ACCOUNTS)).alias("accounts")
    )
    return totals.select(*group_by, F.inline_outer("accounts")).filter(
        F.col("debit_lines") > 0
    )


def compute_trial_balance(
    records: DataFrame, chart_of_accounts: DataFrame
) -> DataFrame:
    """Compute monthly balances per account, including the offsetting credit that nets each month to zero."""
    debit_cols = ["gl_column", "debit_lines", -F.col("charged")]
    credit_cols = [F.lit("credit"), F.lit(0).cast("bigint"), "charged"]
    balances = (
        _account_totals(filter_eligible_records(records), ["billing_month"])
        .select(
            "billing_month",
            F.stack(F.lit(2), *debit_cols, *credit_cols).alias(
                "gl_column", "debit_lines", "balance"
            ),
        )
        .groupBy("billing_month", "gl_column")
        .agg(
            F.sum("debit_lines").alias("debit_lines"),
            money_sum("balance").alias("balance"),
        )
    )
    account = F.when(F.col("gl_column") == "credit", CREDIT_ACCOUNT).otherwise(
        F.col("account")
    )
    return balances.join(
        chart_of_accounts.filter(F.col("gl_column").isin(*AMOUNTS)), "gl_column", "left"
    ).select(
        "billing_month",
        "gl_column",
        account.alias("account"),
        "account_name",
        "debit_lines",
        "balance",
    )


def roll_up_intercompany(records: DataFrame) -> DataFrame:
    """Roll up monthly charges by posted intercompany code, center and account, with subtotals at each ``depth``."""
    invoice_keys = ["billing_month", "invoice_no"]
    levels = ["ic_code", "cap_center_ref", "account"]
    eligible = filter_eligible_records(records)
    posted_codes = eligible.groupBy(*invoice_keys).agg(
        first_record()["ic_code"].alias("ic_code"), F.count("*").alias("records")
    )
    with_posted_code = skew_safe_join(
        eligible.drop("ic_code"), posted_codes, invoice_keys, "records", ["record_id"]
    )
    grouping_sets = [
        ["billing_month", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    return (
        _account_totals(
            with_posted_code, ["billing_month", "ic_code", "cap_center_ref"]
        )
        .groupingSets(grouping_sets, "billing_month", *levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("debit_lines").alias("debit_lines"),
            money_sum("charged").alias("charged"),
        )
        .select("billing_month", "depth", *levels, "debit_lines", "charged")
    )


def compute_unbilled_backlog(records: DataFrame) -> DataFrame:
    """Summarize unbilled or accrued billable work by legal entity, status and month, with a running total."""
    is_open = (
        F.col("billed_status").isin(*OPEN_STATUSES) & is_billable() & has_employee()
    )
    net_amount = from_cents(sum(signed_cents(F.col(name)) for name in AMOUNTS))
    cumulative_window = Window.partitionBy("legal_entity", "billed_status").orderBy(
        "billing_month"
    )
    return (
        clean_records(records)
        .filter(is_open)
        .groupBy("legal_entity", "billed_status", "billing_month")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("workday_id").alias("employees"),
            money_sum(net_amount).alias("open_amount"),
        )
        .withColumn(
            "running_amount",
            F.sum("open_amount").over(cumulative_window).cast(MONEY_SUM_TYPE),
        )
    )


def find_employee_movements(records: DataFrame) -> DataFrame:
    """Return employees whose posted charges 'started', 'stopped' or 'changed' month over month."""
    month = F.col("billing_month")
    charged = F.col("charged")
    previous = F.col("previous_charged")
    month_range = records.select(
        F.struct(F.min(month).alias("first"), F.max(month).alias("last"))
    ).scalar()
    # Emit each charge for both its own month and the next to get the previous total without a self-join.
    is_previous_month = F.col("months_on") == 1
    return (
        filter_eligible_records(records)
        .select("workday_id", month, record_charge().alias("charge"))
        .withColumn("months_on", F.explode(F.lit([0, 1])))
        .groupBy("workday_id", F.add_months(month, "months_on").alias("billing_month"))
        .agg(
            money_sum("charge", where=is_previous_month).alias("previous_charged"),
            money_sum("charge", where=~is_previous_month).alias("charged"),
        )
        .withColumn("span", month_range)
        .filter(
            (charged != previous)
            & (month > F.col("span.first"))
            & (month <= F.col("span.last"))
        )
        .drop("span")
        .withColumn("diff", (charged - previous).cast(MONEY_SUM_TYPE))
        .withColumn(
            "movement",
            first_matching_label(
                {"started": previous == 0, "stopped": charged == 0}, "changed"
            ),
        )
    )


def estimate_headcount(records: DataFrame) -> DataFrame:
    """Estimate distinct billed employees per intercompany code, by month and across 'all' months."""
    period = F.coalesce(F.date_format("billing_month", "yyyy-MM"), F.lit("all"))
    return (
        filter_eligible_records(records)
        .groupBy("ic_code", "billing_month")
        .agg(
            F.count("*").alias("records"),
            distinct_sketch("workday_id").alias("employees"),
        )
        .groupingSets(
            [["ic_code", "billing_month"], ["ic_code"]], "ic_code", "billing_month"
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("employees")).alias(
                "approx_employees"
            ),
        )
        .select(
            "ic_code", period.alias("period_label"), "record_count", "approx_employees"
        )
    )


def estimate_charge_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate charge percentiles per month and account."""
    cents = cents_half_up(F.abs("source_amount"))
    quantiles = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivot_charges(filter_eligible_records(records))
        .groupBy("billing_month", "account")
        .agg(F.count("*").alias("charge_count"), quantiles.alias("quantiles"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "cents"
            ),
        )
        .select(
            "billing_month",
            "account",
            "pct",
            "charge_count",
            from_cents(F.col("cents")).alias("approx_charge"),
        )
    )
