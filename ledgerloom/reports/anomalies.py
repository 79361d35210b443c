"""Rank billing records for manual review by the anomaly scores of their amounts.

Two baselines are estimated from the billing data, both on a log scale and using statistics that
are robust to outliers:

* *history*: each employee's typical value for each amount, and the spread around it;
* *mix*: the typical ratio between each pair of amounts in a record, and its spread.

An amount is scored against the employee's history when available, falling back to the mix. Scores
are in robust standard deviations. Amounts that produce no voucher line are not scored.
"""

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS, MISSING_EMPLOYEE_NUMBER_TOKENS
from ledgerloom.functions.money import rounded, usable_or_zero
from ledgerloom.operators.cleaning import (
    account_at,
    charge,
    debit_count,
    filter_eligible_records,
    is_postable,
)
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.session import materialize

MIN_HISTORY = 3

# Floor the standard deviation at 5%; otherwise any change to a constant amount would get a huge score.
_MIN_VARIATION = 0.05
# The 5th and 95th percentiles of a normal distribution are this many standard deviations apart.
_QUANTILES = [0.05, 0.5, 0.95]
_QUANTILE_SPAN = 3.29
# Histogram bin width for log ratios. The valid amount range limits this to a few thousand bins.
_HISTOGRAM_STEP = 0.01

_ID_COLUMNS = ("record_id", "billing_month", "workday_id", "invoice_no")


@dataclass(frozen=True)
class AmountModel:
    """Median and robust standard deviation of the log ratio for each pair of amounts (row over column).

    Diagonal entries compare an amount with the employee's baseline.
    """

    middles: np.ndarray
    variations: np.ndarray


def rank_anomalies(records: DataFrame) -> DataFrame:
    """Rank postable records by anomaly score within each month, reporting each one's most anomalous amount."""
    features = materialize(
        _with_employee_baselines(
            filter_eligible_records(records).filter(debit_count() > 0)
        )
    )
    max_scores = features.select(
        *_ID_COLUMNS,
        "amounts",
        F.array_max(_score_amounts(_fit_amount_model(features))).alias("worst"),
    )
    scored = materialize(
        max_scores.select(
            *_ID_COLUMNS,
            "worst.*",
            F.get("amounts", "worst.amount_no").alias("amount"),
            (-F.col("worst.score")).alias("usualness"),
        )
    )
    return with_row_number(
        scored, "check_rank", ["usualness", "record_id"], ["billing_month"]
    ).select(
        *_ID_COLUMNS,
        "check_rank",
        F.col("score").alias("anomaly_score"),
        "basis",
        account_at("amount_no").alias("account"),
        charge(F.col("amount")).alias("charge"),
        rounded(usable_or_zero(F.exp("expected"))).alias("expected_charge"),
    )


def _with_employee_baselines(eligible: DataFrame) -> DataFrame:
    """Return each record's ``amounts``, their ``logs`` and the employee's ``levels`` (trimmed means of the logs)."""
    log_amounts = [
        F.when(is_postable(F.col(name)), F.log(F.abs(name))) for name in AMOUNTS
    ]
    features = eligible.select(
        *_ID_COLUMNS,
        F.array(*AMOUNTS).alias("amounts"),
        F.array(*log_amounts).alias("logs"),
    )

    def trimmed_mean(value: Column) -> Column:
        count = F.count(value)
        return F.when(
            count >= MIN_HISTORY,
            F.try_divide(F.sum(value) - F.min(value) - F.max(value), count - 2),
        )

    # Use fixed-point integers so that the sums, and therefore the ranks, do not depend on row order.
    scaled_logs = [F.floor(log_amount * 2.0**20) for log_amount in log_amounts]
    baselines = (
        eligible.filter(~F.col("workday_id").isin(*MISSING_EMPLOYEE_NUMBER_TOKENS))
        .groupBy("workday_id")
        .agg(
            F.count("*").alias("records"),
            F.array(
                *[trimmed_mean(scaled_log) / 2.0**20 for scaled_log in scaled_logs]
            ).alias("levels"),
        )
    )
    return skew_safe_join(
        features, baselines, ["workday_id"], "records", ["record_id"], "left"
    )


def _fit_amount_model(features: DataFrame) -> AmountModel:
    """Fit the model from exact histograms, whose size is bounded regardless of the record count."""
    num_amounts = len(AMOUNTS)
    pairs = list(combinations_with_replacement(range(num_amounts), 2))
    log_ratios = [
        F.get("logs", i) - F.get("levels" if i == j else "logs", j) for i, j in pairs
    ]
    quantiles = (
        features.select(F.posexplode(F.array(*log_ratios)).alias("pair_no", "ratio"))
        .filter(F.isnotnull("ratio"))
        .groupBy(
            "pair_no", F.floor(F.col("ratio") / _HISTOGRAM_STEP + 0.5).alias("steps")
        )
        .count()
        .groupBy("pair_no")
        .agg(F.percentile(F.col("steps") * _HISTOGRAM_STEP, _QUANTILES, F.col("count")))
    )
    medians = np.zeros((num_amounts, num_amounts))
    stddevs = np.zeros((num_amounts, num_amounts))
    for pair_no, (p05, median, p95) in quantiles.collect():
        medians[pairs[pair_no]], stddevs[pairs[pair_no]] = (
            median,
            (p95 - p05) / _QUANTILE_SPAN,
        )
    for i, j in combinations(range(num_amounts), 2):
        medians[j, i], stddevs[j, i] = -medians[i, j], stddevs[i, j]
    return AmountModel(medians, np.maximum(stddevs, _MIN_VARIATION))


def _score_amounts(model: AmountModel) -> Column:
    """Score each postable amount as a struct of ``score``, ``basis``, ``expected`` (log scale) and ``amount_no``."""
    medians = F.lit(model.middles.tolist())
    stddevs = F.lit(model.variations.tolist())

    def score_amount(log_amount: Column, amount_no: Column) -> Column:
        def score_against(expected: Column, reference_no: Column, basis: str) -> Column:
            score = F.abs(log_amount - expected) / stddevs[amount_no][reference_no]
            fields = {
                "score": score,
                "basis": F.lit(basis),
                "expected": expected,
                "amount_no": amount_no,
            }
            return F.when(
                score.isNotNull(),
                F.struct(*[field.alias(name) for name, field in fields.items()]),
            )

        def score_by_ratio(other_log: Column, other_no: Column) -> Column:
            return F.when(
                other_no != amount_no,
                score_against(
                    other_log + medians[amount_no][other_no], other_no, "mix"
                ),
            )

        # Use the minimum pairwise score: a wrong amount deviates from all others, a correct one only from the outlier.
        return F.coalesce(
            score_against(F.get("levels", amount_no), amount_no, "history"),
            F.array_min(F.transform("logs", score_by_ratio)),
            score_against(log_amount, amount_no, "none"),
        )

    return F.transform("logs", score_amount)
