"""Expressions for converting floating-point amounts to exact monetary values.

Amounts remain doubles until they are rounded to cents; all later arithmetic is exact. Both rounding
modes use plain double arithmetic, which is much cheaper than converting through strings and does
not depend on how a given Java version formats a double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"

# Below this magnitude a double retains cent precision and a full voucher's credit fits in MONEY_TYPE.
AMOUNT_LIMIT = 1e13


def is_valid_amount(amount: Column) -> Column:
    """Check that a double is finite and within the limit. NaN fails because Spark orders it above every number."""
    return F.abs(amount) < AMOUNT_LIMIT


def usable_or_zero(amount: Column) -> Column:
    """Replace null or invalid amounts with 0. The result is non-nullable, so Spark omits downstream null checks."""
    return F.coalesce(F.when(is_valid_amount(amount), amount), F.lit(0.0))


def cents_half_up(size: Column) -> Column:
    """Round a valid, non-negative double half-up to cents by its decimal representation: 2.675 gives 268.

    A double is treated as a half cent when it is the nearest double to that half cent, which is exactly
    what the division below yields. From 2**43 upward, one double can be nearest to two thousandths and
    is treated as the closer one; the second condition handles this case.
    """
    whole, cents = F.floor(size), F.floor(size * 100)
    is_at_least_half = size >= (cents + 0.5) / 100
    fractional_cents = (size - whole) * 100 - (cents - whole * 100.0)
    return cents + F.when(is_at_least_half & (fractional_cents > 0.45), 1).otherwise(0)


def cents_half_even(size: Column) -> Column:
    """Round a valid, non-negative double half-even to cents by its exact binary value: 2.675 gives 267.

    Only exact ties such as 0.125 round to the even cent. The fraction is split into high and low parts,
    each with few enough bits to multiply without rounding error, so the sign of ``midpoint_diff`` is exact.
    """
    whole, cents = F.floor(size), F.floor(size * 100)
    fraction = size - whole
    high = fraction.cast("float").cast("double")
    midpoint_diff = (high * 100 - (cents - whole * 100.0 + 0.5)) + (
        fraction - high
    ) * 100
    return cents + (F.signum(midpoint_diff) + cents.bitwiseAND(1) > 0).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def signed_cents(amount: Column) -> Column:
    """Convert a valid double to signed integer cents, rounding ties away from zero."""
    return F.signum(amount).cast("bigint") * cents_half_up(F.abs(amount))


def rounded(amount: Column) -> Column:
    """Convert a valid double to a signed ``MONEY_TYPE`` value, rounding ties away from zero."""
    return from_cents(signed_cents(amount))


def money_sum(
    amount: Column | str, where: Column | None = None, as_type: str = MONEY_SUM_TYPE
) -> Column:
    """Aggregate the amounts matching ``where`` into an exact sum, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(as_type)
