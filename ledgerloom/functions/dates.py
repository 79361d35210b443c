"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def ledger_date(text: Column) -> Column:
    """Parse ``text`` as a DDMMYYYY date. Return null if it is invalid or before 1900."""
    day, month, year = (
        F.substring(text, pos, length).try_cast("int")
        for pos, length in ((1, 2), (3, 2), (5, 4))
    )
    is_valid_year_month = (
        text.rlike(r"\A[0-9]{8}\z") & month.between(1, 12) & (year >= 1900)
    )
    # Spark may evaluate a common subexpression before its guard, so null out invalid months before make_date.
    first_day = F.make_date(year, F.when(is_valid_year_month, month), F.lit(1))
    date = F.date_add(first_day, day - 1)
    return F.when(F.month(date) == month, date)


def month_label(date: Column) -> Column:
    """Format a date as the month label used in uploads, e.g. Feb'26."""
    return F.concat(F.date_format(date, "MMM"), F.lit("'"), F.date_format(date, "yy"))
