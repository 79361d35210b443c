"""Column expressions over whole texts. All run in time linear in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only equivalent for ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("bigint")


def positions(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def take_elements(items: Column, indexes: Column) -> Column:
    return F.transform(indexes, lambda index: items[index])


def drop_elements(items: Column, indexes: Column) -> Column:
    """Return the array without the elements at the given zero-based indexes."""
    return let(
        items,
        lambda bound: take_elements(
            bound, F.array_except(positions(F.lit(0), F.size(bound)), indexes)
        ),
    )
