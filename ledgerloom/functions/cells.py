"""Expressions for parsing a sheet row's untyped values from the ``cells`` array column."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNT_POSITIONS, AMOUNTS, COMPONENT_POSITIONS
from ledgerloom.functions.money import usable_or_zero
from ledgerloom.functions.text import stripped

# Missing-value tokens written by spreadsheets and data tools. Matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stricter than Spark's cast, which also accepts '1d', 'inf' and hexadecimal.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def cell(position: Column | int) -> Column:
    """Return the raw cell value at ``position``, or null if it is out of bounds."""
    return F.get("cells", position)


def pad_cells(cells: Column, width: Column) -> Column:
    """Right-pad ``cells`` with nulls to the sheet width."""
    return F.concat(
        cells, F.array_repeat(F.lit(None).cast("string"), width - F.size(cells))
    )


def is_present(value: Column) -> Column:
    """Return true unless the cell is a missing-value token. Null input returns null."""
    return ~value.isin(_missing_token_literals())


@cache
def _missing_token_literals() -> list[Column]:
    return list(map(F.lit, MISSING_TOKENS))


def cell_value(value: Column) -> Column:
    """Return the raw cell value, or null if it is missing."""
    return F.when(is_present(value), value)


@cache
def value_at(position: int) -> Column:
    """Return the raw cell value at a fixed position, or null if it is missing."""
    return cell_value(cell(position))


def cell_text(value: Column) -> Column:
    """Return the trimmed cell value, or '' if it is missing."""
    return F.when(is_present(value), stripped(value)).otherwise("")


def parse_number(value: Column) -> Column:
    """Parse a cell in decimal or scientific notation as a double. Return null for anything else."""
    return F.when(value.rlike(_NUMBER_PATTERN), value.try_cast("double"))


def sum_cells(position_lists: Column, strip: bool = False) -> Column:
    """Sum the cells for each list of positions, left to right in double precision.

    Missing or invalid numbers count as 0, and an invalid sum becomes 0. With ``strip``, numbers may be
    surrounded by any Unicode whitespace; otherwise only ASCII whitespace is allowed.
    """

    def sum_at_positions(positions: Column) -> Column:
        numbers = F.transform(
            positions,
            lambda pos: parse_number(stripped(cell(pos)) if strip else cell(pos)),
        )
        # Start from -0.0, the exact floating-point additive identity, to preserve signed zeros.
        return F.aggregate(
            numbers,
            F.lit(-0.0),
            lambda acc, number: acc + usable_or_zero(number),
            usable_or_zero,
        )

    return F.transform(position_lists, sum_at_positions)


@cache
def stated_positions() -> Column:
    """Return the ``sum_cells`` position lists that read the six amounts directly from a full sheet."""
    return F.lit([[position] for position in AMOUNT_POSITIONS.values()])


@cache
def component_positions() -> Column:
    """Return the ``sum_cells`` position lists that derive the six amounts from the pay and overhead columns."""
    return F.lit([list(positions) for positions in COMPONENT_POSITIONS.values()])


def amount_columns(amounts: Column | str) -> list[Column]:
    """Unpack an array of the six amounts into named columns, defaulting to 0 if the array is null."""
    return [
        F.coalesce(F.get(amounts, index), F.lit(0.0)).alias(name)
        for index, name in enumerate(AMOUNTS)
    ]
