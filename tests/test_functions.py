"""Tests that compare Spark column expressions with Python's string, number and date handling."""

import contextlib
import datetime
import itertools
import math
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.cells import sum_cells, cell_text
from ledgerloom.functions.dates import ledger_date, utc_day
from ledgerloom.functions.money import (
    cents_half_even,
    cents_half_up,
    rounded,
    usable_or_zero,
)
from ledgerloom.functions.text import ascii_lower, caption_key, file_token, stripped
from tests.support import by_hand
from tests.support.tables import utc


@pytest.fixture
def apply(spark):
    def apply(column_fn, values):
        df = spark.createDataFrame(pa.table({"cells": list(values)}))
        return df.select(column_fn(F.col("cells"))).toArrow()[0].to_pylist()

    return apply


@pytest.fixture(scope="module")
def sizes() -> list[float]:
    """Return half-cent and whole-cent boundary values at every magnitude, plus their adjacent doubles."""
    rng = Random(0)
    ranges = [(0, 10**digits) for digits in range(2, 16)] + [(2**43 * 100, 10**15)] * 4
    cents = [rng.randrange(*bounds) for bounds in ranges for _ in range(500)]
    boundaries = [
        float(f"{cent}{half}e-2") for cent in cents for half in ("", ".5")
    ] + [n / 8 for n in range(200)]
    return [
        amount
        for boundary in boundaries
        for amount in (
            math.nextafter(boundary, 0),
            boundary,
            math.nextafter(boundary, math.inf),
        )
    ]


def test_half_up_rounds_decimal_representation(apply, sizes):
    assert apply(cents_half_up, sizes) == [
        by_hand.round_half_up(amount) * 100 for amount in sizes
    ]


def test_half_even_rounds_binary_value(apply, sizes):
    assert apply(cents_half_even, sizes) == [
        Decimal(f"{amount:.2f}") * 100 for amount in sizes
    ]


def test_rounding_preserves_sign_of_nonzero_results(apply):
    assert list(map(str, apply(rounded, [-2.675, 2.675, -0.004, -0.0]))) == [
        "-2.68",
        "2.68",
        "0.00",
        "0.00",
    ]


def test_invalid_amounts_default_to_zero(apply):
    assert apply(usable_or_zero, [None, math.nan, -math.inf, 1e13, -9.9e12]) == [
        0,
        0,
        0,
        0,
        -9.9e12,
    ]


def test_stripping_matches_python_for_unicode_whitespace(apply):
    characters = [*map(chr, range(0x3010)), "\ufeff", "\U0001f600"]
    texts = [
        "",
        *(
            text
            for char in characters
            for text in (char, f"{char}a b", f"a b{char}", f" {char} ")
        ),
    ]
    assert apply(stripped, texts) == [text.strip() for text in texts]


def test_missing_tokens_match_case_sensitively_before_stripping(apply):
    assert apply(cell_text, ["N/A", " nan ", "Null", None, " ", "#N/A N/A"]) == [
        "",
        "nan",
        "Null",
        "",
        "",
        "",
    ]


def test_number_parsing_accepts_only_decimal_and_scientific_notation(apply):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1.e- d", repeat=length)
    ]
    texts += [
        "1,234",
        "inf",
        "NaN",
        "0x10",
        "1_000",
        "1e400",
        "1e13",
        "\u00a01",
        "\uff11",
        "\x0b+2.5E1\n",
        "1\x1f",
    ]
    numbers = apply(lambda _: sum_cells(F.lit([[0]]))[0], [[text] for text in texts])
    assert numbers == list(map(by_hand.number, texts))


def test_sum_cells_adds_left_to_right_and_zeroes_out_of_range_sums(apply):
    positions = F.lit([[0, 1, 2], [2, 1, 0], [3, 3], [0, 9]])
    assert apply(lambda _: sum_cells(positions), [["0.1", "0.2", "0.3", "6e12"]]) == [
        [0.1 + 0.2 + 0.3, 0.6, 0, 0.1]
    ]


def test_case_folding_is_ascii_only(apply):
    assert apply(ascii_lower, ["ÄB\u212a"]) == ["Äb\u212a"]
    assert apply(caption_key, ["IC-Code (2)", "É"]) == ["iccode2", ""]


def test_file_tokens_are_path_safe_and_unique(apply):
    tokens = apply(
        file_token, ["Feb26", "../x", "___x", "a/b", "a\\b", "L" * 300, "L" * 301]
    )
    assert tokens[0] == "Feb26"
    assert len(set(tokens)) == len(tokens)
    assert all(len(token) < 100 and not set(token) & set("./\\") for token in tokens)


def test_ledger_date_parses_only_valid_dates_from_1900(apply):
    def parse_date(text):
        with contextlib.suppress(ValueError):
            return (
                datetime.date(int(text[4:]), int(text[2:4]), int(text[:2]))
                if text[4:] >= "1900"
                else None
            )

    date_parts = itertools.product(
        [0, 1, 28, 29, 30, 31, 32, 99], range(14), [0, 1899, 1900, 2000, 2025, 9999]
    )
    texts = [f"{day:02}{month:02}{year:04}" for day, month, year in date_parts]
    assert apply(ledger_date, texts) == list(map(parse_date, texts))
    assert set(
        apply(ledger_date, [None, "", "1012025", "01012025\n", "+1012025", "01.01.25"])
    ) == {None}


def test_utc_day_truncates_timestamps_to_utc_date(apply):
    timestamps = [utc(2025, 3, 1, 23, 59), utc(1969, 12, 31, 23, 59, 59, 999_999)]
    assert apply(utc_day, timestamps) == [timestamp.date() for timestamp in timestamps]
