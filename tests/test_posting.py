"""Edge-case tests for the posting rules, with manually calculated expected results."""

import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.checks import check_vouchers
from ledgerloom.operators.ordering import SLICE
from ledgerloom.operators.vouchers import post
from ledgerloom.rules import ENGINE_RULES, SCRIPT_RULES
from ledgerloom.sinks.uploads import package_no
from ledgerloom.sources.tables import read_table
from tests.support.builders import make_record
from tests.support.tables import to_dataframe, collect_sorted_tuples


@pytest.fixture
def posted(spark):
    return lambda records, rules=ENGINE_RULES: post(
        to_dataframe(spark, "billing_records", records), rules
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            ENGINE_RULES,
            ["-2.68", "-0.13", None, None, "-0.01", None, "-50.00", None, None],
        ),
        (
            SCRIPT_RULES,
            [
                "-2.67",
                "-0.12",
                "-0.01",
                "-0.01",
                "-0.01",
                "0.00",
                "-50.00",
                "0.00",
                "0.00",
            ],
        ),
        (
            replace(ENGINE_RULES, keep_sign=True),
            ["-2.68", "-0.13", None, None, "-0.01", None, "50.00", None, None],
        ),
    ],
    ids=["engine", "script", "signed"],
)
def test_converts_amounts_to_debits_per_rule_set(posted, rules, expected):
    amounts = [2.675, 0.125, 0.005, 0.009, 0.01, 0.0, -50.0, math.inf, None]
    debits = posted(
        [make_record(n, amount) for n, amount in enumerate(amounts)], rules
    ).debits.filter("account = 742234")
    actual = {
        record_id: str(amount)
        for record_id, amount in collect_sorted_tuples(debits, "record_id", "amount")
    }
    assert [actual.get(n) for n in range(len(amounts))] == expected


@pytest.mark.parametrize(
    ("rules", "kept"), [(ENGINE_RULES, [0, 1, 2, 3]), (SCRIPT_RULES, [0] * 6 + [3] * 6)]
)
def test_posts_only_eligible_records(posted, rules, kept):
    variations = [
        {"classification": "\u00a0Billable "},
        {"workday_id": " nan "},
        {"invoice_no": None},
        {"invoice_no": "NaN"},
        {"workday_id": " "},
        {"classification": "billable"},
        {"billed_status": "Accruals"},
    ]
    debits = posted(
        [make_record(n, 1.0, **overrides) for n, overrides in enumerate(variations)],
        rules,
    ).debits
    assert [
        record_id for (record_id,) in collect_sorted_tuples(debits, "record_id")
    ] == kept


def test_ref_keys_and_line_order_under_both_rule_sets(posted):
    records = [
        make_record(1, 0.0, workday_id="A", emp_no_ref="Z", ic_code="first by id"),
        make_record(2, 2.0, workday_id="B", emp_no_ref="Y", ic_code="middle"),
        make_record(3, 3.0, workday_id="C", emp_no_ref=None, ic_code="first by ref"),
    ]
    columns = ("line_no", "amount", "ref_key_1", "ref_key_3")
    assert collect_sorted_tuples(posted(records).lines(), *columns) == [
        (0, 5, "first by id", None),
        (1, -2, "first by id", "Y"),
        (2, -3, "first by id", ""),
    ]
    assert collect_sorted_tuples(
        posted(records, SCRIPT_RULES).lines().filter("amount != 0"), *columns
    ) == [
        (0, 5, "first by ref", None),
        (1, -3, "first by ref", "C"),
        (7, -2, "middle", "Y"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_invoices_are_split_at_line_limit_and_sorted_lexicographically(posted):
    debit_counts = {"9": 998, "10": 999, "": 1996, "é": 1997}
    invoices = [
        invoice for invoice, count in debit_counts.items() for _ in range(count)
    ]
    records = [
        make_record(n, 0.014, invoice_no=invoice) for n, invoice in enumerate(invoices)
    ]
    vouchers = posted([*records, make_record(-1, 0.0, invoice_no="5")]).vouchers()
    sizes = [
        ("", 998),
        ("", 998),
        ("10", 998),
        ("10", 1),
        ("9", 998),
        ("é", 998),
        ("é", 998),
        ("é", 1),
    ]
    expected = [
        (n, invoice, size, Decimal(size) / 100)
        for n, (invoice, size) in enumerate(sizes, 1)
    ]
    assert (
        collect_sorted_tuples(
            vouchers, "serial_no", "invoice_no", "debit_lines", "credit"
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("rules", "credits"),
    [
        (ENGINE_RULES, [7, 3, 12, 48, 10, 9]),
        (replace(ENGINE_RULES, keep_sign=True), [7, -1, 12, 48, 10, -9]),
        (SCRIPT_RULES, [3, 12, 48, 0, 0, 0, 0, 5, 0, 0, 5, 0, 9, 0, 0]),
    ],
    ids=["engine", "signed", "script"],
)
def test_credits_balance_each_voucher_with_split_duplicate_and_empty_records(
    posted, rules, credits
):
    records = [
        make_record(None, 1.0, -2.0, 4.0, 8.0, 16.0, 32.0),
        make_record(1, None, math.nan),
        *[make_record(2, 0.0, None, 5.0, ic_code=None)] * 2,
        make_record(3, math.inf, -9.0),
        make_record(4, 7.0, invoice_no=None),
    ]
    lines = posted(records, replace(rules, max_lines=3)).lines()
    assert collect_sorted_tuples(
        lines.filter("line_no = 0"), "serial_no", "amount"
    ) == list(enumerate(credits, 1))
    assert collect_sorted_tuples(check_vouchers(lines, run_by=()), "diff") == [
        (0,)
    ] * len(credits)


def test_full_voucher_of_max_amounts_keeps_precision(posted):
    lines = posted([make_record(n, 9999999999999.99) for n in range(998)]).lines()
    assert collect_sorted_tuples(lines.filter("line_no = 0"), "amount") == [
        (998 * Decimal("9999999999999.99"),)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_lines", [2, 8])
def test_lines_are_independent_of_partitioning_and_in_upload_order(
    spark, awkward_dir, with_settings, max_lines
):
    records = read_table(spark, awkward_dir, "billing_records")
    rules = replace(ENGINE_RULES, max_lines=max_lines)
    with_settings({"spark.sql.shuffle.partitions": "1"})
    single_partition_df = post(records, rules).lines()
    with_settings({"spark.sql.shuffle.partitions": "37"})
    multi_partition_rows = post(records.repartition(3), rules).lines().collect()
    assert list(map(tuple, multi_partition_rows)) == collect_sorted_tuples(
        single_partition_df
    )

    agg_exprs = [
        F.max(F.abs("diff")),
        F.max("line_count"),
        F.max("serial_no") - F.count("*"),
        F.min("serial_no"),
    ]
    assert tuple(
        check_vouchers(single_partition_df, run_by=()).agg(*agg_exprs).first()
    ) == (0, max_lines, 0, 1)


@pytest.mark.usefixtures("as_if_large")
def test_partitioning_by_package_preserves_lines_and_colocates_each_package(
    posted, with_settings
):
    def make_amounts(n):
        return [float(n + i) if n % (i + 2) else None for i in range(n % 7)]

    small_invoice_records = [
        make_record(n, *make_amounts(n), invoice_no=f"A{n // 3:02}", ic_code=f"IC{n}")
        for n in range(120)
    ]
    # One hot invoice has most records. Its leading records span several slices and set its ic_code but produce no debits.
    hot_invoice_records = [
        make_record(
            n, *make_amounts(n)[: 6 * (n > 170)], invoice_no="A17+", ic_code=f"IC{n}"
        )
        for n in range(120, 330)
    ]
    edge_cases = [
        make_record(None, 1.0, invoice_no=None),
        make_record(330, invoice_no="Z"),
        *small_invoice_records[::9],
    ]
    with_settings({"spark.sql.shuffle.partitions": "17"})
    posting = posted(
        [*small_invoice_records, *hot_invoice_records, *edge_cases],
        replace(ENGINE_RULES, max_lines=4),
    )
    expected = posting.lines().collect()
    for vouchers_per_package in (1, 7, 60):
        partitioned_lines = (
            posting.dealt_by(package_no(vouchers_per_package))
            .lines(keep=[SLICE])
            .collect()
        )
        assert [
            tuple(line[name] for name in expected[0].asDict())
            for line in partitioned_lines
        ] == expected
        package_slices = {
            ((line.serial_no - 1) // vouchers_per_package, line[SLICE])
            for line in partitioned_lines
        }
        assert len(package_slices) == len(dict(package_slices))


@pytest.mark.usefixtures("as_if_large")
def test_partitioning_by_package_posts_each_amount_once_with_duplicate_record_ids(
    spark,
):
    records = to_dataframe(
        spark, "billing_records", [make_record(n % 6, n + 1.0) for n in range(90)]
    ).repartition(4)
    lines = (
        post(records, replace(ENGINE_RULES, max_lines=3))
        .dealt_by(package_no(4))
        .lines()
        .collect()
    )
    assert sorted(-line.amount for line in lines if line.line_no) == list(range(1, 91))
    assert sum(line.amount for line in lines) == 0


@pytest.mark.parametrize("max_lines", [1, 1000])
def test_rules_reject_max_lines_outside_ledger_limits(max_lines):
    with pytest.raises(ValueError, match="max_lines"):
        replace(ENGINE_RULES, max_lines=max_lines)
