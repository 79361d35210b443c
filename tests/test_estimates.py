"""Tests that approximate aggregates stay within their error bounds and that sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter

from ledgerloom.plans import billing, mapping
from ledgerloom.plans.terms_sql import SHEET_CTES, engine_charges_ctes, lower
from ledgerloom.reports.billing_audit import sample_spot_checks
from tests.support.builders import make_record
from tests.support.tables import to_dataframe, fetch_sql_rows, collect_sorted_tuples


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in sorted(exact)]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, sorted(exact)):
        assert estimated_count >= 1 and abs(estimated_count - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_billed_headcount_is_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {engine_charges_ctes()}
        SELECT ic_code, coalesce(strftime(billing_month, '%Y-%m'), 'all'), count(*), count(DISTINCT workday_id)
        FROM eligible GROUP BY ic_code, ROLLUP (billing_month)"""
    assert_counts_are_close(
        collect_sorted_tuples(billing.approx_billed_headcount(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {SHEET_CTES}
        SELECT {lower("caption")}, count(*), count(DISTINCT cell_text)
        FROM data_cells JOIN columns USING (workbook_id, column_no) WHERE cell_text <> '' GROUP BY ALL"""
    assert_counts_are_close(
        collect_sorted_tuples(mapping.approx_column_cardinality(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_approx_charge_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"WITH {engine_charges_ctes()} SELECT billing_month, account, list(charge) FROM charges GROUP BY ALL"
    groups = {
        (month, account): sorted(charges)
        for month, account, charges in fetch_sql_rows(data_dir, exact_sql)
    }
    estimates = collect_sorted_tuples(billing.approx_charge_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in sorted(groups) for pct in (1, 25, 50, 75, 99)
    ]
    for month, account, pct, count, charge in estimates:
        charges, rank_tolerance = groups[month, account], count / 1000 + 1
        first_rank = bisect_left(charges, charge) + 1
        last_rank = bisect_right(charges, charge)
        assert count == len(charges) and first_rank <= last_rank
        assert (
            first_rank - rank_tolerance
            <= count * pct / 100
            <= last_rank + rank_tolerance
        )


def test_spot_checks_sample_up_to_three_posted_employees_per_source_file(
    spark, data_dir
):
    exact_sql = f"WITH {engine_charges_ctes()} SELECT source_file, workday_id, count(*), sum(charge) FROM charges GROUP BY ALL"
    employees = set(fetch_sql_rows(data_dir, exact_sql))
    employee_counts = Counter(source_file for source_file, *_ in employees)
    sampled_rows = collect_sorted_tuples(billing.employee_spot_check(spark, data_dir))
    expected_ranks = [
        (source_file, n + 1, count)
        for source_file, count in sorted(employee_counts.items())
        for n in range(min(3, count))
    ]
    assert [row[:3] for row in sampled_rows] == expected_ranks
    assert len({(row[0], *row[3:]) for row in sampled_rows} & employees) == len(
        sampled_rows
    )


def test_spot_check_sampling_is_deterministic_and_uniform(spark):
    rows = [
        make_record(
            n, 1.0 + n % 6, source_file=f"file {n // 6}", workday_id=f"W{n % 6}"
        )
        for n in range(6000)
    ]
    records_df = to_dataframe(spark, "billing_records", rows)
    sampled_rows = collect_sorted_tuples(sample_spot_checks(records_df))
    assert sampled_rows == collect_sorted_tuples(
        sample_spot_checks(records_df.repartition(3))
    )
    assert all(
        440 <= count <= 560
        for count in Counter(row[3] for row in sampled_rows).values()
    )
