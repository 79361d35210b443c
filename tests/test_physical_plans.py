"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ledgerloom.jobs.consolidated import run_consolidated
from ledgerloom.operators.vouchers import post
from ledgerloom.plans import billing, sheets, uploads
from ledgerloom.sinks.uploads import package_no
from ledgerloom.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        billing.voucher_register,
        billing.script_clean_billing,
        billing.rounding_disagreements,
        billing.employee_month_movement,
        sheets.derived_gl_amounts,
        sheets.unique_header_names,
    ],
)
def test_plan_avoids_python_udfs_and_non_equi_joins(spark, sample_dir, plan_of, query):
    operators = extract_operators(plan_of(query(spark, sample_dir)))
    assert operators and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(uploads.upload_balance_violations(spark, sample_dir))
    assert (
        "ReadSchema: struct<upload_id:bigint,serial_no:bigint,amount:decimal(18,2)>"
        in plan
    )
    assert "EqualTo(posting_key,40)" in plan_of(
        uploads.upload_invoice_summary(spark, sample_dir)
    )
    assert "cap_center" not in plan_of(billing.voucher_register(spark, sample_dir))


def test_small_runs_are_numbered_and_balanced_with_one_scan_and_one_shuffle(
    spark, sample_dir, plan_of
):
    operators = extract_operators(
        plan_of(
            post(
                read_table(spark, sample_dir, "billing_records"), run_by=["source_file"]
            ).lines()
        )
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


@pytest.mark.usefixtures("as_if_large")
def test_run_split_across_slices_shuffles_records_not_lines(spark, sample_dir, plan_of):
    posting = post(read_table(spark, sample_dir, "billing_records"))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan_of(posting.lines()), re.MULTILINE
    )
    assert posting.sliced.cuts_groups and shuffle_inputs
    assert not [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(account|amount|line_no)#", columns)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_vouchers_are_summed_without_sorting_their_lines(spark, sample_dir, plan_of):
    plan = plan_of(post(read_table(spark, sample_dir, "billing_records")).lines())
    inputs = re.findall(r"^\(\d+\) (?:Sort|Window)\nInput .*", plan, re.MULTILINE)
    assert inputs and not [
        columns
        for columns in inputs
        if re.search(r"\b(account|amount|line_no)#", columns)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_partitioning_by_package_shuffles_amounts_once(spark, sample_dir, plan_of):
    lines = (
        post(read_table(spark, sample_dir, "billing_records"))
        .dealt_by(package_no(50))
        .lines()
    )
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan_of(lines), re.MULTILINE
    )
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(gl_742234|amount)#", columns)
            ]
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_consolidated_run_reads_input_twice(spark, sample_dir, output, counting_reads):
    records = read_table(spark, sample_dir, "billing_records")
    instrumented_df, rows_read = counting_reads(records)
    run_consolidated(instrumented_df, output).lines.count()
    assert rows_read.value == 2 * records.count()
