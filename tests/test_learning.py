"""Tests for learned column mapping and anomaly ranking against held-out ground truth."""

from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.billing import ACCOUNTS, AMOUNTS, FIELD_POSITIONS
from ledgerloom.mapping.learned import (
    load_column_model,
    predict_fields,
    train_column_model,
)
from ledgerloom.plans import billing, mapping, runs
from ledgerloom.plans.billing_sql import NUMBERED_DEBIT_LINES
from ledgerloom.reports.anomalies import rank_anomalies
from ledgerloom.sources.tables import read_tables
from tests.support import by_hand
from tests.support.builders import make_record
from tests.support.tables import (
    to_dataframe,
    assert_same_rows,
    read_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return mapping.learned_column_mapping(spark, sample_dir)


def test_held_out_accuracy_meets_thresholds_and_matches_report(
    spark, sample_dir, predictions
):
    predicted = {
        (row.workbook_id, row.field_name): row.column_no
        for row in predictions.collect()
    }
    labels = [tuple(label.values()) for label in read_rows(sample_dir, "column_labels")]
    hits = [
        predicted[workbook_id, field] == column_no
        for workbook_id, field, column_no in labels
    ]
    moved_hits = [
        hit
        for hit, (_, field, column_no) in zip(hits, labels)
        if column_no != FIELD_POSITIONS[field]
    ]
    assert sum(hits) >= 0.97 * len(hits)
    assert sum(moved_hits) >= 0.9 * len(moved_hits) > 0
    reported = (
        mapping.learned_mapping_accuracy(spark, sample_dir).groupBy().sum().first()
    )
    assert tuple(reported) == (len(hits), sum(hits), len(moved_hits), sum(moved_hits))


def test_predictions_match_saved_model_on_held_out_workbook(
    spark, sample_dir, predictions, output
):
    sheet_rows, labels = read_tables(spark, sample_dir, "sheet_rows", "column_labels")
    is_held_out = F.col("workbook_id") == labels.agg(F.max("workbook_id")).first()[0]
    train_column_model(
        sheet_rows.filter(~is_held_out).repartition(3),
        labels.filter(~is_held_out),
        output,
    )
    predicted = predict_fields(
        sheet_rows.filter(is_held_out), load_column_model(spark, output)
    )
    assert collect_sorted_tuples(predicted) == collect_sorted_tuples(
        predictions.filter(is_held_out)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("label_count", [0, 1000])
def test_each_sheet_with_header_gets_nine_in_bounds_predictions(
    spark, awkward_dir, output, label_count
):
    sheet_rows, labels = read_tables(spark, awkward_dir, "sheet_rows", "column_labels")
    rows = collect_sorted_tuples(
        train_column_model(sheet_rows, labels.limit(label_count), output).predictions
    )
    sheets = by_hand.build_sheets_with_headers(read_rows(awkward_dir, "sheet_rows"))
    assert [row[:2] for row in rows] == sorted(
        (workbook_id, field) for workbook_id in sheets for field in FIELD_POSITIONS
    )
    assert all(
        0 <= confidence <= 1 and column_no in (None, *range(sheets[workbook_id].width))
        for workbook_id, _, column_no, confidence in rows
    )
    assert any(column_no is not None for _, _, column_no, _ in rows) == bool(
        label_count
    )


def test_learned_run_matches_labeled_mapping_even_for_held_out_workbooks(
    spark, sample_dir, tmp_path
):
    labeled_positions = {}
    sheets = by_hand.build_sheets_with_headers(read_rows(sample_dir, "sheet_rows"))
    for label in read_rows(sample_dir, "column_labels"):
        labeled_positions.setdefault(label["workbook_id"], {})[label["field_name"]] = (
            label["column_no"]
        )
    expected = [
        {"workbook_id": workbook_id, **voucher}
        for workbook_id, positions in labeled_positions.items()
        for voucher in sheets[workbook_id].vouchers(positions)
    ]
    nonstandard_ids = [
        workbook_id
        for workbook_id, positions in sorted(labeled_positions.items())
        if not positions.items() <= FIELD_POSITIONS.items()
    ]
    held_out_ids = {*sorted(labeled_positions)[::4], nonstandard_ids[0]}
    training_labels = [
        label
        for label in read_rows(sample_dir, "column_labels")
        if label["workbook_id"] not in held_out_ids
    ]
    data_dir = write_tables(
        tmp_path,
        sheet_rows=read_rows(sample_dir, "sheet_rows"),
        column_labels=training_labels,
    )
    vouchers = runs.learned_workbook_run(spark, data_dir)
    assert_same_rows(
        vouchers.filter(F.col("workbook_id").isin(*labeled_positions)), expected
    )


def test_injected_anomalies_rank_first_with_and_without_history(spark):
    random = Random(0)
    base_pay = {f"W{n}": random.uniform(1_000, 90_000) for n in range(120)}
    employees = [*list(base_pay)[:100] * 8, *list(base_pay)[100:]]
    pay_ratios = (1, 0.1, 0.05, 0.2, 0.08, 0.15)
    records = [
        make_record(
            n,
            *(
                base_pay[employee] * ratio * random.uniform(0.95, 1.05)
                for ratio in pay_ratios
            ),
            workday_id=employee,
        )
        for n, employee in enumerate(employees)
    ]
    anomalies = {
        5: (0, 10, "history"),
        333: (3, 0.1, "history"),
        810: (5, 100, "mix"),
        815: (1, 0.1, "mix"),
    }
    true_amounts = {
        n: records[n][AMOUNTS[amount_no]] for n, (amount_no, _, _) in anomalies.items()
    }
    for n, (amount_no, factor, _) in anomalies.items():
        records[n][AMOUNTS[amount_no]] *= factor

    top_ranked = rank_anomalies(to_dataframe(spark, "billing_records", records)).filter(
        F.col("check_rank") <= len(anomalies)
    )
    actual = collect_sorted_tuples(
        top_ranked, "record_id", "account", "basis", "expected_charge"
    )
    assert [row[:3] for row in actual] == [
        (n, ACCOUNTS[amount_no], basis)
        for n, (amount_no, _, basis) in anomalies.items()
    ]
    assert {
        n: float(expected_charge) for n, _, _, expected_charge in actual
    } == pytest.approx(true_amounts, rel=0.15)


def test_each_posted_record_has_unique_rank_within_month(spark, data_dir):
    ranked = collect_sorted_tuples(
        billing.learned_billing_anomalies(spark, data_dir),
        "billing_month",
        "check_rank",
        "anomaly_score",
    )
    assert [(len(ranked),)] == fetch_sql_rows(
        data_dir, f"SELECT count(DISTINCT record_id) FROM ({NUMBERED_DEBIT_LINES})"
    )
    for month in {month for month, _, _ in ranked}:
        ranks, scores = zip(
            *((rank, score) for row_month, rank, score in ranked if row_month == month)
        )
        assert list(ranks) == list(range(1, len(ranks) + 1))
        assert list(scores) == sorted(scores, reverse=True)
