"""Raw sheet audits: invalid amounts, inconsistent totals and changes between submissions."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import (
    AMOUNT_POSITIONS,
    AMOUNTS,
    COMPONENT_POSITIONS,
    EXTRACT_POSITIONS,
    FIELD_POSITIONS,
    BASE_SHEET_WIDTH,
)
from ledgerloom.functions.cells import (
    cell,
    sum_cells,
    cell_text,
    component_positions,
    parse_number,
    stated_positions,
)
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    from_cents,
    is_valid_amount,
    money_sum,
    rounded,
    signed_cents,
)
from ledgerloom.operators.cleaning import (
    account_at,
    filter_eligible_records,
    is_eligible,
    record_charge,
)
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import with_previous_row
from ledgerloom.operators.records import standard_records, standard_sheets
from ledgerloom.operators.sheets import (
    data_rows,
    select_full_width_rows,
    index_sheets,
    with_sheet_metadata,
)
from ledgerloom.session import materialize
from ledgerloom.settings import resolve_settings
from ledgerloom.template import BALANCE_TOLERANCE


def find_unreadable_amounts(sheet_rows: DataFrame) -> DataFrame:
    """Return non-blank amount cells that a run treats as zero because they are non-numeric or too large."""
    positions = [*chain(*COMPONENT_POSITIONS.values()), *AMOUNT_POSITIONS.values()]
    raw_value = F.col("raw_value")
    parsed_value = parse_number(F.col("raw_value"))
    invalid_cells = (
        data_rows(sheet_rows)
        .withColumn("column_no", F.explode(F.lit(positions)))
        .select(
            "workbook_id",
            "row_no",
            "column_no",
            cell(F.col("column_no")).alias("raw_value"),
        )
        .filter(
            raw_value.isNotNull()
            & ~is_valid_amount(parsed_value).eqNullSafe(True)
            & (cell_text(raw_value) != "")
        )
        .withColumn(
            "reason",
            F.when(parsed_value.isNull(), "not_numeral").otherwise("too_large"),
        )
    )
    sheets = index_sheets(sheet_rows).filter(
        ~F.col("layout").isin("no_header", "incomplete")
    )
    is_used_by_layout = (F.col("layout") == "direct") == (
        F.col("column_no") >= BASE_SHEET_WIDTH
    )
    return (
        with_sheet_metadata(invalid_cells, sheets, "layout")
        .filter(is_used_by_layout)
        .drop("layout")
    )


def compare_stated_with_derived(sheet_rows: DataFrame) -> DataFrame:
    """Return stated amounts that differ from the sum of their pay and overhead columns beyond the tolerance."""
    sums = sum_cells(F.concat(stated_positions(), component_positions())).alias("sums")
    return (
        select_full_width_rows(sheet_rows, sums)
        .withColumn("amount_no", F.explode(F.lit(list(range(len(AMOUNTS))))))
        .select(
            "workbook_id",
            "row_no",
            account_at("amount_no").alias("account"),
            rounded(F.get("sums", "amount_no")).alias("stated"),
            rounded(F.get("sums", F.col("amount_no") + len(AMOUNTS))).alias("derived"),
        )
        .withColumn("diff", (F.col("stated") - F.col("derived")).cast(MONEY_TYPE))
        .filter(F.abs("diff") > F.lit(BALANCE_TOLERANCE))
    )


def tie_out_billable_totals(sheet_rows: DataFrame) -> DataFrame:
    """Reconcile the stated billable total with the sum of the six ledger amounts, per sheet and invoice."""
    fields = ("workday_id", "classification", "billed_status", "invoice_no")
    text_cols = {field: cell_text(cell(FIELD_POSITIONS[field])) for field in fields}
    positions = F.concat(
        stated_positions(), F.lit([[EXTRACT_POSITIONS["total_billable"]]])
    )
    cents_array = F.transform(sum_cells(positions), signed_cents).alias("cents")
    eligible = data_rows(sheet_rows).withColumns(text_cols).filter(is_eligible())
    full_width_sheets = index_sheets(sheet_rows).filter(F.col("layout") == "direct")
    *ledger_cents, stated_cents = (F.get("cents", i) for i in range(len(AMOUNTS) + 1))
    return (
        with_sheet_metadata(
            eligible.select("workbook_id", "row_no", "invoice_no", cents_array),
            full_width_sheets,
        )
        .withColumns(
            {
                "stated": from_cents(stated_cents),
                "ledger": from_cents(sum(ledger_cents)),
            }
        )
        .groupBy("workbook_id", "invoice_no")
        .agg(
            F.count("*").alias("row_count"),
            money_sum("stated").alias("stated_total"),
            money_sum("ledger").alias("ledger_total"),
            (money_sum("stated") - money_sum("ledger"))
            .cast(MONEY_SUM_TYPE)
            .alias("diff"),
            F.count_if(
                F.abs(F.col("stated") - F.col("ledger")) > F.lit(BALANCE_TOLERANCE)
            ).alias("rows_off"),
        )
    )


def compare_resubmissions(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return employees whose charges differ from the previous workbook version with the same folder and label."""
    valid_workbooks = resolve_settings(workbooks).filter(F.col("status") == "ok")
    sheets = (
        standard_sheets(sheet_rows)
        .filter(F.col("status") == "ok")
        .join(valid_workbooks, "workbook_id", "semi")
    )
    charges = materialize(
        filter_eligible_records(standard_records(sheet_rows, sheets))
        .groupBy(F.col("workbook_id").alias("version_id"), "workday_id")
        .agg(money_sum(record_charge()).alias("charge"))
        .filter(F.col("charge") > 0)
    )
    versions = (
        charges.groupBy(F.col("version_id").alias("workbook_id"))
        .agg(F.count("*").alias("employees"))
        .join(
            valid_workbooks.select(
                "workbook_id", "folder", "file_label", "received_at"
            ),
            "workbook_id",
        )
    )
    version_pairs = with_previous_row(
        materialize(versions),
        ["folder", "file_label"],
        ["received_at", "workbook_id"],
        also=["employees"],
    )
    comparisons = version_pairs.filter(F.isnotnull("previous")).select(
        "workbook_id",
        F.col("previous.workbook_id").alias("previous_workbook_id"),
        F.stack(
            F.lit(2),
            "workbook_id",
            "employees",
            "previous.workbook_id",
            "previous.employees",
        ).alias("version_id", "employees"),
    )
    is_new = F.col("version_id") == F.col("workbook_id")
    old = F.col("old_charge")
    new = F.col("new_charge")
    return (
        skew_safe_join(
            charges, comparisons, ["version_id"], "employees", ["workday_id"]
        )
        .groupBy("workbook_id", "workday_id", "previous_workbook_id")
        .agg(
            money_sum("charge", ~is_new).alias("old_charge"),
            money_sum("charge", is_new).alias("new_charge"),
        )
        .filter(old != new)
        .withColumn(
            "change_kind",
            first_matching_label({"added": old == 0, "removed": new == 0}, "changed"),
        )
    )
