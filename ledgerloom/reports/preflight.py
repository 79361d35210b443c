"""Preflight checks for settings and billing fields that would cause the ledger to reject an upload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import ledger_date, month_label
from ledgerloom.functions.labels import explode_matching_labels
from ledgerloom.functions.text import stripped
from ledgerloom.operators.cleaning import (
    debit_count,
    filter_eligible_records,
    record_charge,
)
from ledgerloom.settings import HEADER_TEXT_PREFIX, resolve_settings
from ledgerloom.template import MAX_LENGTHS

_CODE_SETTINGS = ("currency", "doc_type", "cost_center", "profit_center")

# Billing fields that map to length-limited template columns.
_FIELD_MAX_LENGTHS = {
    "invoice_no": MAX_LENGTHS["assignment_no"],
    "emp_no_ref": MAX_LENGTHS["ref_key_3"],
}


def find_invalid_settings(workbooks: DataFrame) -> DataFrame:
    """Validate workbook settings and return one row per workbook and failed check (``fault``).

    The month label and posting date are entered manually each month and posted as entered, so
    failing to update either one posts to the wrong period. This is reported as 'label_mismatch'.
    """
    posting_day = F.col("posting_day")
    failure_conditions = {
        "bad_company_code": F.isnull("company_code"),
        "bad_posting_date": posting_day.isNull(),
        "not_month_end": posting_day != F.last_day(posting_day),
        "label_mismatch": F.col("header_text")
        != F.concat(F.lit(HEADER_TEXT_PREFIX), month_label(posting_day)),
        "long_label": F.length("header_text") > MAX_LENGTHS["item_text"],
        **{f"blank_{name}": stripped(F.col(name)) == "" for name in _CODE_SETTINGS},
    }
    settings = resolve_settings(workbooks).withColumn(
        "posting_day", ledger_date(F.col("posting_date"))
    )
    return explode_matching_labels(settings, "fault", failure_conditions).select(
        "workbook_id", "fault", "posting_date", "header_text"
    )


def find_overlong_texts(records: DataFrame) -> DataFrame:
    """Return one row per posted record and field that exceeds its template length limit, with the affected charge."""
    posted = filter_eligible_records(records).filter(debit_count() > 0)
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("text"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in _FIELD_MAX_LENGTHS.items()
    ]
    return (
        posted.select("*", F.inline(F.array(*field_structs)))
        .filter(F.length("text") > F.col("max_length"))
        .select(
            "record_id",
            "field_name",
            "source_file",
            "text",
            "max_length",
            record_charge().alias("charge"),
        )
    )
