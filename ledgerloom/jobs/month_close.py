"""Month-end close checklist: which folders have an upload ready, and why the others do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import ledger_date
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.jobs.current_uploads import UPLOAD_KEY, latest_claims
from ledgerloom.jobs.workbooks import build_manifest, load_manifest_records
from ledgerloom.operators.cleaning import debit_count
from ledgerloom.operators.records import standard_sheets
from ledgerloom.rules import ENGINE_RULES
from ledgerloom.session import materialize_with_metrics
from ledgerloom.settings import DEFAULT_SETTINGS, RunSettings


def compute_close_status(
    workbooks: DataFrame,
    sheet_rows: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count ``delivered``, ``posted`` and ``standing`` (current) workbooks and derive a ``status`` per folder and month.

    Each folder is expected to deliver in every posting month from its own first month through the latest month of
    any folder. Its workbooks without a valid posting date are grouped into an extra row with a null month.
    """
    manifest = build_manifest(standard_sheets(sheet_rows), workbooks, settings)
    manifest = manifest.withColumn(
        "close_month", F.trunc(ledger_date(F.col("posting_date")), "month")
    )
    manifest, metrics = materialize_with_metrics(
        manifest, F.max(F.unix_date("close_month")).alias("last_month")
    )

    debit_records = load_manifest_records(
        sheet_rows, manifest, ENGINE_RULES, []
    ).filter(debit_count() > 0)
    delivered = manifest.select(
        *UPLOAD_KEY, "received_at", "workbook_id", "close_month"
    )
    posted = delivered.join(
        debit_records.select("workbook_id").distinct(), "workbook_id"
    )
    last_month = F.date_from_unix_date(F.lit(metrics["last_month"]))
    months = F.sequence(F.min("close_month"), last_month, F.expr("INTERVAL 1 MONTH"))
    expected_months = delivered.groupBy("folder").agg(
        F.explode(months).alias("close_month")
    )

    stages = {
        "delivered": delivered,
        "posted": posted,
        "standing": latest_claims(posted),
    }
    rows = expected_months.withColumn("stage", F.lit("expected"))
    for stage, stage_workbooks in stages.items():
        rows = rows.union(stage_workbooks.select("folder", "close_month", F.lit(stage)))
    status_rules = {
        "undated": F.isnull("close_month"),
        "missing": F.col("delivered") == 0,
        "failed": F.col("posted") == 0,
        "overwritten": F.col("standing") == 0,
        "doubled": F.col("standing") > 1,
    }
    counts = [F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]
    return (
        rows.groupBy("folder", "close_month")
        .agg(*counts)
        .withColumn("status", first_matching_label(status_rules, "ready"))
    )
