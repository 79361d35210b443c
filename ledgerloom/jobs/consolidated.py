"""Post all billing records in one consolidated run with a single sequence of serial numbers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS
from ledgerloom.functions.money import GRAND_TOTAL_TYPE, money_sum
from ledgerloom.functions.text import file_token
from ledgerloom.jobs.gate import (
    EmptyRunError,
    validate_vouchers,
    report_invalid_vouchers,
)
from ledgerloom.operators.cleaning import filter_eligible_records
from ledgerloom.operators.ordering import SLICE
from ledgerloom.operators.vouchers import Posting, post_eligible
from ledgerloom.reports.billing_audit import count_filter_stages
from ledgerloom.rules import ENGINE_RULES, PostingRules
from ledgerloom.session import materialize, materialize_with_metrics
from ledgerloom.settings import DEFAULT_SETTINGS, UPLOAD_NAME_PREFIX, RunSettings
from ledgerloom.sinks.store import Store
from ledgerloom.sinks.uploads import (
    LAYOUT_COLUMNS,
    VOUCHERS_PER_PACKAGE,
    lay_out_files,
    package_no,
    write_upload_files,
    write_upload_table,
)
from ledgerloom.template import LINE_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsolidatedRun:
    """Result of a completed run: the output path, lines with their settings columns, and validated vouchers."""

    path: str
    lines: DataFrame
    vouchers: DataFrame


def upload_name(
    spark: SparkSession, settings: RunSettings, rules: PostingRules = ENGINE_RULES
) -> str:
    """Build a run's output name from its month label."""
    label = settings.columns()[rules.file_label]
    return f"{UPLOAD_NAME_PREFIX}_{spark.sql('VALUES 1').select(file_token(label)).first()[0]}"


def run_consolidated(
    records: DataFrame,
    output: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    rules: PostingRules = ENGINE_RULES,
    file_format: str = "parquet",
    strict: bool = True,
) -> ConsolidatedRun:
    """Post, validate and write all records, overwriting any earlier run with the same month label.

    Writes the following under ``<output>/JV_Upload_<label>``: ``upload`` ('parquet' or 'csv'),
    ``vouchers``, ``control_total`` and ``record_counts`` by filter stage.

    Raises:
        EmptyRunError: If no lines are produced. Nothing is written.
        FaultyVouchersError: If a voucher fails ledger validation and ``strict`` is set.
    """
    spark = records.sparkSession
    lines = (
        _prepare_posting(records, rules)
        .lines(reused=True)
        .withColumns(settings.columns())
    )
    vouchers = _validate_run(records, lines, strict)
    with Store(spark, f"{output}/{upload_name(spark, settings, rules)}").commit(
        replace=True
    ) as commit:
        write_upload_table(lines, f"{commit.path}/upload", file_format)
        commit.write("control_total", _compute_control_totals(vouchers))
        record_counts = commit.write("record_counts", count_filter_stages(records))
        log.info("records: %s", record_counts.first().asDict())
        return ConsolidatedRun(commit.path, lines, commit.write("vouchers", vouchers))


def export_packages(
    records: DataFrame,
    output: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    rules: PostingRules = ENGINE_RULES,
    vouchers_per_package: int = VOUCHERS_PER_PACKAGE,
) -> DataFrame:
    """Post and validate all records, then write .xlsx packages without splitting vouchers across files.

    Returns the manifest, which is stored alongside ``packages``. Raises the same errors as ``run_consolidated``.
    """
    if not 1 <= vouchers_per_package <= VOUCHERS_PER_PACKAGE:
        raise ValueError(
            f"a worksheet is only sure to hold 1 to {VOUCHERS_PER_PACKAGE} vouchers"
        )
    spark = records.sparkSession
    base_name = upload_name(spark, settings, rules)
    package = package_no(vouchers_per_package)
    lines = _prepare_posting(records, rules).dealt_by(package).lines(keep=[SLICE])
    package_lines = lines.withColumns(
        {
            **settings.columns(),
            "package_no": package,
            "upload_name": F.concat_ws("_", F.lit(base_name), package),
        }
    )
    # The settings columns are constant across lines, so they do not need to be materialized.
    stored_cols = [*LAYOUT_COLUMNS, "serial_no", *LINE_COLUMNS]
    layout_df = materialize(
        lay_out_files(package_lines, ["package_no"], partitioned_by=[SLICE]).select(
            *stored_cols
        )
    )
    _validate_run(records, layout_df, strict=True)
    with Store(spark, f"{output}/{base_name}.packages").commit(replace=True) as commit:
        folder = commit.folder("packages")
        manifest = write_upload_files(
            layout_df.withColumns(settings.columns()), folder, "xlsx", rules.label_style
        )
        return commit.write("manifest", manifest)


def _prepare_posting(records: DataFrame, rules: PostingRules) -> Posting:
    """Clean and materialize the eligible records once, so numbering scans only the rows and columns being posted."""
    posting_cols = [
        "record_id",
        "invoice_no",
        "ic_code",
        "cap_center_ref",
        "emp_no_ref",
        rules.sort_field,
        *AMOUNTS,
    ]
    eligible = filter_eligible_records(records, rules).select(
        *dict.fromkeys(posting_cols)
    )
    eligible, metrics = materialize_with_metrics(
        eligible, F.count("*").alias("records")
    )
    return post_eligible(eligible, rules, (), "record_id", metrics["records"])


def _validate_run(records: DataFrame, lines: DataFrame, strict: bool) -> DataFrame:
    """Validate and return a run's vouchers. Raise if there are none, or if any are invalid and ``strict`` is set."""
    vouchers = materialize(validate_vouchers(lines))
    if vouchers.isEmpty():
        counts = count_filter_stages(records).first().asDict()
        raise EmptyRunError(f"no billing record gives a voucher line: {counts}")
    report_invalid_vouchers(vouchers, strict)
    return vouchers


def _compute_control_totals(vouchers: DataFrame) -> DataFrame:
    """Return one row with the run's voucher count, line count, credit total and net sum of all lines."""
    return vouchers.agg(
        F.count("*").alias("vouchers"),
        F.sum("line_count").alias("line_count"),
        money_sum("credit", as_type=GRAND_TOTAL_TYPE).alias("credit_total"),
        money_sum("diff", as_type=GRAND_TOTAL_TYPE).alias("control_total"),
    )
