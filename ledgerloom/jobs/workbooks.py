"""Generate one upload per workbook, processing all workbooks in the same Spark jobs.

A run starts from a *workbook manifest* with one row per workbook: its settings, its sheet index entry,
its column mapping if any, and a ``status`` that is either 'ok' or a failure reason. A workbook that
cannot be processed or produces no lines is logged without affecting the others.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS, MAPPING_COLUMNS
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import MONEY_SUM_TYPE, money_sum
from ledgerloom.functions.text import file_token
from ledgerloom.jobs.gate import validate_vouchers, report_invalid_vouchers
from ledgerloom.mapping.strategies import SheetMapper, make_position_mapper
from ledgerloom.operators.cleaning import debit_count, filter_eligible_records
from ledgerloom.operators.joins import skew_safe_join, broadcast_if_small
from ledgerloom.operators.records import mapped_records, standard_records
from ledgerloom.operators.sheets import with_sheet_index
from ledgerloom.operators.vouchers import post_eligible, vouchers_needed
from ledgerloom.rules import ENGINE_RULES, PostingRules
from ledgerloom.session import materialize, materialize_with_metrics, task_count
from ledgerloom.settings import (
    DEFAULT_SETTINGS,
    UPLOAD_NAME_PREFIX,
    RunSettings,
    resolve_settings,
)
from ledgerloom.sinks.formats import UPLOAD_FORMATS
from ledgerloom.sinks.store import Commit, Store
from ledgerloom.sinks.uploads import (
    lay_out_files,
    package_no,
    count_upload_rows,
    max_vouchers_per_package,
    write_upload_files,
)
from ledgerloom.sources.xlsx_files import MAX_SHEET_ROWS
from ledgerloom.template import SETTING_COLUMNS

log = logging.getLogger(__name__)

RUN_TABLES = ("log", "lines", "vouchers", "manifest")

_MIN_LINES_PER_TASK = 5_000


@dataclass(frozen=True)
class UploadOptions:
    """Options for writing uploads.

    Attributes:
        file_format: 'xlsx' or 'csv'.
        max_rows: the maximum number of rows per file.
        split: split an oversized upload into packages at voucher boundaries; otherwise the whole upload
            is rejected as 'too_large'.
        strict: fail the run, rather than warn, if a voucher does not pass the ledger's checks.
    """

    file_format: str = "xlsx"
    max_rows: int = MAX_SHEET_ROWS
    split: bool = True
    strict: bool = True

    def __post_init__(self) -> None:
        if self.file_format not in UPLOAD_FORMATS:
            raise ValueError(
                f"file_format must be one of {list(UPLOAD_FORMATS)}, not {self.file_format!r}"
            )
        if self.file_format == "xlsx" and self.max_rows > MAX_SHEET_ROWS:
            raise ValueError(f"a worksheet holds at most {MAX_SHEET_ROWS} rows")
        if self.split and max_vouchers_per_package(self.max_rows) < 1:
            raise ValueError(f"a full voucher does not fit into {self.max_rows} rows")


DEFAULT_OPTIONS = UploadOptions()


@dataclass(frozen=True)
class WorkbookRun:
    """The output path and persisted tables of a completed run.

    Attributes:
        log: each workbook's status, settings and mapping, and its loaded, excluded and retained row counts.
        lines: every voucher line with its settings.
        vouchers: every voucher's invoice, ic_code and credit, and its validation results.
        manifest: every upload file with its path and totals.
    """

    path: str
    log: DataFrame
    lines: DataFrame
    vouchers: DataFrame
    manifest: DataFrame

    @property
    def upload_folder(self) -> str:
        return f"{self.path}/uploads"


def run_workbooks(
    sheet_rows: DataFrame,
    output: str,
    workbooks: DataFrame | None = None,
    *,
    settings: RunSettings = DEFAULT_SETTINGS,
    options: UploadOptions = DEFAULT_OPTIONS,
    rules: PostingRules = ENGINE_RULES,
    map_sheets: SheetMapper | None = None,
) -> WorkbookRun:
    """Write an upload for each workbook, overwriting any previous run in ``output``.

    Args:
        workbooks: the workbooks to process, with their own settings. If omitted, every sheet is processed.
        settings: defaults for any settings that a workbook does not specify.
        map_sheets: the column mapping strategy. Defaults to the standard column positions.
    """
    manifest = build_manifest(
        (map_sheets or make_position_mapper(rules))(sheet_rows),
        workbooks,
        settings,
        rules,
    )
    with Store(sheet_rows.sparkSession, output).commit(replace=True) as commit:
        return post_manifest(commit, sheet_rows, manifest, rules, options)


def build_manifest(
    sheets: DataFrame,
    workbooks: DataFrame | None,
    settings: RunSettings,
    rules: PostingRules = ENGINE_RULES,
) -> DataFrame:
    """Join sheets to their workbook settings and name each upload. Settings errors take precedence over sheet errors."""
    sheets = sheets.withColumnRenamed("status", "sheet_status")
    entries = sheets if workbooks is None else with_sheet_index(workbooks, sheets)
    base_name = F.concat_ws(
        "_",
        F.lit(UPLOAD_NAME_PREFIX),
        file_token(F.col(rules.file_label)),
        "workbook_id",
    )
    folder_parts = (
        [F.nullif(file_token(F.col("folder")), F.lit(""))]
        if "folder" in entries.columns
        else []
    )
    return (
        resolve_settings(entries, settings)
        .withColumn(
            "status", propagate_failure_status(F.coalesce("sheet_status", "layout"))
        )
        .withColumn("upload_name", F.concat_ws("/", *folder_parts, base_name))
        .drop("sheet_status")
    )


def propagate_failure_status(next_status: Column) -> Column:
    """Return ``next_status`` where ``status`` is 'ok'; otherwise preserve the existing failure status."""
    return F.when(F.col("status") == "ok", next_status).otherwise(F.col("status"))


def load_manifest_records(
    sheet_rows: DataFrame, manifest: DataFrame, rules: PostingRules, keep: list[str]
) -> DataFrame:
    """Load the eligible records of workbooks with status 'ok', including the manifest columns listed in ``keep``."""
    loader = (
        mapped_records
        if set(MAPPING_COLUMNS.values()) <= set(manifest.columns)
        else standard_records
    )
    records = loader(
        sheet_rows, manifest.filter(F.col("status") == "ok"), keep, rules.strip_amounts
    )
    return materialize(filter_eligible_records(records, rules))


def post_manifest(
    commit: Commit,
    sheet_rows: DataFrame,
    manifest: DataFrame,
    rules: PostingRules,
    options: UploadOptions,
) -> WorkbookRun:
    """Post the manifest's workbooks, validate the vouchers, and write the tables and ``uploads`` to ``commit``."""
    manifest, metrics = materialize_with_metrics(
        manifest, F.max("data_rows").alias("data_rows")
    )
    # Carry the settings columns on the records, which is cheaper than joining them to six times as many lines.
    keep_columns = [*SETTING_COLUMNS, "upload_name"]
    records = load_manifest_records(sheet_rows, manifest, rules, keep_columns)
    max_upload_debits = len(AMOUNTS) * (metrics["data_rows"] or 0)
    needs_size_check = (
        not options.split
        and count_upload_rows(2 * max_upload_debits, max_upload_debits)
        > options.max_rows
    )
    manifest, accepted = (
        _reject_oversized_workbooks(manifest, records, rules, options)
        if needs_size_check
        else (manifest, records)
    )
    lines = commit.write(
        "lines",
        post_eligible(accepted, rules, ["workbook_id"], "row_no").lines(keep_columns),
    )
    vouchers = commit.write("vouchers", validate_vouchers(lines, ["workbook_id"]))
    report_invalid_vouchers(vouchers, options.strict)

    run_log = commit.write("log", _build_run_log(manifest, records, vouchers))
    status_counts = _count_by_status(run_log, options)
    log.info(
        "workbooks by outcome: %s", {row.status: row.workbooks for row in status_counts}
    )

    upload_lines = (
        _assign_upload_packages(lines, run_log, options)
        if any(row.oversize for row in status_counts)
        else lines
    )
    num_partitions = task_count(
        lines.sparkSession, sum(row.lines for row in status_counts), _MIN_LINES_PER_TASK
    )
    file_rows = lay_out_files(
        upload_lines.repartition(num_partitions, "upload_name"), ["workbook_id"]
    )
    upload_manifest = write_upload_files(
        file_rows, commit.folder("uploads"), options.file_format, rules.label_style
    )
    return WorkbookRun(
        commit.path, run_log, lines, vouchers, commit.write("manifest", upload_manifest)
    )


def _reject_oversized_workbooks(
    manifest: DataFrame, records: DataFrame, rules: PostingRules, options: UploadOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the manifest with oversized workbooks marked 'too_large', and the records of the remaining workbooks."""
    debits = F.sum("debits")
    vouchers = F.sum(vouchers_needed(F.col("debits"), rules.max_debits))
    rejected = broadcast_if_small(
        records.groupBy("workbook_id", "invoice_no")
        .agg(F.sum(debit_count(rules)).alias("debits"))
        .groupBy("workbook_id")
        .agg((debits + vouchers).alias("line_count"), vouchers.alias("vouchers"))
        .filter(_is_oversized(options))
        .select("workbook_id", F.lit("too_large").alias("refusal"))
    )
    updated_manifest = manifest.join(rejected, "workbook_id", "left").withColumn(
        "status", F.coalesce("refusal", "status")
    )
    return updated_manifest.drop("refusal"), records.join(
        rejected, "workbook_id", "anti"
    )


def _count_by_status(run_log: DataFrame, options: UploadOptions) -> list[Row]:
    """Collect the ``workbooks``, ``lines`` and ``oversize`` counts per status, a low-cardinality column."""
    oversized_count = F.count_if(_is_oversized(options)).alias("oversize")
    by_status = run_log.groupBy("status")
    return by_status.agg(
        F.count("*").alias("workbooks"),
        F.sum("line_count").alias("lines"),
        oversized_count,
    ).collect()


def _is_oversized(options: UploadOptions) -> Column:
    return count_upload_rows(F.col("line_count"), F.col("vouchers")) > options.max_rows


def _build_run_log(
    manifest: DataFrame, records: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Add each workbook's final status, row counts and voucher totals to the manifest."""
    record_counts = records.groupBy("workbook_id").agg(F.count("*").alias("kept_rows"))
    totals = vouchers.groupBy("workbook_id").agg(
        F.count("*").alias("vouchers"),
        F.sum("line_count").alias("line_count"),
        money_sum("credit").alias("credit_total"),
    )
    return (
        manifest.join(
            record_counts.join(totals, "workbook_id", "left"), "workbook_id", "left"
        )
        .fillna(0, ["kept_rows", "vouchers", "line_count"])
        .withColumns(
            {
                "credit_total": F.zeroifnull("credit_total").cast(MONEY_SUM_TYPE),
                "excluded_rows": F.col("data_rows") - F.col("kept_rows"),
                "status": propagate_failure_status(
                    first_matching_label({"no_lines": F.col("vouchers") == 0}, "posted")
                ),
            }
        )
    )


def _assign_upload_packages(
    lines: DataFrame, run_log: DataFrame, options: UploadOptions
) -> DataFrame:
    """Append a package suffix to ``upload_name`` for uploads that exceed the per-file row limit."""
    oversized = run_log.filter(_is_oversized(options)).select(
        "workbook_id", "line_count"
    )
    joined_lines = skew_safe_join(
        lines, oversized, ["workbook_id"], "line_count", ["serial_no"], "left"
    )
    package = package_no(max_vouchers_per_package(options.max_rows))
    suffix = F.when(
        F.isnotnull("line_count"), F.concat(F.lit("part"), package.cast("string"))
    )
    return joined_lines.withColumn(
        "upload_name", F.concat_ws(".", "upload_name", suffix)
    )
