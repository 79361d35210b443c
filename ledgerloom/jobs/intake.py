"""Ingestion jobs that load valid input and quarantine the rest with a rejection reason.

Each job overwrites its previous output in the same folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.mapping.replies import resolve_mappings
from ledgerloom.operators.cleaning import clean_records
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.records import (
    mapped_records,
    standard_records,
    standard_sheets,
)
from ledgerloom.operators.sheets import index_sheets
from ledgerloom.reports.billing_audit import find_excluded_records
from ledgerloom.session import materialize
from ledgerloom.sinks.store import Commit, Store
from ledgerloom.sources.files import (
    FILE_FORMATS,
    intake_report,
    parse_files,
    parsed_rows,
    with_bytes,
)


@dataclass(frozen=True)
class IngestionResult:
    """The ``rows`` of the successfully parsed sheets and a status ``report`` covering every file."""

    rows: DataFrame
    report: DataFrame


def ingest_files(
    files: DataFrame, output: str, formats: Sequence[str] = FILE_FORMATS
) -> IngestionResult:
    """Read each file's billing sheet, and store the files that give none in ``quarantine``."""
    parsed = materialize(parse_files(files, formats))
    report = materialize(intake_report(files, parsed, formats))
    with Store(files.sparkSession, output).commit(replace=True) as commit:
        quarantine_files(commit, files, report.filter(F.col("status") != "ok"))
    return IngestionResult(parsed_rows(parsed), report)


def quarantine_files(commit: Commit, files: DataFrame, rejected: DataFrame) -> None:
    """Quarantine the rejected files with their original bytes, ``status`` and ``detail``."""
    reasons = broadcast_if_small(rejected.select("file_id", "status", "detail"))
    commit.write("quarantine", with_bytes(files.join(reasons, "file_id")))


def load_standard_records(sheet_rows: DataFrame, output: str) -> DataFrame:
    """Write and return the cleaned ``records`` from sheets that use the standard column positions."""
    return _load_records(
        sheet_rows, standard_sheets(sheet_rows), standard_records, output
    )


def load_mapped_records(
    sheet_rows: DataFrame, replies: DataFrame, output: str
) -> DataFrame:
    """Write and return the cleaned ``records`` from sheets that have a valid column mapping."""
    return _load_records(
        sheet_rows,
        resolve_mappings(index_sheets(sheet_rows), replies),
        mapped_records,
        output,
    )


def _load_records(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    loader: Callable[[DataFrame, DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    sheets = materialize(sheets)
    is_ok = F.col("status") == "ok"
    with Store(sheet_rows.sparkSession, output).commit(replace=True) as commit:
        commit.write(
            "quarantine", sheets.filter(~is_ok).withColumnRenamed("status", "reason")
        )
        return commit.write(
            "records", clean_records(loader(sheet_rows, sheets.filter(is_ok)))
        )


def quarantine_excluded(records: DataFrame, output: str) -> DataFrame:
    """Quarantine the raw records that produce no voucher line, with the reason, and return an exclusion report."""
    excluded = find_excluded_records(records)
    with Store(records.sparkSession, output).commit(replace=True) as commit:
        quarantined = commit.write(
            "quarantine", excluded.select("as_stored.*", "reason")
        )
    return find_excluded_records(quarantined.drop("reason")).drop("as_stored")
