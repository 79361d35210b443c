"""Maintain one current upload per upload key (folder and month label), deduplicating resubmitted workbooks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.jobs.workbooks import build_manifest, load_manifest_records
from ledgerloom.operators.cleaning import debit_count
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import latest_per_key
from ledgerloom.operators.records import standard_sheets
from ledgerloom.operators.vouchers import post_eligible
from ledgerloom.rules import ENGINE_RULES
from ledgerloom.settings import DEFAULT_SETTINGS, RunSettings
from ledgerloom.sinks.store import Store
from ledgerloom.template import SETTING_COLUMNS

UPLOAD_KEY = ("folder", "file_label")
_VERSION_COLUMNS = ("received_at", "workbook_id")


@dataclass(frozen=True)
class CurrentUploads:
    """A persisted table of voucher lines, taken from the latest workbook that produces lines for each upload key.

    Applying batches is idempotent and order-independent. A batch writes only new keys and newer versions.
    """

    store: Store
    settings: RunSettings = DEFAULT_SETTINGS

    def apply(self, workbooks: DataFrame, sheet_rows: DataFrame) -> None:
        manifest = build_manifest(standard_sheets(sheet_rows), workbooks, self.settings)
        keep_columns = [*UPLOAD_KEY, *SETTING_COLUMNS]
        records = load_manifest_records(
            sheet_rows, manifest, ENGINE_RULES, [*keep_columns, "received_at"]
        )
        candidates = records.groupBy(*UPLOAD_KEY, *_VERSION_COLUMNS).agg(
            F.sum(debit_count()).alias("debits")
        )
        upserts = latest_claims(candidates.filter(F.col("debits") > 0))
        if self.store.commits():
            current_versions = self.holders().select(
                *UPLOAD_KEY, F.struct(*_VERSION_COLUMNS).alias("held_by")
            )
            is_newer = F.isnull("held_by") | (
                F.struct(*_VERSION_COLUMNS) > F.col("held_by")
            )
            upserts = (
                upserts.join(current_versions, list(UPLOAD_KEY), "left")
                .filter(is_newer)
                .drop("held_by")
            )
        with self.store.commit() as commit:
            new_records = _filter_by_workbooks(records, commit.write("places", upserts))
            commit.write(
                "lines",
                post_eligible(
                    new_records, ENGINE_RULES, ["workbook_id"], "row_no"
                ).lines(keep_columns),
            )
        self.store.fold_tables(
            places=latest_claims,
            lines=lambda lines: _filter_by_workbooks(lines, self.holders()),
        )

    def holders(self) -> DataFrame:
        """Return the current workbook for each upload key."""
        return latest_claims(self.store.read("places"))

    def lines(self, workbooks: DataFrame | None = None) -> DataFrame:
        """Return the voucher lines of ``workbooks`` (default: all current workbooks) with their upload key."""
        return _filter_by_workbooks(
            self.store.read("lines"), self.holders() if workbooks is None else workbooks
        )


def latest_claims(workbooks: DataFrame) -> DataFrame:
    """Return the latest workbook for each upload key. Expects only workbooks that produce lines."""
    return latest_per_key(workbooks, UPLOAD_KEY, _VERSION_COLUMNS)


def _filter_by_workbooks(df: DataFrame, workbooks: DataFrame) -> DataFrame:
    return skew_safe_join(
        df,
        workbooks.select("workbook_id", "debits"),
        ["workbook_id"],
        "debits",
        ["row_no"],
    ).drop("debits")
