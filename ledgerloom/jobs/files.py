"""From file to file: each delivered .xlsx or CSV billing sheet becomes one upload."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import file_token
from ledgerloom.jobs.workbooks import (
    DEFAULT_OPTIONS,
    UploadOptions,
    WorkbookRun,
    post_manifest,
    propagate_failure_status,
)
from ledgerloom.mapping.strategies import SheetMapper, make_position_mapper
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.rules import ENGINE_RULES, PostingRules
from ledgerloom.session import materialize
from ledgerloom.settings import DEFAULT_SETTINGS, UPLOAD_NAME_PREFIX, RunSettings
from ledgerloom.sinks.store import Commit, Store
from ledgerloom.sources.files import (
    FILE_FORMATS,
    intake_report,
    parse_files,
    parsed_rows,
    read_folder,
)
from ledgerloom.sources.uploads import read_upload_lines

SINGLE_WORKBOOK_OPTIONS = UploadOptions("xlsx", split=False)
# CSV has no row limit, and the size of an upload is bounded by its single source file.
SINGLE_CSV_OPTIONS = UploadOptions("csv", max_rows=2**62, split=False)


@dataclass(frozen=True)
class FileJob:
    """A job that converts input files into uploads. The output tables store the file id as ``workbook_id``.

    Attributes:
        formats: the file formats to read; files in any other format are logged as 'unsupported'.
        map_sheets: the column mapping strategy. Defaults to the standard column positions.
    """

    settings: RunSettings = DEFAULT_SETTINGS
    options: UploadOptions = DEFAULT_OPTIONS
    formats: Sequence[str] = FILE_FORMATS
    rules: PostingRules = ENGINE_RULES
    map_sheets: SheetMapper | None = None

    def run_folder(self, spark: SparkSession, folder: str, output: str) -> WorkbookRun:
        """Process the files in ``folder``. Raises an error if the folder does not exist."""
        return self.run(read_folder(spark, folder), output)

    def run(self, files: DataFrame, output: str) -> WorkbookRun:
        """Write an upload for each file, overwriting any previous run in ``output``."""
        with Store(files.sparkSession, output).commit(replace=True) as commit:
            return self.post(commit, files)

    def post(self, commit: Commit, files: DataFrame) -> WorkbookRun:
        """Parse and post ``files`` within an open commit. The run log records why any file produced no upload."""
        parsed = materialize(parse_files(files, self.formats))
        sheet_rows = parsed_rows(parsed).withColumnRenamed("file_id", "workbook_id")
        ingestion_report = intake_report(files, parsed, self.formats)
        map_sheets = self.map_sheets or make_position_mapper(self.rules)
        sheets = map_sheets(sheet_rows).withColumnRenamed("status", "sheet_status")

        # File names are not unique, so append a hash of the id to avoid upload name collisions.
        stem = F.regexp_replace("file_name", r"\.[^.]*\z", "")
        digest = F.substring(F.sha2(F.col("workbook_id").cast("string"), 256), 1, 20)
        name_parts = [
            F.lit(UPLOAD_NAME_PREFIX),
            file_token(F.col(self.rules.file_label)),
            file_token(stem),
            digest,
        ]
        manifest = (
            ingestion_report.select(
                F.col("file_id").alias("workbook_id"), "file_name", "status", "detail"
            )
            .join(sheets, "workbook_id", "left")
            .withColumns(self.settings.columns())
            .withColumn(
                "status",
                propagate_failure_status(
                    F.coalesce("sheet_status", F.lit("no_header"))
                ),
            )
            .withColumn("upload_name", F.concat_ws("_", *name_parts))
        )
        return post_manifest(commit, sheet_rows, manifest, self.rules, self.options)

    def read_back(self, run: WorkbookRun) -> DataFrame:
        """Read the voucher lines from a run's upload files, adding each line's source ``file_id``."""
        spark = run.manifest.sparkSession
        upload_rows = read_upload_lines(
            read_folder(spark, run.upload_folder), (self.options.file_format,)
        )
        lines = upload_rows.filter(F.isnotnull("serial_no")).withColumn(
            "digest", F.substring_index("upload_id", "_", -1)
        )
        sources = run.manifest.select(
            F.substring_index("path", "_", -1).alias("digest"),
            F.col("workbook_id").alias("file_id"),
            "line_count",
        )
        return skew_safe_join(
            lines, sources, ["digest"], "line_count", ["row_no"]
        ).drop("digest", "line_count")
