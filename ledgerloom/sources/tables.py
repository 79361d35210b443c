"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.billing import AMOUNTS, FIELDS
from ledgerloom.template import NUMERIC_TYPES, TEMPLATE_COLUMNS

_BILLING_VALUES_SCHEMA = ", ".join(
    [f"{field} string" for field in FIELDS] + [f"{name} double" for name in AMOUNTS]
)
TEMPLATE_SCHEMA = ", ".join(
    f"{name} {NUMERIC_TYPES.get(name, 'string')}" for name in TEMPLATE_COLUMNS
)

SCHEMAS = {
    "billing_records": (
        f"record_id bigint, source_file string, billing_month date, received_at timestamp, {_BILLING_VALUES_SCHEMA}"
    ),
    "billing_changes": (
        "change_id bigint, record_id bigint, changed_at timestamp, received_at timestamp, "
        f"is_delete boolean, billing_month date, {_BILLING_VALUES_SCHEMA}"
    ),
    "workbooks": (
        "workbook_id bigint, folder string, file_name string, received_at timestamp, "
        "month_label string, month_end_date string, company_code string, currency string, "
        "doc_type string, cost_center string, profit_center string"
    ),
    "sheet_rows": "workbook_id bigint, row_no int, cells array<string>",
    "billing_files": "file_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "mapping_replies": "reply_id bigint, workbook_id bigint, replied_at timestamp, reply_text string",
    "column_labels": "workbook_id bigint, field_name string, column_no int",
    "upload_lines": f"upload_id bigint, row_no int, uploaded_at timestamp, {TEMPLATE_SCHEMA}",
    "edited_uploads": "upload_id bigint, workbook_id bigint, uploaded_at timestamp",
    "edited_upload_lines": f"upload_id bigint, row_no int, {TEMPLATE_SCHEMA}",
    "gl_accounts": "gl_column string, account int, account_name string",
    "header_captions": "caption string, field_name string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that processes each new Parquet file once."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. The braces make this a glob, which also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
