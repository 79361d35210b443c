"""Queries for mapping sheet columns to billing fields."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.billing import MAPPING_COLUMNS
from ledgerloom.jobs.intake import load_mapped_records
from ledgerloom.mapping import discovery, hosted, layouts, learned, replies
from ledgerloom.operators.sheets import index_sheets
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import read_table, read_tables

_MAPPING = ("mapping_source", "status", *MAPPING_COLUMNS.values())


def mapper_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's column names and first three data rows, used to request its mapping."""
    return replies.sample_sheets(read_table(spark, data_dir, "sheet_rows"))


def hosted_model_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's prompt, the hosted model's reply, and the resulting mapping.

    If the session has no endpoint configured, no requests are sent and all sheets use the standard positions.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    mapping_replies = hosted.request_mappings(
        sheet_rows, hosted.ChatService.from_session(spark)
    )
    mappings = replies.resolve_mappings(
        index_sheets(sheet_rows), mapping_replies
    ).select("workbook_id", *_MAPPING)
    return mapping_replies.select(
        "workbook_id", "prompt", "model", "reply_text", "error"
    ).join(mappings, "workbook_id")


def mapping_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, parse and validate the LLM mapping replies."""
    distinct_replies = (
        read_table(spark, data_dir, "mapping_replies").drop("replied_at").distinct()
    )
    return replies.parse_replies(distinct_replies)


def effective_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mappings for sheets with a header from their latest reply, falling back to the standard positions."""
    sheet_rows, mapping_replies = read_tables(
        spark, data_dir, "sheet_rows", "mapping_replies"
    )
    sheets_with_header = index_sheets(sheet_rows).filter("layout != 'no_header'")
    return replies.resolve_mappings(sheets_with_header, mapping_replies).select(
        "workbook_id", "reply_id", *_MAPPING
    )


def mapped_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sheet rows to billing records using each sheet's column mapping."""
    sheet_rows, mapping_replies = read_tables(
        spark, data_dir, "sheet_rows", "mapping_replies"
    )
    return load_mapped_records(
        sheet_rows, mapping_replies, new_work_dir(spark, "records")
    ).drop("amount_source")


def mapping_reply_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of LLM mappings and standard positions against manually confirmed labels."""
    return replies.evaluate_reply_accuracy(
        *read_tables(spark, data_dir, "column_labels", "mapping_replies")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in each column of each sheet."""
    return discovery.profile_columns(read_table(spark, data_dir, "sheet_rows"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality per header caption to distinguish identifiers from categorical columns."""
    return discovery.estimate_caption_values(read_table(spark, data_dir, "sheet_rows"))


def rule_based_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's field positions from known header captions and cell values."""
    return discovery.discover_fields(
        *read_tables(spark, data_dir, "sheet_rows", "header_captions")
    )


def learned_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sheet's field positions with a model trained on the other workbooks' labels."""
    sheet_rows, labels = read_tables(spark, data_dir, "sheet_rows", "column_labels")
    return learned.train_column_model(
        sheet_rows, labels, new_work_dir(spark, "column-model")
    ).predictions


def learned_mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the column model's per-field accuracy on held-out labels."""
    sheet_rows, labels = read_tables(spark, data_dir, "sheet_rows", "column_labels")
    return learned.train_column_model(
        sheet_rows, labels, new_work_dir(spark, "column-model")
    ).accuracy


def layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sheet layouts so that each only needs to be mapped once."""
    return layouts.catalog_layouts(read_table(spark, data_dir, "sheet_rows"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive workbooks in each folder."""
    return layouts.detect_schema_drift(
        *read_tables(spark, data_dir, "workbooks", "sheet_rows")
    )


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workbooks transitively by header similarity into families that can share a mapping."""
    return layouts.cluster_layout_families(read_table(spark, data_dir, "sheet_rows"))


def family_mapping_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose field positions for each unlabeled workbook from the confirmed labels in its layout family."""
    return layouts.propose_mappings(
        *read_tables(spark, data_dir, "sheet_rows", "column_labels")
    )
