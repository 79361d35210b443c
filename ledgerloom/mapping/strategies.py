"""Strategies for mapping each sheet's columns to billing fields.

A *mapper* takes sheet rows and returns one row per sheet: its index entry, a ``status`` ('ok' or the
reason the sheet cannot be processed), and ``<field>_col`` positions unless the standard ones apply.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.mapping.discovery import attach_mappings, discover_fields
from ledgerloom.mapping.hosted import ChatService, request_mappings
from ledgerloom.mapping.learned import predict_fields
from ledgerloom.mapping.replies import resolve_mappings
from ledgerloom.operators.records import full_width_sheets, standard_sheets
from ledgerloom.operators.sheets import index_sheets
from ledgerloom.rules import PostingRules
from ledgerloom.sinks.store import Store

SheetMapper = Callable[[DataFrame], DataFrame]


def make_position_mapper(rules: PostingRules) -> SheetMapper:
    """Return a mapper that uses the standard positions for sheets that are wide enough under ``rules``."""
    return standard_sheets if rules.derive_amounts else full_width_sheets


def make_reply_mapper(replies: DataFrame) -> SheetMapper:
    """Return a mapper that uses each sheet's latest stored LLM reply, falling back to the standard positions."""
    return lambda sheet_rows: resolve_mappings(index_sheets(sheet_rows), replies)


def make_service_mapper(
    service: ChatService, reply_cache: Store | None = None
) -> SheetMapper:
    """Return a mapper that uses a hosted model's new or cached replies, falling back to the standard positions."""
    return lambda rows: resolve_mappings(
        index_sheets(rows), request_mappings(rows, service, reply_cache)
    )


def make_caption_mapper(known_captions: DataFrame) -> SheetMapper:
    """Return a mapper that infers positions from each sheet's captions and cell values."""
    return lambda sheet_rows: attach_mappings(
        index_sheets(sheet_rows), discover_fields(sheet_rows, known_captions)
    )


def make_model_mapper(model: DataFrame) -> SheetMapper:
    """Return a mapper that uses the predictions of a model trained on confirmed positions."""
    return lambda sheet_rows: attach_mappings(
        index_sheets(sheet_rows), predict_fields(sheet_rows, model)
    )


def make_table_mapper(positions: DataFrame) -> SheetMapper:
    """Return a mapper backed by an existing ``(workbook_id, field_name, column_no)`` lookup table."""
    return lambda sheet_rows: attach_mappings(index_sheets(sheet_rows), positions)
