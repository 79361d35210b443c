"""LLM-based column mapping: sample rows for the prompt, parse the replies and resolve the mappings."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import FIELD_POSITIONS, FIELDS, MAPPING_COLUMNS, REQUIRED_FIELDS
from ledgerloom.functions.cells import cell_value, pad_cells
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import stripped
from ledgerloom.operators.ordering import top_n_per_group, latest_per_key
from ledgerloom.operators.sheets import data_rows, assign_unique_column_names

SAMPLE_ROWS = 3

_JSON_FENCE = "```json"
_FENCED_JSON_PATTERN = r"(?s)```json(.*?)(?:```|\z)"
_POSITION_PATTERN = re.compile(rb"[0-9]{1,9}")

# Replies with these statuses contain no mapping, so the sheet falls back to the standard positions.
_NO_ANSWER_STATUSES = ("failed", "not_json", "empty")


def standard_position(field_name: str = "field_name") -> Column:
    """Look up the standard position of the field named in a column; null for unknown fields."""
    positions = F.map_from_arrays(
        F.lit(list(FIELD_POSITIONS)), F.lit(list(FIELD_POSITIONS.values()))
    )
    return F.try_element_at(positions, F.col(field_name))


def sample_sheets(sheet_rows: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first data rows of each sheet that has a header, with unique column names and as JSON objects."""
    samples = top_n_per_group(
        data_rows(sheet_rows), num_rows, "sample_no", ["workbook_id"], ["row_no"]
    )
    cells = pad_cells(F.col("cells"), F.size("column_names"))
    return (
        samples.join(assign_unique_column_names(sheet_rows), "workbook_id")
        .withColumn(
            "cell_values",
            F.transform(cells, lambda value: F.coalesce(cell_value(value), F.lit(""))),
        )
        .select("workbook_id", "sample_no", "row_no", "column_names", "cell_values")
        .withColumn(
            "sample_json", F.to_json(F.map_from_arrays("column_names", "cell_values"))
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply_text`` with a ``status`` and, if that is 'ok', the ``<field>_col`` positions.

    A reply may be wrapped in a Markdown code fence. The other statuses are 'failed' (no text),
    'not_json', 'empty', 'not_object', 'missing_field' and 'bad_position'.
    """
    text = F.col("reply_text")
    body = stripped(
        F.when(
            text.contains(_JSON_FENCE), F.regexp_extract(text, _FENCED_JSON_PATTERN, 1)
        ).otherwise(text)
    )
    decode_udf = F.arrow_udf(
        _decode_replies, "problem string, positions map<string, int>"
    )
    positions = F.col("reply.positions")
    error_conditions = {
        "missing_field": F.size(
            F.array_except(F.lit(list(REQUIRED_FIELDS)), F.map_keys(positions))
        )
        > 0,
        "bad_position": F.exists(
            F.map_values(positions), lambda position: position.isNull()
        ),
    }
    is_ok = F.col("status") == "ok"
    return (
        replies.withColumn("reply", decode_udf(body))
        .withColumn(
            "status",
            F.coalesce("reply.problem", first_matching_label(error_conditions, "ok")),
        )
        .withColumns(
            {
                name: F.when(is_ok, positions[field])
                for field, name in MAPPING_COLUMNS.items()
            }
        )
        .drop("reply", "reply_text")
    )


def _decode_replies(bodies: pa.Array) -> pa.Array:
    reply_type = pa.struct(
        {"problem": pa.string(), "positions": pa.map_(pa.string(), pa.int32())}
    )
    return pa.array([_decode_reply(body) for body in bodies.to_pylist()], reply_type)


def _decode_reply(body: str | None) -> dict:
    """Parse a reply as strict JSON. Spark's own parsers accept trailing text and cannot tell 6 from "6"."""
    if body is None:
        return {"problem": "failed"}
    try:
        # Keep integer literals as bytes; parse_constant=int rejects NaN and Infinity.
        value = json.loads(body, parse_int=str.encode, parse_constant=int)
    except (ValueError, RecursionError):
        return {"problem": "not_json"}
    if not value or value in (b"0", b"-0"):
        return {"problem": "empty"}
    if not isinstance(value, dict):
        return {"problem": "not_object"}
    return {
        "positions": [
            (field, _parse_position(value[field])) for field in FIELDS if field in value
        ]
    }


def _parse_position(value: object) -> int | None:
    return (
        int(value)
        if isinstance(value, bytes) and _POSITION_PATTERN.fullmatch(value)
        else None
    )


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return each workbook's latest reply, parsed, with its status as ``reply_status``."""
    latest = parse_replies(
        latest_per_key(replies, ["workbook_id"], ["replied_at", "reply_id"])
    )
    return latest.select(
        "workbook_id",
        "reply_id",
        F.col("status").alias("reply_status"),
        *MAPPING_COLUMNS.values(),
    )


def resolve_mappings(sheets: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each sheet's mapping to the sheet index, from its latest reply or else the standard positions.

    ``mapping_source`` records which was used. ``status`` is 'ok' or the reason the sheet cannot be loaded:
    'no_header', 'bad_reply', 'out_of_range' or 'incomplete'. Positions are null unless it is 'ok'.
    """
    has_reply = F.coalesce(
        ~F.col("reply_status").isin(*_NO_ANSWER_STATUSES), F.lit(False)
    )
    positions = {
        name: F.when(has_reply, F.col(name)).otherwise(FIELD_POSITIONS[field])
        for field, name in MAPPING_COLUMNS.items()
    }
    error_conditions = {
        "no_header": F.col("layout") == "no_header",
        "bad_reply": has_reply & (F.col("reply_status") != "ok"),
        "out_of_range": F.greatest(*positions.values()) >= F.col("width"),
        "incomplete": F.col("layout") == "incomplete",
    }
    return (
        sheets.join(get_latest_replies(replies), "workbook_id", "left")
        .withColumn("status", first_matching_label(error_conditions, "ok"))
        .select(
            *sheets.columns,
            "reply_id",
            F.when(has_reply, "reply").otherwise("standard").alias("mapping_source"),
            "status",
            *[
                F.when(F.col("status") == "ok", position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def evaluate_reply_accuracy(labels: DataFrame, replies: DataFrame) -> DataFrame:
    """Measure, per field, how often the latest reply and the standard position match the confirmed position."""
    reply_positions = F.map_from_arrays(
        F.lit(list(MAPPING_COLUMNS)), F.array(*MAPPING_COLUMNS.values())
    )
    predicted = F.try_element_at(reply_positions, F.col("field_name"))
    confirmed = F.col("column_no")
    return (
        labels.filter(F.col("field_name").isin(*FIELDS))
        .join(get_latest_replies(replies), "workbook_id", "left")
        .groupBy("field_name")
        .agg(
            F.count("*").alias("labelled"),
            F.count(predicted).alias("answered"),
            F.count_if(predicted == confirmed).alias("reply_right"),
            F.count_if(standard_position() == confirmed).alias("standard_right"),
        )
        .withColumn("reply_accuracy", F.try_divide("reply_right", "answered"))
    )
