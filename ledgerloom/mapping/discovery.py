"""Infer billing field positions from a sheet's captions and cell values, without an external service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import (
    BILLED_STATUSES,
    CLASSIFICATIONS,
    FIELDS,
    MAPPING_COLUMNS,
    REQUIRED_FIELDS,
)
from ledgerloom.functions.cells import parse_number
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import is_valid_amount
from ledgerloom.functions.sketches import distinct_sketch
from ledgerloom.functions.text import ascii_lower, caption_key
from ledgerloom.mapping.replies import standard_position
from ledgerloom.operators.sheets import (
    caption_at,
    data_rows,
    filled_cells,
    index_sheets_with_header,
    headers,
    index_sheets,
    with_sheet_metadata,
)

CAPTION_SCORE = 1
CONTENT_SCORE = 2

# Fields that can be identified by their values.
_INDICATOR_VALUES = {
    "classification": CLASSIFICATIONS,
    "billed_status": BILLED_STATUSES,
}

_COLUMN_KEY = ["workbook_id", "column_no"]


def get_sheet_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per column, with its ``caption``, for each sheet that has a header."""
    column_no = F.explode(
        F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1))
    )
    columns = index_sheets_with_header(sheet_rows).withColumn("column_no", column_no)
    return columns.select(*_COLUMN_KEY, caption_at("column_no").alias("caption"))


def value_counts(sheet_rows: DataFrame) -> DataFrame:
    """Count data cells (``cells``) and valid amounts (``numerals``) per column and ``cell_text``."""
    numeric_count = F.count_if(is_valid_amount(parse_number(F.col("cell_value"))))
    grouped_cells = filled_cells(data_rows(sheet_rows)).groupBy(
        *_COLUMN_KEY, "cell_text"
    )
    return grouped_cells.agg(
        F.count("*").alias("cells"), numeric_count.alias("numerals")
    )


def profile_columns(sheet_rows: DataFrame) -> DataFrame:
    """Profile every column of each sheet that has a header. Shares are null for empty columns."""
    text = F.col("cell_text")

    def share_matching(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cells")).otherwise(0)) / F.sum("cells")

    profiles = (
        value_counts(sheet_rows)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("cells").alias("filled_cells"),
            F.count("*").alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
            (F.sum("numerals") / F.sum("cells")).alias("numeric_share"),
            share_matching(text.isin(*CLASSIFICATIONS)).alias("class_share"),
            share_matching(text.isin(*BILLED_STATUSES)).alias("status_share"),
        )
    )
    profiled_columns = get_sheet_columns(sheet_rows).join(profiles, _COLUMN_KEY, "left")
    return profiled_columns.fillna(0, ["filled_cells", "distinct_values", "max_length"])


def estimate_caption_values(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-empty cell count and approximate distinct count per lowercased caption across all sheets."""
    captions = F.transform("captions", ascii_lower).alias("captions")
    rows = with_sheet_metadata(
        data_rows(sheet_rows), index_sheets_with_header(sheet_rows), captions
    )
    return (
        filled_cells(rows)
        .groupBy(caption_at("column_no").alias("caption"))
        .agg(
            F.count("*").alias("filled_cells"),
            F.hll_sketch_estimate(distinct_sketch("cell_text")).alias("approx_values"),
        )
    )


def discover_fields(sheet_rows: DataFrame, known_captions: DataFrame) -> DataFrame:
    """Return the ``column_no``, ``score`` and ``basis`` of each field for each sheet that has a header.

    A column scores for a known caption, and scores higher if most of its cells hold the field's known values.
    The best column has basis 'found'; ties go to the one nearest the standard position, then to the leftmost.
    Unmatched fields fall back to their 'standard' position, or are 'absent' if the sheet is too narrow.
    """
    field_key = ["workbook_id", "field_name"]
    default_position = standard_position()
    column_no = F.col("column_no")
    ranking_key = F.struct("score", -F.abs(column_no - default_position), -column_no)
    best_matches = (
        _score_captions(sheet_rows, known_captions)
        .unionByName(_score_content(sheet_rows))
        .groupBy(*field_key, "column_no")
        .agg(F.sum("score").cast("int").alias("score"))
        .groupBy(*field_key)
        .agg(
            F.max_by(column_no, ranking_key).alias("found"),
            F.max("score").alias("score"),
        )
    )
    is_in_bounds = default_position < F.col("width")
    return (
        index_sheets(sheet_rows)
        .filter(F.col("layout") != "no_header")
        .withColumn("field_name", F.explode(F.lit(list(FIELDS))))
        .join(best_matches, field_key, "left")
        .select(
            *field_key,
            F.coalesce("found", F.when(is_in_bounds, default_position)).alias(
                "column_no"
            ),
            F.zeroifnull("score").alias("score"),
            first_matching_label(
                {"found": F.isnotnull("found"), "standard": is_in_bounds}, "absent"
            ).alias("basis"),
        )
    )


def _score_captions(sheet_rows: DataFrame, known_captions: DataFrame) -> DataFrame:
    join_key = caption_key(F.col("caption")).alias("key")
    caption_lookup = (
        known_captions.select(join_key, "field_name")
        .filter(F.col("key") != "")
        .distinct()
    )
    return (
        headers(sheet_rows)
        .select(
            "workbook_id", F.posexplode_outer("captions").alias("column_no", "caption")
        )
        .select(*_COLUMN_KEY, join_key)
        .join(caption_lookup, "key")
        .select(*_COLUMN_KEY, "field_name", F.lit(CAPTION_SCORE).alias("score"))
    )


def _score_content(sheet_rows: DataFrame) -> DataFrame:
    majority_conditions = {
        field: F.count_if(F.col("cell_text").isin(*values)) * 2 > F.count("*")
        for field, values in _INDICATOR_VALUES.items()
    }
    return (
        filled_cells(data_rows(sheet_rows))
        .groupBy(*_COLUMN_KEY)
        .agg(
            first_matching_label(majority_conditions).alias("field_name"),
            F.lit(CONTENT_SCORE).alias("score"),
        )
        .filter(F.isnotnull("field_name"))
    )


def attach_mappings(sheets: DataFrame, positions: DataFrame) -> DataFrame:
    """Pivot ``(workbook_id, field_name, column_no)`` rows into mapping columns and join them to a sheet index.

    Positions may be discovered, predicted or manually confirmed. ``status`` is 'ok' or the reason the
    sheet cannot be loaded: 'no_header', 'incomplete' or 'unmapped' (a required field is missing).
    """
    mappings = positions.groupBy("workbook_id").agg(
        *[
            F.max(F.when(F.col("field_name") == field, F.col("column_no"))).alias(name)
            for field, name in MAPPING_COLUMNS.items()
        ]
    )
    required_positions = F.array(*[MAPPING_COLUMNS[field] for field in REQUIRED_FIELDS])
    error_conditions = {
        "no_header": F.col("layout") == "no_header",
        "incomplete": F.col("layout") == "incomplete",
        "unmapped": F.exists(required_positions, lambda position: position.isNull()),
    }
    return sheets.join(mappings, "workbook_id", "left").withColumn(
        "status", first_matching_label(error_conditions, "ok")
    )
