"""Operators for parsing raw sheets: ``sheet_rows(workbook_id, row_no, cells)`` with untyped cells.

Two preamble rows are followed by the header and then by the data rows. A sheet's width is the
length of its longest row. No operator here collects a sheet's rows into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import (
    EXTRACT_POSITIONS,
    FULL_SHEET_WIDTH,
    HEADER_ROW,
    BASE_SHEET_WIDTH,
)
from ledgerloom.functions.cells import (
    cell_text,
    cell_value,
    pad_cells,
    is_present,
    value_at,
)
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import stripped
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import with_row_number


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(F.col("row_no") > HEADER_ROW)


def headers(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with a header: the raw cells as ``header`` and their text as ``captions``."""
    return sheet_rows.filter(F.col("row_no") == HEADER_ROW).select(
        "workbook_id",
        F.col("cells").alias("header"),
        F.transform("cells", cell_text).alias("captions"),
    )


def index_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its ``width``, ``data_rows`` count and ``layout``.

    The layout is either the source of the amounts ('direct' or 'derived') or the reason the standard
    column positions cannot be used: 'no_header', 'needs_mapping' (too narrow for the nine fields) or
    'incomplete' (only some of the amount columns are present).
    """
    width = F.max(F.size("cells"))
    layout_conditions = {
        "no_header": ~F.bool_or(F.col("row_no") == HEADER_ROW),
        "needs_mapping": width < BASE_SHEET_WIDTH,
        "derived": width == BASE_SHEET_WIDTH,
        "incomplete": width < FULL_SHEET_WIDTH,
    }
    return sheet_rows.groupBy("workbook_id").agg(
        width.alias("width"),
        F.count_if(F.col("row_no") > HEADER_ROW).alias("data_rows"),
        first_matching_label(layout_conditions, "direct").alias("layout"),
    )


def index_sheets_with_header(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheet index for sheets that have a header, with ``header`` and ``captions`` added."""
    return index_sheets(sheet_rows).join(headers(sheet_rows), "workbook_id")


def with_sheet_index(
    workbooks: DataFrame, sheet_index: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a sheet index to workbooks. Workbooks with no sheet rows get the layout 'no_sheet'."""
    return workbooks.join(sheet_index, "workbook_id", how).fillna(
        {"width": 0, "data_rows": 0, "layout": "no_sheet"}
    )


def with_sheet_metadata(
    rows: DataFrame, sheet_index: DataFrame, *metadata_columns: Column | str
) -> DataFrame:
    """Filter rows to the sheets in ``sheet_index`` and add ``metadata_columns`` from the index."""
    sheet_index = sheet_index.select("workbook_id", "data_rows", *metadata_columns)
    return skew_safe_join(
        rows, sheet_index, ["workbook_id"], "data_rows", ["row_no"]
    ).drop("data_rows")


def select_full_width_rows(sheet_rows: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from the data rows of sheets that include all amount columns (layout 'direct')."""
    rows = data_rows(sheet_rows).select("workbook_id", "row_no", *columns)
    return with_sheet_metadata(
        rows, index_sheets(sheet_rows).filter(F.col("layout") == "direct")
    )


def extract_by_position(sheet_rows: DataFrame) -> DataFrame:
    """Extract the raw values of the 21 known columns from full-width sheets. Missing cells are null."""
    fields = [
        value_at(position).alias(name) for name, position in EXTRACT_POSITIONS.items()
    ]
    return select_full_width_rows(sheet_rows, *fields)


def clean_rows(sheet_rows: DataFrame) -> DataFrame:
    """Renumber data rows from 0, pad them to the sheet width, trim cells, and count missing and trimmed cells."""
    numbered = with_row_number(
        data_rows(sheet_rows), "data_row_no", ["row_no"], ["workbook_id"], start=0
    )
    sheet_index = index_sheets(sheet_rows).filter(F.col("layout") != "no_header")
    values = F.transform(pad_cells(F.col("cells"), F.col("width")), cell_value)
    was_trimmed = F.zip_with(
        "values", "cell_texts", lambda value, text: F.when(value != text, True)
    )
    return (
        with_sheet_metadata(numbered, sheet_index, "width")
        .withColumn("values", values)
        .withColumn(
            "cell_texts",
            F.transform("values", lambda value: F.coalesce(stripped(value), F.lit(""))),
        )
        .select(
            "workbook_id",
            "row_no",
            F.col("data_row_no").cast("int"),
            "cell_texts",
            (F.col("width") - F.size(F.array_compact("values"))).alias("missing_cells"),
            F.size(F.array_compact(was_trimmed)).alias("padded_cells"),
        )
    )


def explode_non_missing_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-missing cell, with its ``column_no`` and ``cell_value``."""
    cells = rows.select(
        "*", F.posexplode("cells").alias("column_no", "cell_value")
    ).drop("cells")
    return cells.filter(is_present(F.col("cell_value")))


def filled_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-blank cell, with its trimmed ``cell_text``."""
    trimmed_cells = explode_non_missing_cells(rows).withColumn(
        "cell_text", stripped(F.col("cell_value"))
    )
    return trimmed_cells.filter(F.col("cell_text") != "")


def caption_at(column_no: Column | str, captions_column: str = "captions") -> Column:
    return F.coalesce(F.get(captions_column, column_no), F.lit(""))


def promote_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return each data cell with its header caption, so sheets of any layout can be queried with one schema."""
    rows = with_sheet_metadata(
        data_rows(sheet_rows), index_sheets_with_header(sheet_rows), "captions"
    )
    caption = caption_at("column_no").alias("caption")
    return explode_non_missing_cells(rows).select(
        "workbook_id", "row_no", "column_no", caption, "cell_value"
    )


def assign_unique_column_names(sheet_rows: DataFrame) -> DataFrame:
    """Return ``raw_captions`` ('nan' if missing) and unique ``column_names`` for each sheet with a header.

    A duplicate caption gets the smallest suffix _1, _2, ... that collides with neither an existing caption
    nor a previously assigned name, so the names are unique even for a header like a, a, a_1.
    """
    header = pad_cells(F.col("header"), F.col("width"))
    raw_captions = F.transform(
        header, lambda value: F.coalesce(cell_value(value), F.lit("nan"))
    )
    suffixed = F.filter(
        F.array_distinct("raw_captions"),
        lambda caption: caption.rlike(r"_[1-9][0-9]{0,8}\z"),
    )

    def split_suffix(caption: Column) -> Column:
        suffix = F.substring_index(caption, "_", -1)
        stem = F.left(caption, F.length(caption) - F.length(suffix) - 1)
        return F.struct(suffix.cast("int").alias("suffix"), stem.alias("stem"))

    def make_unique_name(caption: Column, column_no: Column) -> Column:
        def skip_used_suffix(suffix: Column, used: Column) -> Column:
            return suffix + F.when(
                (used["stem"] == caption) & (used["suffix"] <= suffix), 1
            ).otherwise(0)

        duplicate_no = column_no - F.size(
            F.array_remove(F.slice("raw_captions", 1, column_no), caption)
        )
        return F.concat_ws(
            "_",
            caption,
            F.when(
                duplicate_no > 0, F.aggregate("taken", duplicate_no, skip_used_suffix)
            ),
        )

    return (
        index_sheets_with_header(sheet_rows)
        .withColumn("raw_captions", raw_captions)
        .withColumn("taken", F.sort_array(F.transform(suffixed, split_suffix)))
        .select(
            "workbook_id",
            "raw_captions",
            F.transform("raw_captions", make_unique_name).alias("column_names"),
        )
    )


def list_column_names(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per column, with its caption and unique name, for each sheet with a header."""
    columns = F.posexplode(F.arrays_zip("raw_captions", "column_names")).alias(
        "column_no", "names"
    )
    return (
        assign_unique_column_names(sheet_rows)
        .select("workbook_id", columns)
        .select("workbook_id", "column_no", "names.*")
        .withColumnsRenamed({"raw_captions": "caption", "column_names": "column_name"})
    )
