"""Writers for voucher lines in the ledger's upload template.

An upload file has a label row, a blank row and the captions, then each voucher followed by a
spacer row, and finally the control total. Spark partitions the lines by file, sorts them and assigns
row numbers; the executors then stream them into the files.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_SUM_TYPE
from ledgerloom.paths import resolve_arrow_path
from ledgerloom.sinks.formats import UPLOAD_FORMATS, UploadFormat, concat
from ledgerloom.template import (
    CAPTIONS,
    CREDIT_KEY,
    SOURCE_COLUMN_MAP,
    HEADER_ROW_COUNT,
    LABEL_STYLES,
    MAX_VOUCHER_LINES,
    NUMERIC_TYPES,
    SETTING_COLUMNS,
    build_header_cells,
    template_columns,
)

# This many vouchers and their spacer rows fit in one worksheet, even at the maximum voucher size.
VOUCHERS_PER_PACKAGE = 1000
LAYOUT_COLUMNS = ("file", "sheet_row", "follows_spacer")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def package_no(vouchers_per_package: int = VOUCHERS_PER_PACKAGE) -> Column:
    """Return the zero-based package number of a line's voucher when a run is split into multiple files."""
    return F.floor((F.col("serial_no") - 1) / vouchers_per_package)


def count_upload_rows[T: (int, Column)](line_count: T, voucher_count: T) -> T:
    """Count the rows in an upload: header rows, voucher lines, spacers and the control total."""
    return HEADER_ROW_COUNT + line_count + voucher_count + 1


def max_vouchers_per_package(max_rows: int) -> int:
    """Return the voucher limit per package that guarantees its file stays within ``max_rows``."""
    return min(
        (max_rows - count_upload_rows(0, 0)) // (MAX_VOUCHER_LINES + 1),
        VOUCHERS_PER_PACKAGE,
    )


def build_header_rows(settings: DataFrame, *keep_columns: str) -> DataFrame:
    """Build the three header rows, of 37 ``cells`` each, per row of resolved settings and ``label_style``."""
    string_settings = {name: F.col(name).cast("string") for name in SETTING_COLUMNS}
    null_string = F.lit(None).cast("string")
    rows = [
        F.struct(
            F.lit(style).alias("label_style"),
            F.lit(sheet_row).alias("sheet_row"),
            F.array(*[F.lit(cells.get(name, null_string)) for name in CAPTIONS]).alias(
                "cells"
            ),
        )
        for style in LABEL_STYLES
        for sheet_row, cells in enumerate(build_header_cells(style, string_settings), 1)
    ]
    return settings.select(*keep_columns, F.inline(F.array(*rows)))


def write_upload_table(
    lines: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write a run of any size with the template captions as column names. Part files preserve the row order."""
    upload_df = lines.select(*template_columns()).toDF(*CAPTIONS.values())
    upload_df.write.save(
        path, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
    )


def lay_out_files(
    lines: DataFrame,
    keep_columns: Sequence[str] = (),
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Partition lines by file, sort them and add ``LAYOUT_COLUMNS``. ``file`` holds the totals on each first line.

    Args:
        lines: voucher lines with ``upload_name``, the file's relative path without its extension.
            Each file holds consecutive serial numbers from one run, and the caller must limit its size.
        keep_columns: columns that are constant within a file, to include in the manifest.
        partitioned_by: per-file constant columns that ``lines`` is already partitioned by, to avoid a shuffle.
    """
    ordered_window = Window.partitionBy(*partitioned_by, "upload_name").orderBy(
        "serial_no", "line_no"
    )
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    serial_no = F.col("serial_no")
    amount = F.col("amount")
    first_serial_no = F.min(serial_no).over(file_window)
    line_in_file = F.row_number().over(ordered_window)
    text_columns = [
        source
        for name, source in _resolve_source_columns(lines.columns).items()
        if name not in NUMERIC_TYPES
    ]
    file_metadata = F.struct(
        *keep_columns,
        "upload_name",
        first_serial_no.alias("first_serial_no"),
        F.max(serial_no).over(file_window).alias("last_serial_no"),
        F.count("*").over(file_window).alias("line_count"),
        F.sum(F.when(F.col("posting_key") == CREDIT_KEY, amount))
        .over(file_window)
        .cast(MONEY_SUM_TYPE)
        .alias("credit_total"),
        F.sum(amount).over(file_window).cast(MONEY_SUM_TYPE).alias("control_total"),
        F.sum(F.octet_length(F.concat_ws("", *text_columns)))
        .over(file_window)
        .alias("text_bytes"),
    )
    spacers_before = serial_no - first_serial_no
    return lines.withColumns(
        {
            "file": F.when(line_in_file == 1, file_metadata),
            "sheet_row": HEADER_ROW_COUNT + line_in_file + spacers_before,
            "follows_spacer": F.coalesce(
                F.lag(serial_no).over(ordered_window) != serial_no, F.lit(False)
            ),
        }
    )


def write_upload_files(
    layout_df: DataFrame, output_dir: str, file_format: str, label_style: str
) -> DataFrame:
    """Return the file manifest. Evaluating it writes the files, so save the result instead of re-evaluating it.

    Args:
        layout_df: voucher lines with their settings, as returned by ``lay_out_files``.
        output_dir: an absolute path or URI that every executor can write to.
    """
    upload_format = UPLOAD_FORMATS[file_format]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_header = lru_cache(partial(_encode_header, upload_format, label_style))
        for first_line, chunks in groupby(
            _iter_encoded_chunks(batches, upload_format), itemgetter(0)
        ):
            [values] = first_line.to_pylist()
            path = f"{output_dir}/{values['file']['upload_name']}.{file_format}"
            header = get_header(*map(values.get, SETTING_COLUMNS))
            _write_file(
                path, upload_format, header, values["file"], map(itemgetter(1), chunks)
            )
            yield pa.RecordBatch.from_struct_array(first_line["file"])

    projected_df = layout_df.select(
        *LAYOUT_COLUMNS,
        *dict.fromkeys(_resolve_source_columns(layout_df.columns).values()),
    )
    path = F.concat(F.lit(f"{output_dir}/"), "upload_name", F.lit(f".{file_format}"))
    return (
        projected_df.mapInArrow(write_partition, projected_df.schema["file"].dataType)
        .withColumn("path", path)
        .drop("text_bytes")
    )


def write_empty_upload(output_path: str, file_format: str) -> None:
    """Write an upload with captions and a control total but no vouchers."""
    upload_format = UPLOAD_FORMATS[file_format]
    header = upload_format.spacer * (HEADER_ROW_COUNT - 1) + upload_format.row(
        CAPTIONS, HEADER_ROW_COUNT
    )
    rows = (
        header
        + upload_format.spacer
        + upload_format.control_row(Decimal("0.00"), HEADER_ROW_COUNT + 2)
    )
    _write_atomically(
        output_path, upload_format, [rows.encode()], line_count=0, text_bytes=0
    )


def _resolve_source_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map template columns to source columns, preferring a column of the same name, as found in edited uploads."""
    return SOURCE_COLUMN_MAP | {name: name for name in CAPTIONS if name in columns}


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch], upload_format: UploadFormat
) -> Iterator[tuple[pa.RecordBatch, memoryview]]:
    """Yield chunks of encoded rows as zero-copy views of Arrow buffers, each paired with its file's first line."""
    first_line = None
    for batch in batches:
        is_file_start = batch["file"].is_valid()
        cells = {
            name: batch[source]
            for name, source in _resolve_source_columns(batch.column_names).items()
        }
        encoded_rows = concat(
            pc.if_else(batch["follows_spacer"], upload_format.spacer, "").cast(
                pa.large_string()
            ),
            upload_format.row(cells, batch["sheet_row"]),
        )
        _, offset_buffer, text_buffer = encoded_rows.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)
        file_starts = set(pc.indices_nonzero(is_file_start).to_pylist())
        for start, end in pairwise(sorted({0, *file_starts, len(batch)})):
            first_line = batch.slice(start, 1) if start in file_starts else first_line
            yield first_line, memoryview(text_buffer)[offsets[start] : offsets[end]]


def _encode_header(
    upload_format: UploadFormat, label_style: str, *values: str | int | None
) -> bytes:
    """Encode the header rows for the given ``SETTING_COLUMNS`` values, which many files share."""
    settings = {
        name: "" if value is None else value
        for name, value in zip(SETTING_COLUMNS, values)
    }
    rows = enumerate(build_header_cells(label_style, settings), 1)
    return "".join(
        upload_format.row(cells, sheet_row) for sheet_row, cells in rows
    ).encode()


def _write_file(
    output_path: str,
    upload_format: UploadFormat,
    header: bytes,
    metadata: dict,
    chunks: Iterator[memoryview],
) -> None:
    last_row = count_upload_rows(
        metadata["line_count"],
        metadata["last_serial_no"] - metadata["first_serial_no"] + 1,
    )
    footer = upload_format.spacer + upload_format.control_row(
        metadata["control_total"], last_row
    )
    rows = chain([header], chunks, [footer.encode()])
    _write_atomically(
        output_path, upload_format, rows, metadata["line_count"], metadata["text_bytes"]
    )


def _write_atomically(
    output_path: str,
    upload_format: UploadFormat,
    rows: Iterable[bytes],
    line_count: int,
    text_bytes: int,
) -> None:
    """Write to a hidden temporary file and rename it, so a failed or retried task never leaves a partial upload."""
    fs, path = resolve_arrow_path(output_path)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        upload_format.write(stream, rows, line_count, text_bytes)
    fs.move(temp_path, path)
