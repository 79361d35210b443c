"""Compare sheet headers to catalog layouts, detect schema drift and cluster similar layouts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNT_POSITIONS, FIELD_POSITIONS, FIELDS
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import ascii_lower
from ledgerloom.operators.components import label_groups
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import with_previous_row
from ledgerloom.operators.sheets import index_sheets_with_header, headers
from ledgerloom.operators.similarity import find_similarity_edges
from ledgerloom.session import materialize

FAMILY_SIMILARITY_THRESHOLD = Fraction(95, 100)


def _normalize_header() -> Column:
    """Lowercase a header's captions and drop trailing empty ones."""
    length = F.array_max(
        F.transform("captions", lambda caption, index: F.when(caption != "", index + 1))
    )
    return F.transform(
        F.slice("captions", 1, F.coalesce(length, F.lit(0))), ascii_lower
    )


def catalog_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per distinct layout, identified by its lowest workbook id, with workbook and row counts."""
    return (
        index_sheets_with_header(sheet_rows)
        .groupBy(_normalize_header().alias("captions"))
        .agg(
            F.min("workbook_id").alias("layout_id"),
            F.count("*").alias("workbook_count"),
            F.sum("data_rows").alias("data_rows"),
        )
        .select("layout_id", "captions", "workbook_count", "data_rows")
    )


def detect_schema_drift(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the columns whose caption changed since the previous workbook with a header in the same folder.

    ``is_read`` flags the positions read by a standard run, where a change is breaking.
    """
    captions = headers(sheet_rows).select("workbook_id", "captions")
    deliveries = workbooks.select("workbook_id", "folder", "received_at").join(
        captions, "workbook_id", "semi"
    )
    with_previous = with_previous_row(
        materialize(deliveries), ["folder"], ["received_at", "workbook_id"]
    )

    def pair_captions(old: Column, new: Column) -> Column:
        return F.struct(
            F.coalesce(old, F.lit("")).alias("old"),
            F.coalesce(new, F.lit("")).alias("new"),
        )

    old = F.col("caption.old")
    new = F.col("caption.new")
    change_conditions = {
        "removed": new == "",
        "moved": F.array_contains("old_captions", new),
        "added": old == "",
    }
    return (
        with_previous.select(
            "workbook_id", F.col("previous.workbook_id").alias("previous_workbook_id")
        )
        .join(
            captions.toDF("previous_workbook_id", "old_captions"),
            "previous_workbook_id",
        )
        .join(captions, "workbook_id")
        .select(
            "*",
            F.posexplode(F.zip_with("old_captions", "captions", pair_captions)).alias(
                "column_no", "caption"
            ),
        )
        .filter(old != new)
        .select(
            "workbook_id",
            "column_no",
            "previous_workbook_id",
            old.alias("old_caption"),
            new.alias("new_caption"),
            first_matching_label(change_conditions, "renamed").alias("change_kind"),
            F.col("column_no")
            .isin(*FIELD_POSITIONS.values(), *AMOUNT_POSITIONS.values())
            .alias("is_read"),
        )
    )


def cluster_layout_families(
    sheet_rows: DataFrame, threshold: Fraction = FAMILY_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster workbooks that have a header into families, the connected components of the header similarity graph.

    Headers are compared as sets of (position, caption). Identical layouts are deduplicated before comparison.
    """
    positional_tokens = F.transform(
        "captions",
        lambda caption, index: F.when(
            caption != "", F.concat_ws(":", index, ascii_lower(caption))
        ),
    )
    sheets = materialize(
        headers(sheet_rows).select(
            "workbook_id", F.array_compact(positional_tokens).alias("tokens")
        )
    )
    layouts = materialize(
        sheets.filter(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.min("workbook_id").alias("set_id"), F.count("*").alias("workbooks"))
    )
    members = skew_safe_join(
        sheets, layouts, ["tokens"], "workbooks", ["workbook_id"], "left"
    )
    members = materialize(
        members.select("workbook_id", F.coalesce("set_id", "workbook_id").alias("node"))
    )
    families = label_groups(
        members, find_similarity_edges(layouts, threshold), "workbook_id"
    )
    return families.select("workbook_id", "group_id", "group_size").toDF(
        "workbook_id", "family_id", "family_size"
    )


def propose_mappings(sheet_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Propose field positions for unlabelled workbooks from manually confirmed mappings in the same family.

    Column positions vary within a family, so a confirmation applies only to headers with the same caption
    at the same position. The most frequently confirmed position is selected; ties go to the leftmost.
    """
    join_keys = ["family_id", "column_no", "caption"]
    families = materialize(cluster_layout_families(sheet_rows))
    columns = (
        headers(sheet_rows)
        .join(families, "workbook_id")
        .select(
            *families.columns,
            F.posexplode(F.transform("captions", ascii_lower)).alias(
                "column_no", "caption"
            )
        )
        .filter(F.col("caption") != "")
    )
    confirmation_counts = (
        columns.join(
            labels.filter(F.col("field_name").isin(*FIELDS)),
            ["workbook_id", "column_no"],
        )
        .groupBy(*join_keys, "field_name", "family_size")
        .agg(F.count("*").alias("confirmations"))
    )
    unlabelled_columns = columns.join(labels, "workbook_id", "anti").drop("family_size")
    best_position = F.max_by(
        "column_no", F.struct("confirmations", -F.col("column_no"))
    )
    return (
        skew_safe_join(
            unlabelled_columns,
            confirmation_counts,
            join_keys,
            "family_size",
            ["workbook_id"],
        )
        .groupBy("workbook_id", "field_name", "family_id")
        .agg(
            best_position.alias("column_no"),
            F.max("confirmations").alias("confirmations"),
        )
    )
