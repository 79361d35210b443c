"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import (
    SLICE,
    add_carry,
    preceding_rows_window,
    preceding_slices_window,
    assign_range_slices,
)
from ledgerloom.session import materialize

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def lower_medians(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``group_rows``) and lower ``median``. Keys and values must be non-null.

    Spark's exact percentile holds all of a group's values in one task. This instead counts rows per
    distinct value and selects the value at which the cumulative count reaches half the group size.
    """
    total = F.sum("count")

    def compute_carries(counts: DataFrame) -> DataFrame:
        slice_window = preceding_slices_window(group_by)
        return (
            counts.groupBy(SLICE, *group_by)
            .agg(total.alias("count"))
            .select(
                SLICE,
                *group_by,
                total.over(slice_window).alias("rows_earlier"),
                (
                    total.over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
                    - F.col("count")
                ).alias("rows_elsewhere"),
            )
            .filter(F.col("rows_elsewhere") > 0)
        )

    sliced = assign_range_slices(
        materialize(rows.groupBy(*group_by, value_col).count()), group_by, [value_col]
    )
    window = preceding_rows_window(group_by, [value_col])
    ranked = sliced.shuffled(compute_carries).withColumns(
        {
            "below": add_carry(sliced.carry("rows_earlier"), total.over(window)),
            "group_rows": add_carry(
                sliced.carry("rows_elsewhere"),
                total.over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            ),
        }
    )
    median_rank = F.ceil(F.col("group_rows") / 2)
    is_median = median_rank.between(F.col("below") + 1, F.col("below") + F.col("count"))
    return ranked.filter(is_median).select(
        *group_by, "group_rows", F.col(value_col).alias("median")
    )
