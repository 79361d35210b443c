"""Row numbers, running totals and lag over groups of any size.

A plain window puts each group in one task, which fails for a standing invoice or a single global
sequence. Here rows are partitioned into *slices* of roughly equal size and each slice is windowed
independently. If every group fits in a slice, hash partitioning keeps groups whole. Otherwise rows
are range-partitioned regardless of group boundaries, and a group that spans slices receives a *carry*:
its partial aggregate from the preceding slices. Only one group can cross each slice boundary, so
carries are few and safe to broadcast. Either way the rows themselves are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.session import task_count

SLICE = "slice_no"

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 65_536
# Hash partitioning by group is only balanced if each slice holds several groups.
_GROUPS_PER_SLICE = 4
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class SlicedRows:
    """Rows tagged with their slice number in the ``SLICE`` column but not yet shuffled."""

    rows: DataFrame
    group_by: Sequence[str]
    slices: int
    cuts_groups: bool

    def shuffled(self, compute_carries: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Repartition by slice and join the carries, of which there are at most two per slice."""
        repartitioned = self.rows.repartitionById(self.slices, SLICE)
        if not self.cuts_groups:
            return repartitioned
        return repartitioned.join(
            F.broadcast(compute_carries(self.rows)), [SLICE, *self.group_by], "left"
        )

    def carry(self, name: str) -> Column:
        """Return a column of the joined carries; null for a group contained in a single slice."""
        return F.col(name) if self.cuts_groups else F.lit(None)


def assign_range_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    superset: DataFrame | int | None = None,
) -> SlicedRows:
    """Assign rows to evenly sized slices. ``order_by`` should uniquely identify a row within its non-null group.

    Range boundaries are sampled but embedded in the plan as literals. A row's slice is then a pure
    function of its key: task retries are deterministic, and the sample affects only load balancing,
    never the result.

    Args:
        rows: scanned several times, so pass a table or a materialized DataFrame rather than an expensive plan.
        superset: the unfiltered rows, if those are cheaper to count, or their row count if there is one group.
    """
    row_count, max_group_size = _count_total_and_largest_group(
        rows if superset is None else superset, group_by
    )
    num_slices = min(
        task_count(rows.sparkSession, row_count, MIN_SLICE_ROWS), MAX_SLICES
    )
    if max_group_size <= max(
        MIN_SLICE_ROWS, row_count / (num_slices * _GROUPS_PER_SLICE)
    ):
        slice_no = F.pmod(F.hash(*(group_by or order_by)), F.lit(num_slices))
        return SlicedRows(
            rows.withColumn(SLICE, slice_no), group_by, num_slices, cuts_groups=False
        )

    keys = rows.select(*group_by, *order_by)
    key_type = keys.schema.simpleString()
    bounds = _sample_slice_boundaries(keys, row_count, num_slices)
    sliced = rows.withColumns(
        {"slice_key": F.struct(*keys.columns).cast(key_type), SLICE: F.lit(0)}
    )
    # Binary search over the boundaries: compare with the median, then the lower or upper quartile, and so on.
    for level in reversed(range((num_slices - 1).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[2**level :: 2 ** (level + 1)])}]"),
            f"array<{key_type}>",
        )
        is_upper_half = F.when(F.col("slice_key") >= F.get(pivots, SLICE), 1).otherwise(
            0
        )
        sliced = sliced.withColumn(SLICE, F.shiftleft(SLICE, 1) + is_upper_half)
    return SlicedRows(sliced.drop("slice_key"), group_by, num_slices, cuts_groups=True)


def _count_total_and_largest_group(
    rows: DataFrame | int, group_by: Sequence[str]
) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    if isinstance(rows, int):
        return rows, rows
    row_count, max_group_size = (
        rows.groupBy(*group_by).count().agg(F.sum("count"), F.max("count")).first()
    )
    return row_count or 0, max_group_size or 0


def _sample_slice_boundaries(
    keys: DataFrame, row_count: int, num_slices: int
) -> list[str]:
    """Return each slice's lower bound as JSON, estimated from a size-limited sample that may be empty."""
    fraction = min(1.0, min(_SAMPLES_PER_SLICE * num_slices, _MAX_SAMPLES) / row_count)
    sample = keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
    )
    sql = f"transform(sequence(0, {num_slices - 1}), n -> to_json(get(sample, int(n / {num_slices} * size(sample)))))"
    return sample.select(F.array_compact(F.expr(sql))).first()[0]


def preceding_slices_window(group_by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slices. Expects one row per slice and group, so groups are small."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over the preceding rows in the same group and slice."""
    return (
        Window.partitionBy(SLICE, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_carry(carry: Column, local: Column) -> Column:
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


def _aggregate_preceding_rows(
    sliced: SlicedRows,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    group_by = sliced.group_by

    def compute_carries(rows: DataFrame) -> DataFrame:
        slice_window = preceding_slices_window(group_by)
        carry = F.struct(
            *[aggregate(F.col(name)).over(slice_window).alias(name) for name in values]
        )
        return (
            rows.groupBy(SLICE, *group_by)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(
                SLICE,
                *group_by,
                F.when(F.count("*").over(slice_window) > 0, carry).alias("carry"),
            )
            .filter(F.isnotnull("carry"))
        )

    row_window = preceding_rows_window(group_by, order_by)
    running_aggregates = {
        name: merge(sliced.carry(f"carry.{name}"), aggregate(value).over(row_window))
        for name, value in values.items()
    }
    input_columns = [name for name in sliced.rows.columns if name != SLICE]
    return (
        sliced.shuffled(compute_carries)
        .withColumns(running_aggregates)
        .select(*input_columns, *values)
    )


def with_prefix_sums(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its exclusive prefix sum within the group, starting at 0."""
    return _aggregate_preceding_rows(
        assign_range_slices(rows, group_by, order_by),
        order_by,
        values,
        F.sum,
        add_carry,
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    start: int = 1,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers, per group or globally. See ``assign_range_slices`` for ``superset``."""
    sliced = assign_range_slices(rows, group_by, order_by, superset)
    numbered = _aggregate_preceding_rows(
        sliced, order_by, {name: F.lit(1)}, F.sum, add_carry
    )
    return numbered.withColumn(name, F.col(name) + start)


def with_previous_row(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: the preceding row's ``order_by`` and ``also`` columns, or null for a group's first row."""
    values = {"previous": F.struct(*order_by, *also)}
    return _aggregate_preceding_rows(
        assign_range_slices(rows, group_by, order_by),
        order_by,
        values,
        F.max,
        F.greatest,
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the highest-version row per key. Partial aggregation before the shuffle handles hot keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    count: int,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the column ``name``.

    Spark applies the group limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(F.col(name) <= count)
