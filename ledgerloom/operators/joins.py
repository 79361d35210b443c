"""Join per-group aggregates back to their rows when the join keys are skewed.

Adaptive query execution cannot split a skewed join whose other side comes directly from an
aggregation, which is the common case here: a sheet's width, an invoice's first code, a
center's median. These joins therefore salt the keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerloom.session import materialize, materialize_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 100_000
MAX_SALTS = 16_384
MAX_HOT_KEYS = 10_000


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    group_rows: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup``, which has one or a few rows per key.

    The lookup table is materialized and broadcast if it is small enough. Otherwise hot keys are
    salted and only their lookup rows are replicated; a group that is not among the
    ``MAX_HOT_KEYS`` largest holds too small a share of the rows to cause skew.

    Args:
        group_rows: the column of ``lookup`` with the approximate row count for each key.
        salt_by: columns of ``rows`` hashed to compute the salt; they should distinguish rows within a group.
        how: 'inner' or 'left'.
    """
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(join_keys), how)

    num_salts = F.greatest(
        F.lit(1),
        F.least(F.ceil(F.zeroifnull(group_rows) / ROWS_PER_SALT), F.lit(MAX_SALTS)),
    )
    hot_keys = (
        lookup.filter(num_salts > 1)
        .groupBy(*join_keys)
        .agg(F.max(num_salts).alias("salts"))
        .orderBy(F.desc("salts"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(materialize(hot_keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(join_keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    replicas = F.coalesce("salts", F.lit(1))
    return (
        add_salt(rows, F.pmod(F.xxhash64(*salt_by), replicas))
        .join(
            add_salt(lookup, F.explode(F.sequence(F.lit(0), replicas - 1))).hint(
                "merge"
            ),
            [*join_keys, "salt"],
            how,
        )
        .drop("salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if small enough to avoid a shuffle; otherwise hint a sort-merge join."""
    df, can_broadcast = _materialize_and_check_size(df)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``df`` and whether it is small enough to broadcast."""

    def estimate_variable_bytes(field: StructField) -> Column | int:
        is_variable_length = isinstance(
            field.dataType, (StringType, ArrayType, StructType)
        )
        return (
            F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
            if is_variable_length
            else 0
        )

    row_bytes = sum(
        map(estimate_variable_bytes, df.schema), F.lit(8 * (len(df.columns) + 1))
    )
    materialized, metrics = materialize_with_metrics(
        df, F.sum(row_bytes).alias("bytes")
    )
    return materialized, (metrics["bytes"] or 0) <= BROADCAST_BYTES
