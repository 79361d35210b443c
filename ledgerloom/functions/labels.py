"""Helpers for labeling rows by the conditions they match."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default)
    )


def explode_matching_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's label in ``label_col``."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return (
        df.withColumn(label_col, labels)
        .withColumn(label_col, F.explode_outer(label_col))
        .filter(F.isnotnull(label_col))
    )
