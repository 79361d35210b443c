"""Sketches for approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets give a standard error below 1%, so estimates are within 5% with very high probability.
_LOG2_BUCKETS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch that stays compact at low cardinality."""
    return F.hll_sketch_agg(values, _LOG2_BUCKETS)
