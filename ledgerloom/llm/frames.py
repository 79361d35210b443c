"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir

FILTER_WORDS = 2**20


class BloomSplit(NamedTuple):
    """All input rows, split into possible matches and definite non-matches. Rows with equal keys stay together."""

    perhaps_listed: DataFrame
    unlisted: DataFrame


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work directory and read it back.

    The result survives executor loss. The planner knows its size, so a join broadcasts it only below the session's
    threshold. Otherwise both sides are plain shuffles, which lets adaptive query execution split skewed keys.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, column: str
) -> BloomSplit:
    """Split ``rows``, without shuffling them, by whether their ``column`` value may be present in ``lookup_df``.

    The filter has at most ``FILTER_WORDS`` 64-bit words, so it is always safe to broadcast. Beyond roughly ten
    million lookup values, only the false positive rate suffers. ``lookup_df`` itself is never broadcast.
    """
    key_hash = F.xxhash64(column)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bloom_filter = F.broadcast(
        lookup_df.groupBy(word_index.alias("word_no")).agg(bits.alias("bits"))
    )
    is_bit_set = (word_index == F.col("word_no")) & (F.getbit("bits", bit_index) == 1)
    return BloomSplit(
        rows.join(bloom_filter, is_bit_set, "semi"),
        rows.join(bloom_filter, is_bit_set, "anti"),
    )


def apply_bloom_filter(rows: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Drop most ``rows`` whose ``column`` value is absent from ``lookup_df`` to reduce the shuffle in a later join."""
    return split_by_bloom_filter(rows, lookup_df, column).perhaps_listed.hint("merge")


def row_key() -> Column:
    """Build the ``key`` column from the document id and a text hash, to distinguish rows with duplicate or null ids."""
    # Cast to the type the key has when read from Parquet. Mismatched join key types would add another shuffle.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id bigint, text_hash bigint>")
        .alias("key")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc, key)``, nesting each row in a struct to avoid name collisions with an operator's columns."""
    return docs.select(F.struct("*").alias("doc"), row_key())


def unpack_documents(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing its text with ``text`` and recomputing ``n_chars`` if present."""
    docs = rows.select(F.inline(F.array(F.col("doc").withField("text", text))))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value strictly between 0 and 1 that is deterministic across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(
    rows: DataFrame, limit: int, key_columns: Sequence[str]
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key_columns``. Only about twice that many reach any single task."""
    rows = staged(rows, "examples")
    sample_score = uniform(*key_columns)
    return (
        rows.filter(sample_score * rows.count() < 2 * limit)
        .orderBy(sample_score, *rows.columns)
        .limit(limit)
    )


def constant_table(spark: SparkSession, rows: Sequence[dict], fields: str) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so executors need no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))
    )
