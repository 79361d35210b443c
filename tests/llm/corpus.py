"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = tuple(
    "doc key size score kept spans words hash host shard vector rank part block count copies quality dropped target "
    "tilt node blob_id path start end kind value stratum".split()
)

# (doc_id, text) rows that every operator must handle: nulls, blanks, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = (
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, "twice the very same row here"),
    (9004, "twice the very same row here"),
    (9005, "one id with a first text"),
    (9005, "\U0001f600 the same id, ÀÉ \x00 another text"),
    (None, "a row without any id at all"),
    (None, None),
)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], schema: str
) -> str:
    pq.write_table(to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (doc_id, text, lang, source) rows, adding columns that collide with internal names."""
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def assert_columns_pass_through(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    for row in (
        result.select(
            F.length("text").eqNullSafe(F.col("n_chars")), *CONFLICTING_COLUMNS
        )
        .distinct()
        .collect()
    ):
        assert tuple(row) == (True, *["mine"] * len(CONFLICTING_COLUMNS))


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def words(
    rng: Random, count: int, syllables: str = "ka lo mi ne su ra to vi"
) -> list[str]:
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(
    rng: Random, sentence_count: int, syllables: str = "ka lo mi ne su ra to vi"
) -> str:
    sentences = (
        words(rng, rng.randint(6, 14), syllables) for _ in range(sentence_count)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)
