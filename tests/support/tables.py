"""Helpers for converting and comparing rows across Python, Parquet, Spark and DuckDB."""

import datetime
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import SCHEMAS


def utc(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet part file to each of the named tables in ``folder``."""
    for table_name, rows in tables.items():
        (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, rows),
            folder / f"{table_name}.parquet" / f"part-{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows match ``expected`` on the columns of ``df``, ignoring row order."""

    def count_occurrences(rows: Iterable[dict]) -> Counter:
        values = ([row[name] for name in columns] for row in rows)
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in values
        )

    columns = df.columns
    actual_counts = count_occurrences(df.toArrow().to_pylist())
    expected_counts = count_occurrences(expected)
    assert expected_counts, "nothing is expected, so the comparison proves nothing"
    assert (
        actual_counts == expected_counts
    ), f"surplus: {list(actual_counts - expected_counts)[:3]}, lacking: {list(expected_counts - actual_counts)[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names and rows match the query (any row order, counting duplicates). Return the row count."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as conn:
        conn.register("found", actual)
        conn.execute(f"CREATE TABLE wanted AS {sql}")
        assert conn.table("wanted").columns == df.columns
        extra_rows = conn.execute("FROM found EXCEPT ALL FROM wanted").fetchall()
        missing_rows = conn.execute("FROM wanted EXCEPT ALL FROM found").fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows[:3]}, lacking: {missing_rows[:3]}"
    return actual.num_rows
