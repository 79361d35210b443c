"""Test that the exact corpus queries return the same rows as their SQL equivalents in DuckDB."""

import duckdb
import pytest

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import sort_nulls_first
from tests.support.tables import collect_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.line_dedup,
        queries.near_duplicates,
        queries.exact_top_k,
    ],
)
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        assert (result_df.columns, collect_sorted_tuples(result_df)) == (
            expected.columns,
            sort_nulls_first(expected.fetchall()),
        )
