"""Tests that each named query with reference SQL returns the same rows as that SQL does in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerloom.plans.catalog import Query, named_queries
from tests.support.tables import assert_matches_sql


def sql_beside(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("query", list(filter(sql_beside, named_queries().values())))
def test_query_matches_reference_sql(spark, data_dir, awkward_dir, query):
    row_count = assert_matches_sql(query(spark, data_dir), data_dir, sql_beside(query))
    assert (
        row_count or data_dir != awkward_dir
    ), "the awkward tables should give every query something to find"
