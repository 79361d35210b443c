"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import billing, files, mapping, runs, sheets, streams, uploads

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (runs, files, sheets, mapping, billing, uploads, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
