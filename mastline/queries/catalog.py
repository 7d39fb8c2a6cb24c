"""Registry of built-in queries, looked up and run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mastline.queries import (
    carrying,
    fleet,
    height,
    ingestion,
    learning,
    live,
    load,
    safety,
)
from mastline.sources.outputs import save_table

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingestion, height, carrying, load, safety, fleet, learning, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables, optionally saving the result to ``<output>/<query>``."""
    if query not in QUERIES:
        raise ValueError(
            f"there is no query {query!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[query](spark, data_dir)
    return save_table(result, output, query) if output else result
