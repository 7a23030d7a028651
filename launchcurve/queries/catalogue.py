"""Registry that lets the CLI look up queries by name."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from launchcurve.errors import JobError
from launchcurve.queries import (
    chart,
    collection,
    features,
    forecasts,
    streams,
    training,
    tuning,
)
from launchcurve.sources.tables import save_and_reload_table

QUERIES = {
    name: function
    for module in (collection, chart, features, forecasts, tuning, training, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Run the named query on a directory of tables and save the result as a table with the same name."""
    if name not in QUERIES:
        raise JobError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return save_and_reload_table(
        QUERIES[name](spark, data_dir), output, name, table_format
    )
