"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftally.queries import (
    accuracy,
    cleaning,
    exports,
    features,
    models,
    quotes,
    streams,
)
from rooftally.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (cleaning, exports, features, models, accuracy, quotes, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a data directory and write the result to `output` if given."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query '{name}'. Choose from: {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return write_table(result_df, output) if output else result_df
