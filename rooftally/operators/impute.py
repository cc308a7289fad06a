"""Hierarchical median imputation, falling back to progressively coarser groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.lookup import SizedTable, attach, store_with_size
from rooftally.operators.quantiles import with_median
from rooftally.schema import DISTRICT, SEGMENT_COLUMNS

# Grouping keys by level name, ordered from the finest level to the whole table.
IMPUTATION_LEVELS = {"group": SEGMENT_COLUMNS, "district": (DISTRICT,), "table": ()}
SOURCE_GIVEN = "given"


def source_column_name(column: str) -> str:
    """Return the name of the column that records the source of an imputed column's values."""
    return f"{column}_source"


def impute_median_cascade(
    frame: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, Sequence[str]] = IMPUTATION_LEVELS,
) -> DataFrame:
    """Impute each column's nulls with the median of the first level that has one.

    Each level's median includes values imputed by earlier levels. `<column>_source` is "given" or
    the level name. The first level's keys must be non-null and include the keys of all others.

    All nulls in a group get the same value, so the cascade runs on a histogram that represents
    them as one weighted row. The input rows are scanned twice and are not shuffled.
    """
    keys = list(next(iter(levels.values())))
    histogram = store_with_size(
        frame.select(*keys, *(F.col(name).cast("double") for name in columns))
        .unpivot(keys, None, "column_name", "value")
        .groupBy("column_name", *keys, "value")
        .agg(F.count("*").alias("row_count"))
    )
    fill_values = _compute_fill_values(histogram, levels)
    for name in columns:
        column_fills = fill_values.frame.filter(F.col("column_name") == name)
        lookup_df = column_fills.select(
            *keys, F.col("value").alias("_fill"), F.col("source").alias("_level")
        )
        source = F.when(F.isnotnull(name), SOURCE_GIVEN).otherwise(F.col("_level"))
        frame = (
            attach(frame, fill_values.covering(lookup_df), keys)
            .withColumns(
                {name: F.coalesce(name, "_fill"), source_column_name(name): source}
            )
            .drop("_fill", "_level")
        )
    return frame


def _compute_fill_values(
    histogram: SizedTable, levels: Mapping[str, Sequence[str]]
) -> SizedTable:
    """Return the histogram's null rows with their imputed `value` and its `source`."""
    df = histogram.frame.withColumn(
        "source", F.when(F.isnotnull("value"), SOURCE_GIVEN)
    )
    weight = F.expr("IF(value IS NULL, 0, row_count)")
    for level, keys in levels.items():
        source = F.coalesce("source", F.when(F.isnotnull("median"), level))
        df = (
            with_median(
                histogram.covering(df.withColumn("weight", weight)),
                ["column_name", *keys],
            )
            .withColumns({"value": F.coalesce("value", "median"), "source": source})
            .drop("median")
        )
    return store_with_size(df.filter(F.col("source") != SOURCE_GIVEN))
