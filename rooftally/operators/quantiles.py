"""Exact quantiles for groups of any size.

Spark's exact percentile collects all distinct values of a group in one buffer. This module first
counts rows per group and value, which allows map-side aggregation and distributes large groups
across the cluster. Running totals over that histogram then locate each requested rank.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.lookup import SizedTable, attach, store_with_size
from rooftally.operators.ranks import running_totals
from rooftally.operators.reshape import alias_columns


def histogram(frame: DataFrame, keys: Sequence[str], column: str) -> SizedTable:
    """Return the frequency (`weight`) of each distinct non-null `value` of a column, per group."""
    return store_with_size(
        frame.filter(F.isnotnull(column))
        .groupBy(*keys, F.col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("weight"))
    )


def column_histogram(frame: DataFrame, columns: Sequence[str]) -> SizedTable:
    """Build histograms for several columns in one scan, grouped by `column_name`."""
    unpivoted = frame.unpivot([], list(columns), "column_name", "value")
    return histogram(unpivoted, ["column_name"], "value")


def interpolated(probability: float) -> str:
    """Return SQL for the zero-based position p * (n - 1). Fractional positions are interpolated."""
    return f"({float(probability)}D * (total - 1))"


def discrete(probability: float) -> str:
    """Return SQL for the position of rank ceil(p * n), using integers to avoid rounding errors."""
    ratio = Fraction(str(probability))
    return f"((total * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator} - 1)"


def _value_at(position: str, over_clause: str = "") -> Column:
    """Return the value at a position in a cumulative histogram, as an aggregate or over a window."""
    lower = f"min(IF(upto > floor({position}), value, NULL)) {over_clause}"
    upper = f"min(IF(upto > ceil({position}), value, NULL)) {over_clause}"
    frac = f"({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {frac}) + {upper} * {frac})"
    )


def exact_quantiles(
    counts: SizedTable,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    method: Callable[[float], str] = interpolated,
) -> DataFrame:
    """Return one row per histogram group, with `value_count` and a column per named quantile."""
    quantiles = {name: _value_at(method(p)) for name, p in probabilities.items()}
    return (
        running_totals(counts, keys, "value", F.col("weight"))
        .groupBy(*keys, "total")
        .agg(*alias_columns(quantiles))
        .withColumnRenamed("total", "value_count")
    )


def with_median(counts: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Add the group's `median` to each histogram row."""
    if not counts.fits_one_task:
        medians = exact_quantiles(counts, keys, {"median": 0.5}).drop("value_count")
        return attach(counts.frame, store_with_size(medians), keys)
    partition_cols = ", ".join(f"`{key}`" for key in keys)
    median = _value_at(interpolated(0.5), f"OVER (PARTITION BY {partition_cols})")
    cumulative = running_totals(counts, keys, "value", F.col("weight"))
    return cumulative.withColumn("median", median).drop("upto", "total")


def approximate_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass, with a rank error below `rank_error` * n."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), math.ceil(2 / rank_error)
    )
    return (
        frame.groupBy(*keys)
        .agg(F.count(column).alias("value_count"), estimates.alias("quantiles"))
        .select(
            *keys,
            "value_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )
