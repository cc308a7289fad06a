"""Outlier filters based on fixed ranges, per-group IQR fences and table-wide quantile fences."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import is_within_bounds
from rooftally.operators.lookup import SizedTable, attach, store_with_size
from rooftally.operators.quantiles import (
    approximate_quantiles,
    column_histogram,
    discrete,
    exact_quantiles,
    histogram,
)
from rooftally.operators.reshape import explode_rows, add_missing_names
from rooftally.settings import Bounds, GroupFence, TableFence

QUARTILES = {"q1": 0.25, "q3": 0.75}


def in_ranges(ranges: Mapping[str, Bounds]) -> Column:
    """Return a predicate that every column in `ranges` is non-null and within its bounds."""
    return reduce(
        operator.and_,
        (is_within_bounds(F.col(name), bounds) for name, bounds in ranges.items()),
    )


def filter_valid_ranges(frame: DataFrame, ranges: Mapping[str, Bounds]) -> DataFrame:
    """Keep the rows that satisfy `in_ranges`."""
    return frame.filter(in_ranges(ranges))


def drop_null_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any grouping key."""
    return frame.filter(reduce(operator.and_, (F.col(key).isNotNull() for key in keys)))


def _with_fences(
    quantiles: DataFrame, low_col: str, high_col: str, multiplier: float
) -> DataFrame:
    margin = multiplier * (F.col(high_col) - F.col(low_col))
    return quantiles.withColumns(
        {
            "lower_fence": F.col(low_col) - margin,
            "upper_fence": F.col(high_col) + margin,
        }
    )


def _quartile_fences(
    counts: SizedTable,
    keys: Sequence[str],
    fence: GroupFence,
    **extra_probabilities: float
) -> DataFrame:
    quantiles = exact_quantiles(counts, keys, {**QUARTILES, **extra_probabilities})
    fences = _with_fences(quantiles, "q1", "q3", fence.iqr_multiple)
    return fences.withColumn("fences_apply", F.col("value_count") >= fence.min_rows)


def _is_outside_bounds(
    value: Column, lower: Column, upper: Column, fence: GroupFence
) -> Column:
    return (value < lower - fence.tolerance) | (value > upper + fence.tolerance)


def _is_outside_fences(column: str, fence: GroupFence) -> Column:
    return _is_outside_bounds(
        F.col(column), F.col("lower_fence"), F.col("upper_fence"), fence
    )


def group_quartiles(
    frame: DataFrame, keys: Sequence[str], column: str, fence: GroupFence = GroupFence()
) -> DataFrame:
    """Return each group's size, exact quartiles, IQR fences and whether it meets `min_rows`."""
    counts = histogram(drop_null_keys(frame, keys), keys, column)
    quartiles = _quartile_fences(counts, keys, fence, median=0.5)
    return quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))


def approx_group_quartiles(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    fence: GroupFence = GroupFence(),
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute each group's size, approximate quartiles and IQR fences in a single pass."""
    quartiles = approximate_quantiles(
        drop_null_keys(frame, keys), keys, column, QUARTILES, rank_error
    )
    return _with_fences(quartiles, "q1", "q3", fence.iqr_multiple)


def mark_group_outliers(
    frame: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    column: str,
    fence: GroupFence = GroupFence(),
) -> DataFrame:
    """Add an `is_outlier` flag using per-group IQR fences computed from `reference`."""
    fences = group_quartiles(reference, keys, column, fence).filter("fences_apply")
    joined = attach(
        frame, store_with_size(fences.select(*keys, "lower_fence", "upper_fence")), keys
    )
    is_outlier = F.coalesce(_is_outside_fences(column, fence), F.lit(False))
    return joined.select(*frame.columns, is_outlier.alias("is_outlier"))


def filter_group_iqr(
    frame: DataFrame, keys: Sequence[str], column: str, fence: GroupFence = GroupFence()
) -> DataFrame:
    """Drop per-group IQR outliers and rows with a null key. Scans `frame` twice."""
    flagged = mark_group_outliers(
        drop_null_keys(frame, keys), frame, keys, column, fence
    )
    return flagged.filter(~F.col("is_outlier")).drop("is_outlier")


def trim_until_stable(
    frame: DataFrame, keys: Sequence[str], column: str, fence: GroupFence = GroupFence()
) -> DataFrame:
    """Iterate per-group IQR trimming to convergence and add `removed_in_round` to every row.

    Each iteration uses only the histogram, and only the groups that had outliers in the previous
    one. The input is scanned twice in total: to build the histogram and to label the rows.
    """
    frame = drop_null_keys(frame, keys)
    counts = remaining = histogram(frame, keys, column)
    iteration_fences = []
    while True:
        active_fences = store_with_size(
            _quartile_fences(remaining, keys, fence, least=0.0, greatest=1.0)
            .filter("fences_apply")
            .filter(
                _is_outside_fences("least", fence)
                | _is_outside_fences("greatest", fence)
            )
            .select(*keys, "lower_fence", "upper_fence", "least", "greatest")
        )
        iteration_fences.append(
            active_fences.frame.withColumn("pass_no", F.lit(len(iteration_fences)))
        )
        if active_fences.rows == 0:
            break
        remaining = counts.covering(
            attach(counts.frame, active_fences, keys)
            .filter(F.col("value").between(F.col("least"), F.col("greatest")))
            .filter(~_is_outside_fences("value", fence))
            .select(*counts.frame.columns)
        )

    sorted_fences = F.sort_array(
        F.collect_list(F.struct("pass_no", "lower_fence", "upper_fence"))
    )
    fence_history = (
        reduce(DataFrame.unionByName, iteration_fences)
        .groupBy(*keys)
        .agg(
            sorted_fences["lower_fence"].alias("lowers"),
            sorted_fences["upper_fence"].alias("uppers"),
        )
    )
    outlier_flags = F.zip_with(
        "lowers",
        "uppers",
        lambda lower, upper: _is_outside_bounds(F.col(column), lower, upper, fence),
    )
    removal_round = F.nullifzero(F.array_position(outlier_flags, True)).cast("int")
    joined = attach(frame, store_with_size(fence_history), keys)
    return joined.select(*frame.columns, removal_round.alias("removed_in_round"))


def table_fences(
    frame: DataFrame, columns: Sequence[str], fence: TableFence = TableFence()
) -> DataFrame:
    """Return each column's `value_count`, discrete `low` and `high` quantiles, and fences."""
    probabilities = {"low": fence.low, "high": fence.high}
    counts = column_histogram(frame, columns)
    quantiles = exact_quantiles(counts, ["column_name"], probabilities, discrete)
    all_quantiles = add_missing_names(quantiles, "column_name", columns).fillna(
        {"value_count": 0}
    )
    return _with_fences(all_quantiles, "low", "high", fence.margin)


def filter_quantile_fence(
    frame: DataFrame, columns: Sequence[str], fence: TableFence = TableFence()
) -> DataFrame:
    """Keep the rows within the table-wide fences of all the given columns.

    The fences, one pair per column, are inlined as literals to allow predicate pushdown.
    """
    fences = table_fences(frame, columns, fence).collect()
    ranges = {row.column_name: (row.lower_fence, row.upper_fence) for row in fences}
    return filter_valid_ranges(frame, ranges)


def approx_table_fences(
    frame: DataFrame,
    columns: Sequence[str],
    fence: TableFence = TableFence(),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate `table_fences` with tree-aggregated sketches and add an exact `rows_inside` count."""
    estimates = frame.approxQuantile(
        list(columns), [fence.low, fence.high], rank_error / 2
    )
    aggregates, rows = [], []
    for name, estimate in zip(columns, estimates):
        low, high = (F.lit(value).cast("double") for value in estimate or (None, None))
        margin = fence.margin * (high - low)
        is_inlier = F.col(name).between(low - margin, high + margin)
        aggregates.append(F.array(F.count(name), F.count_if(is_inlier)).alias(name))
        rows.append(
            {
                "column_name": F.lit(name),
                "value_count": F.col(name)[0],
                "low": low,
                "high": high,
                "lower_fence": low - margin,
                "upper_fence": high + margin,
                "rows_inside": F.col(name)[1],
            }
        )
    return frame.agg(*aggregates).select(explode_rows(rows))
