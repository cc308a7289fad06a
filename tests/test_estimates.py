"""Tests that approximate aggregates stay within their stated error bounds of the exact values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rooftally.operators.profile import approx_category_counts, describe_numeric
from rooftally.operators.quantiles import approximate_quantiles
from rooftally.queries import accuracy, accuracy_sql, cleaning, cleaning_sql, features
from rooftally.schema import CATEGORICAL_COLUMNS, PRICE, SEGMENT_COLUMNS
from tests.support import collect_sorted_rows, run_duckdb_query, df_from_tuples


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate: float, values, probability: float, rank_error: float
) -> None:
    sorted_values, size = np.sort(values), len(values)
    ranks = (
        math.floor((probability - rank_error) * size),
        math.ceil((probability + rank_error) * size) + 1,
    )
    lower_bound, upper_bound = sorted_values[np.clip(ranks, 1, size) - 1]
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def group_values(rows: list[dict], keys, column: str) -> dict[tuple, list]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row[column])
    return groups


def get_group_sizes(groups: dict[tuple, list]) -> dict[tuple, int]:
    return {key: len(values) for key, values in groups.items()}


def test_approx_group_quartiles(spark, data_dir):
    listings = run_duckdb_query(cleaning_sql.FILTER_VALID_RANGES, data_dir).to_pylist()
    prices = {
        k: v
        for k, v in group_values(listings, SEGMENT_COLUMNS, PRICE).items()
        if None not in k
    }
    estimates = cleaning.approx_group_quartiles(spark, data_dir).collect()
    assert {row[:2]: row.listing_count for row in estimates} == get_group_sizes(prices)
    for row in estimates:
        assert_near_rank(row.q1, prices[row[:2]], 0.25, 0.01)
        assert_near_rank(row.q3, prices[row[:2]], 0.75, 0.01)
        margin = 3 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)


def test_approx_table_fences(spark, data_dir):
    archive = pd.read_parquet(f"{data_dir}/archive_listings.parquet")
    estimates = features.approx_quantile_fence(spark, data_dir).collect()
    assert len(estimates) == 2
    for row in estimates:
        values = archive[row.column_name]
        if archive.empty:
            assert row[1:] == (0, None, None, None, None, 0)
            continue
        assert_near_rank(row.p05, values, 0.05, 0.001)
        assert_near_rank(row.p95, values, 0.95, 0.001)
        margin = (row.p95 - row.p05) / 2
        assert (row.lower_fence, row.upper_fence) == (
            row.p05 - margin,
            row.p95 + margin,
        )
        inlier_count = values.between(row.lower_fence, row.upper_fence).sum()
        assert (row.value_count, row.rows_inside) == (len(values), inlier_count)


def test_approx_category_counts(spark, data_dir):
    archive = pd.read_parquet(f"{data_dir}/archive_listings.parquet")
    estimates = collect_sorted_rows(features.approx_category_counts(spark, data_dir))
    assert [name for name, _, _ in estimates] == sorted(CATEGORICAL_COLUMNS)
    for name, non_null_count, estimate in estimates:
        assert non_null_count == archive[name].count()
        assert estimate == pytest.approx(archive[name].nunique(), rel=0.05, abs=2)
        assert (estimate == 0) == (non_null_count == 0)


def test_approx_error_percentiles(spark, data_dir):
    predictions_sql = (
        f"FROM ({accuracy_sql.PREDICT_LISTINGS}) NATURAL JOIN archive_listings"
    )
    errors = group_values(
        run_duckdb_query(predictions_sql, data_dir).to_pylist(), ["district"], "ape"
    )
    estimates = accuracy.approx_error_percentiles(spark, data_dir).collect()
    assert {row[:1]: row.listing_count for row in estimates} == get_group_sizes(errors)
    for row in estimates:
        for estimate, probability in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, errors[row[:1]], probability, 0.005)


def test_sketches_stay_within_error_bounds_when_merged_across_partitions(spark):
    size = 400_000
    df = spark.range(0, size, numPartitions=40).withColumn(
        "text", F.col("id").cast("string")
    )
    quantiles = approximate_quantiles(
        df, [], "id", {"low": 0.05, "high": 0.99}, 0.005
    ).first()
    assert quantiles[1:] == pytest.approx((0.05 * size, 0.99 * size), abs=0.005 * size)
    assert approx_category_counts(df, ["text"]).first()[2] == pytest.approx(
        size, rel=0.05
    )


def test_stddev_is_numerically_stable_and_null_for_single_value(spark):
    rows = [
        (1e12 + offset, 7 if offset == 1 else None, "text") for offset in (1, 2, 3, 4)
    ]
    single_stats, large_stats = collect_sorted_rows(
        describe_numeric(df_from_tuples(spark, rows, "x double, lone int, t string"))
    )
    assert single_stats == ("lone", 1, 7, None, 7, 7, 7, 7, 7)
    assert large_stats[3] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert [value - 1e12 for value in (large_stats[2], *large_stats[4:])] == [
        2.5,
        1,
        1.75,
        2.5,
        3.25,
        4,
    ]
