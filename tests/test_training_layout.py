"""Tests for training data partition sizes and skew, using synthetic listings."""

import math
import random

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from rooftally.operators import models
from rooftally.operators.encoding import FEATURES_COL, assemble_features
from rooftally.operators.models import prepare_training_rows
from rooftally.plans.quoting import run_quotes
from rooftally.plans.training import run_training
from rooftally.queries import inputs
from rooftally.schema import (
    ARCHIVE_LISTINGS,
    AREA,
    BEDROOMS,
    FEATURES,
    FLOORS,
    LABEL,
    PRICE,
    SIZE_COLUMNS,
)
from rooftally.settings import TrainingSettings
from tests import samples
from tests.support import df_from_dicts

SMALL_SETTINGS = TrainingSettings(
    forest_trees=3, forest_depth=2, boosting_rounds=1, boosting_depth=2
)


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr(models, "_MOST_PARTITION_ROWS", 100)


@pytest.fixture
def forest_tasks(small_partitions, monkeypatch) -> list[list[int]]:
    """Record the per-partition row counts for each random forest fitted during the test."""
    sizes = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(forest, df):
        sizes.append([len(partition) for partition in collect_partitions(df).values()])
        return original_fit(forest, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return sizes


@pytest.fixture(scope="module")
def estate(spark, tmp_path_factory) -> str:
    """Write a skewed table where two thirds of the listings share the same size and price."""
    hot_key = {FLOORS: 4, BEDROOMS: 3, AREA: 50.0, PRICE: 100.0}
    listings = samples.listings(900, random.Random(4))
    rows = [row | hot_key if i % 3 else row for i, row in enumerate(listings)]
    path = str(tmp_path_factory.mktemp("estate") / "listings")
    df_from_dicts(spark, rows, ARCHIVE_LISTINGS).write.parquet(path)
    return path


def collect_partitions(df) -> dict[int, list[tuple]]:
    partitions = {}
    for partition_id, vector, label in df.select(
        F.spark_partition_id(), FEATURES_COL, LABEL
    ).collect():
        partitions.setdefault(partition_id, []).append((*vector.toArray(), label))
    return partitions


def make_training_df(spark, label_expr: str, num_partitions: int = 4):
    columns = {name: F.lit(1.0) for name in FEATURES} | {
        LABEL: F.expr(label_expr).cast("double")
    }
    return spark.range(0, 900, numPartitions=num_partitions).withColumns(columns)


def test_partition_size_stays_bounded_for_large_training_set(spark):
    count = 2_400_000
    columns = {name: F.lit(1.0) for name in FEATURES} | {
        LABEL: F.col("id").cast("double")
    }
    df = prepare_training_rows(spark.range(count).withColumns(columns), count)
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == count
    assert max(sizes) < 210_000


def test_skew_rebalancing_is_independent_of_input_partitions(
    spark, small_partitions, either_size
):
    first, second = (
        collect_partitions(
            prepare_training_rows(
                make_training_df(spark, "least(id, 300)", num_partitions), 900
            )
        )
        for num_partitions in (2, 7)
    )
    labels = sorted(row[-1] for rows in first.values() for row in rows)
    assert labels == [*range(300), *[300] * 600]
    assert max(map(len, first.values())) <= 125
    assert first == second


def test_unskewed_rows_are_partitioned_by_label_and_size_columns(
    spark, small_partitions
):
    df = make_training_df(spark, "id")
    expected = assemble_features(
        df.repartition(9, LABEL, *SIZE_COLUMNS).sortWithinPartitions(LABEL)
    )
    assert collect_partitions(prepare_training_rows(df, 900)) == collect_partitions(
        expected
    )


def test_training_balances_skewed_listings_across_tasks(spark, estate, forest_tasks):
    metrics = run_training(spark, estate, settings=SMALL_SETTINGS).first()
    [sizes] = forest_tasks
    assert sum(sizes) == metrics.train_rows and max(sizes) <= 125


def test_bundle_from_skewed_listings_produces_quotes(
    spark, estate, forest_tasks, odd_dir, tmp_path
):
    bundle_path = f"{tmp_path}/bundle"
    requests_path = f"{odd_dir}/{inputs.REQUESTS_FILE}"
    run_training(spark, estate, bundle_path, SMALL_SETTINGS)
    quotes = run_quotes(
        spark, requests_path, bundle_path, f"{tmp_path}/quotes"
    ).collect()
    assert max(forest_tasks[0]) <= 125
    assert len(quotes) == 150 and all(
        math.isfinite(quote.pred_real) for quote in quotes
    )
