"""Tests that GBT training on rows aggregated into cells gives the same result with fewer rows."""

import random

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from rooftally.operators import models
from rooftally.schema import AREA, FEATURES, FLOORS, LABEL
from rooftally.settings import TrainingSettings
from tests.support import collect_sorted_rows, df_from_tuples

ROW_COUNT = 3_000
SETTINGS = TrainingSettings(feature_bins=8, boosting_rounds=4, boosting_depth=3)


@pytest.fixture(scope="module")
def homes(spark):
    rng = random.Random(3)

    def make_home() -> tuple:
        location = rng.uniform(7, 9)
        floors = rng.randint(1, 3)
        area = rng.uniform(20, 200)
        label = location + floors / 3 + area / 100 + rng.gauss(0, 0.2)
        return (location, 8.0, 8.0, 8.0, 8.0, float(floors), 2.0, area, label)

    schema = ", ".join(f"{name} double" for name in (*FEATURES, LABEL))
    return df_from_tuples(spark, [make_home() for _ in range(ROW_COUNT)], schema)


@pytest.fixture(scope="module")
def merged_fit(homes):
    """Train with row aggregation forced on; return the model and the DataFrame passed to MLlib."""
    fit_inputs, fit = [], GBTRegressor.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "_MOST_UNMERGED_ROWS", ROW_COUNT - 1)
        patch.setattr(
            GBTRegressor, "fit", lambda self, df: fit_inputs.append(df) or fit(self, df)
        )
        return (
            models.train_gbt(models.prepare_training_rows(homes, ROW_COUNT), SETTINGS),
            *fit_inputs,
        )


@pytest.mark.parametrize("cores", [3, 12])
def test_cells_use_one_partition_per_core_and_preserve_rare_value_bins(
    spark, monkeypatch, cores
):
    fit_inputs = []
    fit = GBTRegressor.fit
    count = 8**6
    monkeypatch.setattr(models, "_MOST_UNMERGED_ROWS", 0)
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda gbt, df: fit_inputs.append(df) or fit(gbt, df)
    )
    # Each row is its own cell. The label equals the floor count, which is 1 in all but three rows.
    digits = {
        name: F.shiftright("id", 3 * (i % 6)) % 8 + 1.0
        for i, name in enumerate(FEATURES)
    }
    floors = F.greatest(4.0 - F.col("id"), F.lit(1.0))
    columns = digits | {AREA: digits[FLOORS], FLOORS: floors, LABEL: floors}
    train_df = models.prepare_training_rows(
        spark.range(count).withColumns(columns), count
    )
    model = models.train_gbt(
        train_df, TrainingSettings(boosting_rounds=1, boosting_depth=3)
    )
    assert fit_inputs[0].rdd.getNumPartitions() == cores
    predictions_df = model.transform(train_df).select(LABEL, "p_gbt").distinct()
    assert collect_sorted_rows(predictions_df) == [(1, 1), (2, 2), (3, 3), (4, 4)]
