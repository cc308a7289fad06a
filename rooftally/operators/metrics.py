"""Regression metrics on the price scale. Each report is one aggregation over scored listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.pricing import blend, percent_error, from_log_price
from rooftally.operators.reshape import alias_columns
from rooftally.schema import TOTAL_PRICE


def error_aggregates(predicted: Column) -> dict[str, Column]:
    """Build aggregate expressions for MAE, RMSE and MAPE."""
    actual = F.col(TOTAL_PRICE)
    error = actual - predicted
    return {
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(F.avg(error * error)),
        "mape": F.avg(percent_error(actual, predicted)),
    }


def accuracy_aggregates(predicted: Column) -> dict[str, Column]:
    """Build the error aggregates plus R², and MAE and RMSE as percentages of the mean price.

    Undefined metrics are null.
    """
    actual = F.col(TOTAL_PRICE)
    errors = error_aggregates(predicted)
    r2 = 1 - F.try_divide(errors["rmse"] * errors["rmse"], F.var_pop(actual))
    return {
        "listing_count": F.count(actual),
        "mean_price": F.avg(actual),
        "r2": F.when(F.min(actual) < F.max(actual), r2),
        **errors,
        "mae_percent": F.try_divide(100 * errors["mae"], F.avg(actual)),
        "rmse_percent": F.try_divide(100 * errors["rmse"], F.avg(actual)),
    }


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Return a single row of metrics for the blended prediction."""
    return scored_df.agg(*alias_columns(accuracy_aggregates(F.col("pred_real"))))


def compare_models(scored_df: DataFrame) -> DataFrame:
    """Return metrics for the random forest, the gradient-boosted trees and their blend."""
    predictions = {
        "rf": from_log_price(F.col("p_rf")),
        "gbt": from_log_price(F.col("p_gbt")),
        "blend": F.col("pred_real"),
    }
    metrics_rows = (
        F.struct(
            F.lit(name).alias("model_name"),
            *alias_columns(accuracy_aggregates(predicted)),
        )
        for name, predicted in predictions.items()
    )
    return scored_df.agg(F.array(*metrics_rows).alias("rows")).select(F.inline("rows"))


def errors_by_group(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the listing count, mean asking and predicted prices, and error metrics per group."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("listing_count"),
        F.avg(TOTAL_PRICE).alias("mean_price"),
        F.avg("pred_real").alias("mean_predicted"),
        *alias_columns(error_aggregates(F.col("pred_real"))),
    )


def sweep_blend_weights(
    scored_df: DataFrame, forest_percents: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Return error metrics for each blend of the two models. `is_best` marks the lowest RMSE."""

    def build_metrics_row(percent: int) -> Column:
        predicted = from_log_price(blend(F.col("p_rf"), F.col("p_gbt"), percent / 100))
        return F.struct(
            F.lit(percent).alias("rf_percent"),
            *alias_columns(error_aggregates(predicted)),
        )

    best_percent = F.array_min(F.arrays_zip("rows.rmse", "rows.rf_percent"))[
        "rf_percent"
    ]
    return (
        scored_df.agg(F.array(*map(build_metrics_row, forest_percents)).alias("rows"))
        .select(best_percent.alias("best"), F.inline("rows"))
        .filter(F.col("rmse").isNotNull())
        .withColumn("is_best", F.col("rf_percent") == F.col("best"))
        .drop("best")
    )
