"""Conversions between prices and the log scale used by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.settings import FOREST_WEIGHT


def to_log_price(price: Column) -> Column:
    """Return ln(1 + price). Log errors are relative, so expensive homes don't dominate the fit."""
    return F.log1p(price)


def from_log_price(log_price: Column) -> Column:
    """Convert a log price back to a price; the inverse of `to_log_price`."""
    return F.expm1(log_price)


def blend(
    forest: Column, boosted: Column, forest_weight: float = FOREST_WEIGHT
) -> Column:
    """Return the weighted mean of the two models' log prices."""
    return forest_weight * forest + (1 - forest_weight) * boosted


def percent_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute percentage error, or null if the actual price is zero."""
    return F.abs(F.try_divide(100 * (actual - predicted), actual))
