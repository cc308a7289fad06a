"""Queries that evaluate the data directory's model bundle and identify mispriced listings."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.pricing import percent_error
from rooftally.operators import metrics, scoring
from rooftally.operators.quantiles import approximate_quantiles
from rooftally.plans import quoting
from rooftally.queries import inputs
from rooftally.schema import DISTRICT, LISTING_ID, SEGMENT_COLUMNS, TOTAL_PRICE
from rooftally.sources.bundle import load_bundle
from rooftally.sources.scratch import create_scratch_folder


def _load_appraised_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    appraised_df = scoring.appraise(
        inputs.archive(spark, data_dir), load_bundle(spark, data_dir)
    )
    return appraised_df.withColumn(
        "ape", percent_error(F.col(TOTAL_PRICE), F.col("pred_real"))
    )


def predict_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions and absolute percentage error for each archived listing."""
    return _load_appraised_listings(spark, data_dir).select(
        LISTING_ID, TOTAL_PRICE, "p_rf", "p_gbt", "avg_log", "pred_real", "ape"
    )


def evaluate_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest, gradient-boosted trees and their blend on archived listings."""
    return metrics.compare_models(_load_appraised_listings(spark, data_dir))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blend's error metrics and bias per district and housing type."""
    return metrics.errors_by_group(
        _load_appraised_listings(spark, data_dir), SEGMENT_COLUMNS
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics across blend weights for the two models, in steps of 10%."""
    return metrics.sweep_blend_weights(_load_appraised_listings(spark, data_dir))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute percentage error per district."""
    probabilities = {"ape_p50": 0.5, "ape_p90": 0.9, "ape_p99": 0.99}
    errors_df = _load_appraised_listings(spark, data_dir)
    percentiles_df = approximate_quantiles(
        errors_df, [DISTRICT], "ape", probabilities, rank_error=0.005
    )
    return percentiles_df.withColumnRenamed("value_count", "listing_count")


def form_defaults_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost to the form's default street and bedroom count, per housing type."""
    bundle = load_bundle(spark, data_dir)
    return quoting.form_defaults_error(inputs.archive(spark, data_dir), bundle)


def top_underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most underpriced listings per district, by asking-to-predicted price ratio."""
    return scoring.top_underpriced(_load_appraised_listings(spark, data_dir)).select(
        DISTRICT, "rank_no", LISTING_ID, TOTAL_PRICE, "pred_real", "price_ratio"
    )


def appraise_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and compare each asking price with its predicted price."""
    return quoting.run_appraisal(
        spark, join(data_dir, inputs.RAW_FILE), data_dir, create_scratch_folder(spark)
    )
