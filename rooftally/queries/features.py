"""Profiling and feature engineering queries over the cleaned archive."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import encoding, outliers, profile, split
from rooftally.plans.cleaning import clean_listings
from rooftally.plans.encodings import EncodingStore, run_fit_encodings
from rooftally.plans.training import FeatureTable, split_listings
from rooftally.queries import inputs
from rooftally.schema import (
    AREA,
    CATEGORICAL_COLUMNS,
    LABEL,
    LISTING_ID,
    PRICE,
    TOTAL_PRICE,
)
from rooftally.sources.scratch import create_scratch_folder

_PERCENTILE_NAMES = {"low": "p05", "high": "p95"}


def _load_split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_listings(inputs.archive(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the null and non-null counts of each cleaned column."""
    return profile.profile_columns(inputs.archive(spark, data_dir).drop(LISTING_ID))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for floors, bedrooms, area and price."""
    return profile.describe_numeric(inputs.archive(spark, data_dir).drop(LISTING_ID))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality, which determines its encoding size."""
    return profile.approx_category_counts(
        inputs.archive(spark, data_dir), CATEGORICAL_COLUMNS
    )


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's total price and log-transformed label."""
    labelled_df = split.derive_label(inputs.archive(spark, data_dir))
    return labelled_df.select(LISTING_ID, TOTAL_PRICE, LABEL)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th and 95th percentiles and outlier bounds for price and area."""
    bounds_df = outliers.table_fences(inputs.archive(spark, data_dir), [PRICE, AREA])
    return bounds_df.withColumnsRenamed(_PERCENTILE_NAMES)


def approx_quantile_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier bounds for price and area, with an exact count of listings within each."""
    bounds_df = outliers.approx_table_fences(
        inputs.archive(spark, data_dir), [PRICE, AREA]
    )
    return bounds_df.withColumnsRenamed(_PERCENTILE_NAMES)


def filter_quantile_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose price and area are within the quantile-based outlier bounds."""
    return outliers.filter_quantile_fence(
        inputs.archive(spark, data_dir), [PRICE, AREA]
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the train or test split after removing outliers."""
    return _load_split_listings(spark, data_dir).select(LISTING_ID, split.SPLIT)


def split_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean prices of the train and test splits."""
    return split.split_means(_load_split_listings(spark, data_dir))


def fit_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed mean log price of each category in the training set."""
    archive_path = join(data_dir, inputs.ARCHIVE_FILE)
    return run_fit_encodings(spark, archive_path, create_scratch_folder(spark)).drop(
        "added_count"
    )


def refresh_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit target encodings on the archive, then update them with the newly cleaned listings."""
    store = EncodingStore(spark, create_scratch_folder(spark))
    run_fit_encodings(spark, join(data_dir, inputs.ARCHIVE_FILE), store.location)
    cleaned_df = clean_listings(inputs.raw_listings(spark, data_dir)).listings
    store.set_source(join(data_dir, inputs.RAW_FILE), split.derive_label(cleaned_df))
    return store.read()


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's split, label and eight features after removing outliers.

    `FeatureTable.with_vectors` and the `feature-table` job also provide a feature vector column.
    """
    return FeatureTable.of(_load_split_listings(spark, data_dir)).rows


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often test listings have a category that is absent from the training set."""
    return encoding.encoding_coverage(_load_split_listings(spark, data_dir))
