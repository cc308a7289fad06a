"""Queries for individual cleaning steps, the full cleaning pipeline and data quality reports."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import audit, fields, impute, outliers, profile
from rooftally.plans import cleaning, rejects
from rooftally.queries import inputs
from rooftally.schema import (
    AREA,
    BEDROOMS,
    DISTRICT,
    FLOORS,
    PRICE,
    ROW_ID,
    SEGMENT_COLUMNS,
    STREET,
    WARD,
)
from rooftally.settings import CleaningRules
from rooftally.sources.scratch import create_scratch_folder, materialize


def _load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.null_missing_marks(inputs.raw_listings(spark, data_dir))


def _load_segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ranges(spark, data_dir).select(ROW_ID, *SEGMENT_COLUMNS, PRICE)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw listings in file order."""
    return fields.null_missing_marks(
        profile.preview_rows(inputs.raw_listings(spark, data_dir))
    )


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the first posting of each advert with its occurrence count."""
    return cleaning.distinct_listings(inputs.raw_listings(spark, data_dir))


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's location, with administrative terms stripped from district and ward."""
    return fields.convert_locations(_load_raw_listings(spark, data_dir)).select(
        ROW_ID, DISTRICT, WARD, STREET
    )


def parse_unit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's floors, bedrooms and area as numbers."""
    parsed_df = fields.convert_numbers(inputs.raw_listings(spark, data_dir))
    return parsed_df.select(ROW_ID, FLOORS, BEDROOMS, AREA)


def normalize_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's price to millions per square metre."""
    return fields.normalize_unit_price(inputs.raw_listings(spark, data_dir)).select(
        ROW_ID, PRICE
    )


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed listings whose area, price and floor count are in range."""
    return cleaning.get_valid_listings(inputs.raw_listings(spark, data_dir)).drop(
        "copies"
    )


def group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and IQR fences per district and housing type."""
    return outliers.group_quartiles(
        _load_segment_prices(spark, data_dir), SEGMENT_COLUMNS, PRICE
    ).select(
        *SEGMENT_COLUMNS,
        F.col("value_count").alias("listing_count"),
        "q1",
        F.col("median").alias("median_price"),
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "fences_apply",
    )


def approx_group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles and IQR fences per district and housing type."""
    quartiles_df = outliers.approx_group_quartiles(
        _load_segment_prices(spark, data_dir), SEGMENT_COLUMNS, PRICE
    )
    return quartiles_df.withColumnRenamed("value_count", "listing_count")


def filter_group_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price outliers using the IQR fences of each district and housing type."""
    return outliers.filter_group_iqr(
        materialize(_load_segment_prices(spark, data_dir)), SEGMENT_COLUMNS, PRICE
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim price outliers iteratively and report which iteration, if any, removes each listing."""
    return outliers.trim_until_stable(
        materialize(_load_segment_prices(spark, data_dir)), SEGMENT_COLUMNS, PRICE
    )


def impute_median_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing floors and bedrooms in deduplicated listings and report each value's source."""
    typed_df = fields.convert_fields(dedup_listings(spark, data_dir))
    counts_df = materialize(
        outliers.drop_null_keys(typed_df, SEGMENT_COLUMNS).select(
            ROW_ID, *SEGMENT_COLUMNS, FLOORS, BEDROOMS
        )
    )
    return fields.round_counts(
        impute.impute_median_cascade(counts_df, [FLOORS, BEDROOMS])
    ).select(
        ROW_ID,
        FLOORS,
        BEDROOMS,
        F.col(impute.source_column_name(FLOORS)).alias("floors_source"),
        F.col(impute.source_column_name(BEDROOMS)).alias("bedrooms_source"),
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline on the raw table and return the typed listings."""
    raw_path = join(data_dir, inputs.RAW_FILE)
    return cleaning.run_clean_table(
        spark, raw_path, create_scratch_folder(spark)
    ).listings


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each cleaning stage."""
    return rejects.stage_counts(inputs.raw_listings(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row rejected by cleaning, with the first rule it failed."""
    raw_path = join(data_dir, inputs.RAW_FILE)
    quarantined_df = rejects.run_quarantine_rejects(
        spark, raw_path, create_scratch_folder(spark)
    )
    return quarantined_df.select(ROW_ID, "reason", "first_row_id")


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that numeric parsing turns into null, with their occurrence counts."""
    return audit.find_unparsed_values(_load_raw_listings(spark, data_dir))


def misread_dot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas and prices whose dot was probably misparsed as a decimal or thousands separator."""
    return audit.find_misparsed_separators(
        _load_raw_listings(spark, data_dir), CleaningRules().ranges
    )
