"""Cleaning job: deduplicate, parse fields, remove price outliers and impute missing values."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import digest
from rooftally.operators import records
from rooftally.operators.dedup import dedup_listings, total_copies
from rooftally.operators.fields import (
    convert_fields,
    null_empty_text,
    null_missing_marks,
    round_counts,
)
from rooftally.operators.impute import impute_median_cascade
from rooftally.operators.lookup import attach, store_with_size
from rooftally.operators.outliers import filter_group_iqr, filter_valid_ranges
from rooftally.operators.profile import describe_numeric, preview_rows, profile_columns
from rooftally.operators.ranks import running_totals
from rooftally.operators.reshape import evaluate_once
from rooftally.schema import (
    ADVERT_COLUMNS,
    BEDROOMS,
    CLEANED_LISTINGS,
    DISTRICT,
    FILE_ID,
    LEGAL_PAPER,
    PRICE,
    RECORD_IDS,
    ROW_ID,
    SEGMENT_COLUMNS,
    STREET,
    WARD,
)
from rooftally.settings import CleaningRules
from rooftally.sources.cleaned import write_clean_csv
from rooftally.sources.deliveries import read_deliveries
from rooftally.sources.scratch import scratch_scope, materialize
from rooftally.sources.tables import (
    as_raw_listings,
    contains_parquet,
    read_raw_listings,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned listings with their IDs, and the run's metrics."""

    listings: DataFrame
    report: dict


def distinct_listings(raw: DataFrame, id_cols: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Deduplicate raw listings, keeping the first occurrence. Fields remain strings."""
    return dedup_listings(null_missing_marks(raw, ADVERT_COLUMNS), id_cols)


def get_valid_listings(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return deduplicated, typed listings whose area, price and floors are within range."""
    typed = evaluate_once(convert_fields(distinct_listings(raw)), list(rules.ranges))
    return filter_valid_ranges(typed, rules.ranges)


def get_valid_postings(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Like `get_valid_listings`, but keep duplicates, which share the content hash `advert`.

    For jobs that need to detect duplicates after the raw text has been parsed. Missing-value
    markers must already be null.
    """
    return (
        raw.withColumn("advert", digest(*ADVERT_COLUMNS))
        .transform(convert_fields)
        .transform(evaluate_once, list(rules.ranges))
        .transform(filter_valid_ranges, rules.ranges)
    )


def remove_outliers_and_impute(
    valid_listings: DataFrame, rules: CleaningRules, id_cols: Sequence[str]
) -> DataFrame:
    """Remove price outliers and impute missing values in a materialized table of valid listings.

    Fences and medians come from column-pruned scans and are joined back, so the rows aren't
    shuffled. The range check already drops null floors, so only bedrooms need median imputation.
    """
    return (
        valid_listings.transform(
            filter_group_iqr, SEGMENT_COLUMNS, PRICE, rules.price_fence
        )
        .transform(impute_median_cascade, [BEDROOMS])
        .transform(round_counts)
        .fillna({LEGAL_PAPER: rules.unknown_legal_paper})
        .transform(null_empty_text, [DISTRICT, WARD, STREET])
        .select(*id_cols, *CLEANED_LISTINGS)
    )


def clean_listings(
    raw: DataFrame,
    rules: CleaningRules = CleaningRules(),
    id_cols: Sequence[str] = (ROW_ID,),
) -> CleaningResult:
    """Apply all cleaning rules to raw listings, scanning and shuffling the input once."""
    counts = Observation()
    valid_listings = materialize(
        distinct_listings(raw, id_cols)
        .transform(convert_fields)
        .observe(
            counts,
            total_copies().alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
        )
        .transform(filter_valid_ranges, rules.ranges)
    )
    log.info(
        "%(raw_rows)d rows before dropping repeats, %(distinct_rows)d after", counts.get
    )
    return CleaningResult(
        remove_outliers_and_impute(valid_listings, rules, id_cols), counts.get
    )


def read_raw_csv(deliveries: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse exports once, write invalid records to `quarantine_path` and return the valid ones."""
    header_metrics = Observation()
    unknown_columns = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("unknown_columns")))
    )
    unknown_text = F.array_join(unknown_columns, ", ").alias("unknown")
    parsed = materialize(
        records.parse_exports(deliveries).observe(header_metrics, unknown_text)
    )
    if header_metrics.get["unknown"]:
        log.warning(
            "Columns that cleaning doesn't know are left out: %(unknown)s",
            header_metrics.get,
        )
    write_table(records.rejected_records(parsed), quarantine_path)
    return records.accepted_records(parsed)


def read_raw(spark: SparkSession, location: str) -> DataFrame:
    """Read raw listings from a Parquet table, or valid CSV export records in the same schema.

    Each export's row IDs are offset into consecutive ranges starting at 0, in `file_id` order.
    """
    if contains_parquet(spark, location):
        return read_raw_listings(spark, location)
    accepted = materialize(
        records.accepted_records(
            records.parse_exports(read_deliveries(spark, location))
        )
    )
    id_span = (F.max(ROW_ID) - F.min(ROW_ID) + 1).alias("span")
    file_stats = store_with_size(
        accepted.groupBy(FILE_ID).agg(F.max(ROW_ID).alias("last"), id_span)
    )
    cumulative_spans = running_totals(file_stats, [], FILE_ID, F.col("span"))
    offsets = file_stats.covering(
        cumulative_spans.selectExpr(FILE_ID, "upto - 1 - last AS shift")
    )
    reindexed = attach(accepted, offsets, [FILE_ID]).withColumn(
        ROW_ID, F.col(ROW_ID) + F.col("shift")
    )
    return as_raw_listings(reindexed)


def run_preview(spark: SparkSession, raw: str, count: int = 10) -> DataFrame:
    """Return the first `count` listings from the table or CSV exports at `raw`, in file order."""
    return null_missing_marks(preview_rows(read_raw(spark, raw), count))


def run_audit_exports(spark: SparkSession, source: str) -> DataFrame:
    """Report each export's dimensions, malformed records, and missing or unknown columns."""
    return records.audit_exports(read_deliveries(spark, source))


@scratch_scope()
def run_clean_table(
    spark: SparkSession, raw: str, output: str, rules: CleaningRules = CleaningRules()
) -> CleaningResult:
    """Clean the raw listings table at `raw` and write a typed table to `output`."""
    cleaned = clean_listings(read_raw_listings(spark, raw), rules)
    written = write_table(cleaned.listings, output, {"report": cleaned.report})
    return CleaningResult(written, cleaned.report)


def run_clean_exports(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> CleaningResult:
    """Clean the raw CSV exports at `source` as one table.

    Writes `<output>/cleaned` (the CSV input for training) and `<output>/quarantine`. The report,
    also saved with the CSV, contains row counts, the column profile and summary statistics.
    """
    raw = read_raw_csv(read_deliveries(spark, source), join(output, "quarantine"))
    cleaned = clean_listings(raw, rules, RECORD_IDS)
    listings = materialize(cleaned.listings)
    output_listings = listings.drop(*RECORD_IDS)
    column_profiles = [
        row.asDict() for row in profile_columns(output_listings).collect()
    ]
    statistics = [row.asDict() for row in describe_numeric(output_listings).collect()]
    for entry in (*column_profiles, *statistics):
        log.info("%s", entry)
    report = {
        **cleaned.report,
        "cleaned_rows": column_profiles[0]["non_null_rows"]
        + column_profiles[0]["null_rows"],
        "columns": column_profiles,
        "statistics": statistics,
    }
    write_clean_csv(output_listings, join(output, "cleaned"), {"report": report})
    return CleaningResult(listings, report)
