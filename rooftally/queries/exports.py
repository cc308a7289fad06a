"""Queries that load CSV exports into raw and cleaned tables and write cleaned CSV for training."""

from datetime import datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import records
from rooftally.plans import cleaning, incremental
from rooftally.queries import inputs
from rooftally.sources.cleaned import read_clean_csv, write_clean_csv
from rooftally.sources.deliveries import arrived_before
from rooftally.sources.scratch import create_scratch_folder

# The incremental jobs load deliveries that arrived before this time first, then the rest.
CUT_OFF = datetime(2024, 10, 1)


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exports into one raw text table, quarantining malformed records."""
    return cleaning.read_raw_csv(
        inputs.load_deliveries(spark, data_dir), create_scratch_folder(spark)
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column, record and malformed record counts of each delivered export."""
    audit_df = records.audit_exports(inputs.load_deliveries(spark, data_dir))
    return audit_df.drop("lacks_columns", "unknown_columns")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record's raw text and rejection reason, for reporting upstream."""
    return records.rejected_records(
        records.parse_exports(inputs.load_deliveries(spark, data_dir))
    )


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw exports, write them as CSV and return the written rows with their IDs."""
    source_path = join(data_dir, inputs.EXPORTS_FILE)
    return cleaning.run_clean_exports(
        spark, source_path, create_scratch_folder(spark)
    ).listings


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as cleaned CSV and read it back as the training job would."""
    csv_path = create_scratch_folder(spark)
    write_clean_csv(inputs.archive(spark, data_dir), csv_path)
    return read_clean_csv(spark, csv_path)


def upsert_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries before and after the cutoff, keeping the latest delivery per file name."""
    deliveries_df = inputs.load_deliveries(spark, data_dir)
    is_before_cutoff = arrived_before(CUT_OFF)
    table = incremental.CurrentExports(spark, create_scratch_folder(spark))
    table.merge(deliveries_df.filter(is_before_cutoff))
    table.merge(deliveries_df.filter(~is_before_cutoff))
    return table.read()


def refresh_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table as of the cutoff, refresh it and return each row's change type."""
    source_path = join(data_dir, inputs.EXPORTS_FILE)
    table_path = create_scratch_folder(spark)
    incremental.run_refresh_cleaned(spark, source_path, table_path, before=CUT_OFF)
    return incremental.run_refresh_cleaned(spark, source_path, table_path)
