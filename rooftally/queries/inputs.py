"""Readers for the input tables in a data directory, which is also a model bundle location."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import ARCHIVE_LISTINGS, QUOTE_REQUESTS
from rooftally.sources.deliveries import read_deliveries
from rooftally.sources.tables import read_raw_listings, read_table

RAW_FILE = "raw_listings.parquet"
EXPORTS_FILE = "listing_files.parquet"
ARCHIVE_FILE = "archive_listings.parquet"
REQUESTS_FILE = "quote_requests.parquet"


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped listings as raw text."""
    return read_raw_listings(spark, join(data_dir, RAW_FILE))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV exports, one row per file."""
    return read_deliveries(spark, join(data_dir, EXPORTS_FILE))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of cleaned, typed listings."""
    return read_table(spark, join(data_dir, ARCHIVE_FILE), ARCHIVE_LISTINGS)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted quote requests, including retries."""
    return read_table(spark, join(data_dir, REQUESTS_FILE), QUOTE_REQUESTS)
