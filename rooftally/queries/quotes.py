"""Queries for quote form options and for validating, encoding and scoring quote requests."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import form
from rooftally.operators.encoding import FEATURES_COL
from rooftally.operators.split import TRAIN, filter_split
from rooftally.plans import quoting
from rooftally.plans.training import split_listings
from rooftally.queries import inputs
from rooftally.sources.bundle import BundleFolder
from rooftally.sources.scratch import create_scratch_folder


def district_ward_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted district and ward options for the quote form."""
    return form.district_ward_map(inputs.archive(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted housing types and legal statuses a newly trained model would support."""
    return form.category_domains(
        filter_split(split_listings(inputs.archive(spark, data_dir)), TRAIN)
    )


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests, fill in defaults and add the result of each validation check."""
    quote_form = quoting.load_form(spark, data_dir, join(data_dir, inputs.ARCHIVE_FILE))
    return quote_form.complete(
        quoting.distinct_requests(inputs.load_requests(spark, data_dir))
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's eight features and its count of categories missing from the bundle."""
    requests_df = inputs.load_requests(spark, data_dir)
    bundle_folder = BundleFolder(spark, data_dir)
    return quoting.encode_requests(
        requests_df, bundle_folder.encoder(), bundle_folder.header.features
    ).drop(FEATURES_COL)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote job, validating and scoring each request with the bundle in `data_dir`."""
    requests_path = join(data_dir, inputs.REQUESTS_FILE)
    listings_path = join(data_dir, inputs.ARCHIVE_FILE)
    return quoting.run_quotes(
        spark, requests_path, data_dir, create_scratch_folder(spark), listings_path
    )


def ward_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of a default-sized home for every ward, housing type and legal status."""
    listings_path = join(data_dir, inputs.ARCHIVE_FILE)
    return quoting.run_price_list(
        spark, data_dir, create_scratch_folder(spark), listings_path
    )
