"""Backfill each stream from a stored table in micro-batches and return its final output table."""

from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rooftally.plans.encodings import EncodingStore
from rooftally.queries import inputs
from rooftally.schema import REQUEST_ID
from rooftally.sources.scratch import create_scratch_folder
from rooftally.streaming import listings, requests
from rooftally.streaming.feeds import create_backfill_feed

_StreamStarter = Callable[..., StreamingQuery]


def _backfill(
    spark: SparkSession, table: str, start: _StreamStarter, **locations: str
) -> str:
    output_path = create_scratch_folder(spark)
    start(
        spark, create_backfill_feed(spark, table), output=output_path, **locations
    ).awaitTermination()
    return output_path


def _backfill_requests(
    spark: SparkSession, data_dir: str, start: _StreamStarter
) -> str:
    requests_path = join(data_dir, inputs.REQUESTS_FILE)
    archive_path = join(data_dir, inputs.ARCHIVE_FILE)
    return _backfill(
        spark, requests_path, start, bundle=data_dir, listings=archive_path
    )


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and return the parsed records that pass the range checks."""
    output_path = _backfill(
        spark, join(data_dir, inputs.EXPORTS_FILE), listings.start_export_ingest
    )
    return listings.read_ingested(spark, output_path)


def stream_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw listings and return the deduplicated rows that pass the range checks."""
    output_path = _backfill(
        spark, join(data_dir, inputs.RAW_FILE), listings.start_distinct_listings
    )
    return listings.read_distinct_listings(spark, output_path)


def stream_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full archive and return the resulting target encodings."""
    output_path = _backfill(
        spark, join(data_dir, inputs.ARCHIVE_FILE), listings.start_target_encoding
    )
    return EncodingStore(spark, output_path).read().drop("added_count")


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and return one quote per request."""
    return requests.read_quotes(
        spark, _backfill_requests(spark, data_dir, requests.start_quotes)
    )


def stream_session_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and return the latest quote for each session."""
    output_path = _backfill_requests(spark, data_dir, requests.start_session_quotes)
    sessions_df = requests.session_table(spark, output_path).read()
    return sessions_df.select(
        "session_id", REQUEST_ID, "request_count", "is_valid", "pred_real"
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts per district, with failure counts for each validation rule."""
    output_path = _backfill_requests(spark, data_dir, requests.start_request_counts)
    return requests.request_count_table(spark, output_path).read()
