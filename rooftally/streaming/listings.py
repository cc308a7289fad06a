"""Streaming jobs for listings: export ingestion, deduplication and incremental target encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rooftally.operators.fields import (
    NUMBER_COLUMNS,
    convert_fields,
    null_missing_marks,
)
from rooftally.operators.outliers import in_ranges
from rooftally.operators.records import parse_exports, rejected_records
from rooftally.operators.reshape import evaluate_once
from rooftally.operators.split import (
    TRAIN,
    derive_label,
    filter_split,
    split_train_test,
)
from rooftally.plans.cleaning import get_valid_postings
from rooftally.plans.encodings import EncodingStore
from rooftally.schema import (
    ADVERT_COLUMNS,
    ARCHIVE_LISTINGS,
    CLEANED_LISTINGS,
    LISTING_ID,
    RAW_LISTINGS,
    RECORD_IDS,
    ColumnTypes,
    to_ddl,
)
from rooftally.settings import CleaningRules, TrainingSettings
from rooftally.sources.tables import read_table
from rooftally.sources.versions import VersionedTable
from rooftally.streaming.feeds import Feed, read_batch_deliveries
from rooftally.streaming.sinks import append_to_table, for_each_batch
from rooftally.streaming.state import deduplicate_stream

_TYPED_SCHEMA: ColumnTypes = {
    **CLEANED_LISTINGS,
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
}
_INGESTED_SCHEMA: ColumnTypes = {
    **dict.fromkeys(RECORD_IDS, "bigint"),
    **_TYPED_SCHEMA,
    **dict.fromkeys(("file_name", "problem", "record", "status"), "string"),
}


def start_export_ingest(
    spark: SparkSession, feed: Feed, output: str, rules: CleaningRules = CleaningRules()
) -> StreamingQuery:
    """Parse, convert and range-check CSV exports as they arrive.

    Valid and malformed records go to the same table, with a `status` of "kept" or "quarantined", so
    each file is parsed once and both sets are committed atomically.
    """
    table = VersionedTable(spark, output)
    status = F.when(F.isnotnull("problem"), "quarantined").when(
        in_ranges(rules.ranges), "kept"
    )

    def ingest_batch(batch_df: DataFrame, notes: dict) -> None:
        records_df = (
            parse_exports(read_batch_deliveries(batch_df))
            .transform(convert_fields)
            .transform(evaluate_once, list(rules.ranges))
            .withColumn("status", status)
            .filter(F.isnotnull("status"))
        )
        table.append(records_df.select(*_INGESTED_SCHEMA), notes)

    return for_each_batch(feed.arrivals(spark), feed, table, ingest_batch)


def _read_by_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    return read_table(spark, output).filter(F.col("status") == status)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid, typed records written by `start_export_ingest`."""
    return _read_by_status(spark, output, "kept").select(*RECORD_IDS, *_TYPED_SCHEMA)


def read_ingest_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed records quarantined by `start_export_ingest`."""
    return rejected_records(_read_by_status(spark, output, "quarantined"))


def start_distinct_listings(
    spark: SparkSession, feed: Feed, output: str, rules: CleaningRules = CleaningRules()
) -> StreamingQuery:
    """Validate, convert and deduplicate a raw listings feed, and append the result to `output`.

    The deduplication key is a hash of the listing's raw text. Only listings that pass the range
    check enter the state store, and their keys never expire.
    """
    raw_df = null_missing_marks(feed.rows(spark, RAW_LISTINGS).select(*ADVERT_COLUMNS))
    deduplicated_df = deduplicate_stream(get_valid_postings(raw_df, rules), "advert")
    return append_to_table(deduplicated_df.select(*_TYPED_SCHEMA), feed, output)


def read_distinct_listings(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated listings written by `start_distinct_listings`."""
    return spark.read.schema(to_ddl(_TYPED_SCHEMA)).parquet(output)


def start_target_encoding(
    spark: SparkSession,
    feed: Feed,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> StreamingQuery:
    """Update the `EncodingStore` at `output` from the training split of a cleaned listings feed."""
    listings = feed.rows(spark, ARCHIVE_LISTINGS)
    split_df = split_train_test(
        listings, [LISTING_ID], settings.train_percent, settings.seed
    )
    store = EncodingStore(spark, output, settings.smoothing)
    return for_each_batch(
        derive_label(filter_split(split_df, TRAIN)), feed, store, store.add
    )
