"""Streaming jobs for quote requests: scoring, session tracking and service monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rooftally.operators.reshape import alias_columns
from rooftally.plans.quoting import Quoter, load_form
from rooftally.schema import DISTRICT, QUOTE_REQUESTS, REQUEST_ID, ColumnTypes
from rooftally.settings import FormRules
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import read_table
from rooftally.sources.versions import VersionedTable
from rooftally.streaming.feeds import Feed
from rooftally.streaming.sinks import for_each_batch
from rooftally.streaming.state import deduplicate_stream

_QUOTES_SCHEMA: ColumnTypes = {
    REQUEST_ID: "bigint",
    "is_valid": "boolean",
    "pred_real": "double",
    "price_billion": "double",
    "price_per_m2": "double",
}

# Maps each monitoring counter to the SQL predicate a request must satisfy to be counted.
_COUNT_CONDITIONS = {
    "request_count": "TRUE",
    "valid_count": "is_valid",
    "bad_location": "NOT location_ok",
    "bad_type": "NOT type_ok",
    "bad_legal": "NOT legal_ok",
    "bad_size": "NOT size_ok",
}


def _process_new_requests(
    feed: Feed, table: VersionedTable, write_batch: Callable[[DataFrame, dict], None]
) -> StreamingQuery:
    """Pass each deduplicated batch to `write_batch`, materialized so joins can count its keys."""
    requests_df = deduplicate_stream(feed.rows(table.spark, QUOTE_REQUESTS), REQUEST_ID)
    return for_each_batch(
        requests_df,
        feed,
        table,
        lambda batch_df, notes: write_batch(materialize(batch_df), notes),
    )


def start_quotes(
    spark: SparkSession,
    feed: Feed,
    bundle: str,
    output: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> StreamingQuery:
    """Validate and price each request once, and append its quote to the table at `output`."""
    quoter = Quoter.load(spark, bundle, listings, rules)
    table = VersionedTable(spark, output)

    def append_quotes(requests_df: DataFrame, notes: dict) -> None:
        table.append(quoter.quote(requests_df).select(*_QUOTES_SCHEMA), notes)

    return _process_new_requests(feed, table, append_quotes)


def read_quotes(spark: SparkSession, output: str) -> DataFrame:
    """Read the quotes written by `start_quotes`."""
    return read_table(spark, output, _QUOTES_SCHEMA)


def session_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding the latest quote and the request count for each session."""

    def merge_sessions(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("requested_at", REQUEST_ID, "is_valid", "pred_real"))
        return (
            df.groupBy("session_id")
            .agg(F.sum("request_count").alias("request_count"), latest.alias("latest"))
            .select("session_id", "request_count", "latest.*")
        )

    return KeyedTable(spark, location, ["session_id"], merge_sessions)


def start_session_quotes(
    spark: SparkSession,
    feed: Feed,
    bundle: str,
    output: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> StreamingQuery:
    """Upsert into the `session_table` at `output`. Late requests never overwrite newer ones."""
    quoter = Quoter.load(spark, bundle, listings, rules)
    table = session_table(spark, output)

    def upsert_sessions(requests_df: DataFrame, notes: dict) -> None:
        quotes_df = quoter.quote(requests_df.filter(F.col("session_id").isNotNull()))
        table.upsert(quotes_df.withColumn("request_count", F.lit(1)), notes)

    return _process_new_requests(feed, table, upsert_sessions)


def request_count_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of request counts and per-rule validation failures by day and district."""

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = {name: F.sum(name) for name in _COUNT_CONDITIONS}
        return df.groupBy("request_day", DISTRICT).agg(*alias_columns(sums))

    return KeyedTable(spark, location, ["request_day", DISTRICT], sum_counts)


def start_request_counts(
    spark: SparkSession,
    feed: Feed,
    bundle: str,
    output: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> StreamingQuery:
    """Upsert into the `request_count_table` at `output`, counting late requests by event date."""
    form = load_form(spark, bundle, listings, rules)
    table = request_count_table(spark, output)

    def upsert_counts(requests_df: DataFrame, notes: dict) -> None:
        increments_df = form.complete(requests_df).select(
            F.col("requested_at").cast("date").alias("request_day"),
            DISTRICT,
            *alias_columns(
                {
                    name: F.expr(condition).cast("long")
                    for name, condition in _COUNT_CONDITIONS.items()
                }
            ),
        )
        table.upsert(increments_df, notes)

    return _process_new_requests(feed, table, upsert_counts)
