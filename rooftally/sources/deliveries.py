"""Read delivered CSV exports as rows of (file_id, file_name, arrived_at, records_before, csv_text).

Exports arrive as a directory of CSV files, or packed into a Parquet table with one delivery per
row. In a directory, a file at `.../file_id=<number>/<name>` uses that ID and any other file gets a
hash of its path and modification time. The modification time also serves as the arrival time.

A delivery is usually one row. A large file is split into chunks, each a CSV string with its own
header, which together contain exactly the same records as the file read whole.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.functions import csv_text
from rooftally.operators.lookup import attach, store_with_size
from rooftally.schema import DELIVERIES, FILE_ID
from rooftally.session import WHOLE_FILE_BYTES, size_limit
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import contains_parquet, read_table

DELIVERY_COLUMNS = (FILE_ID, "file_name", "arrived_at")

_LINES_PER_CHUNK = 10_000
_CHUNK_KEY = [FILE_ID, "position"]


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read exports from a CSV file, a directory of CSV files, or a packed Parquet table."""
    if contains_parquet(spark, location):
        return from_packed(read_table(spark, location, DELIVERIES))
    return read_export_files(spark, [location])


def read_export_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read exports from CSV files or directories. Each is parsed by the tasks that read it."""
    is_large = F.col("_metadata.file_size") > size_limit(spark, WHOLE_FILE_BYTES)
    files_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    contents_df = files_df.filter(~is_large).select(
        *_file_metadata_columns(), F.col("value").alias("csv_text")
    )
    small_files_df = from_packed(contents_df)
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    return (
        small_files_df
        if lines_df.isEmpty()
        else small_files_df.unionByName(from_lines(lines_df))
    )


def arrived_before(cutoff: datetime) -> Column:
    """Return whether a delivery arrived before a wall-clock cutoff, in any session time zone."""
    return F.col("arrived_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _file_metadata_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    explicit_id = F.nullif(
        F.regexp_extract(path, rf"/{FILE_ID}=(-?[0-9]+)/", 1), F.lit("")
    )
    name = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return [
        F.coalesce(explicit_id.cast("bigint"), F.xxhash64(path, modified_at)).alias(
            FILE_ID
        ),
        name.alias("file_name"),
        modified_at.cast("timestamp_ntz").alias("arrived_at"),
    ]


def from_packed(df: DataFrame) -> DataFrame:
    """Build deliveries from a table or stream with one complete export per row."""
    return df.withColumn("records_before", F.lit(0).cast("bigint"))


def from_lines(
    lines_df: DataFrame, lines_per_chunk: int = _LINES_PER_CHUNK
) -> DataFrame:
    """Build chunked deliveries from Spark's text source, which splits a file across tasks.

    Lines are grouped into chunks within each partition. If a chunk starts inside a quoted field,
    the remainder of that record is moved to the chunk where the record began. Only those
    remainders, and a few flags and counts per chunk, are shuffled.
    """
    chunks_df = materialize(_group_lines_into_chunks(lines_df, lines_per_chunk))
    text = F.col("text")
    preceding = _preceding_chunks_window()
    remainder = F.when(
        F.col("in_quotes"), F.coalesce(csv_text.extract_record_remainder(text), text)
    )
    chunks_df = attach(
        chunks_df, store_with_size(_compute_quote_states(chunks_df)), _CHUNK_KEY
    ).withColumn("rest", remainder)
    sorted_remainders = F.sort_array(F.collect_list(F.struct("position", "rest")))[
        "rest"
    ]
    remainders_df = (
        chunks_df.filter("in_quotes")
        .groupBy(FILE_ID, "began")
        .agg(F.array_join(sorted_remainders, ""))
    )
    text_after_remainder = F.substr(text, F.coalesce(F.length("rest"), F.lit(0)) + 1)
    aligned_df = attach(
        chunks_df,
        store_with_size(remainders_df.toDF(*_CHUNK_KEY, "ending")),
        _CHUNK_KEY,
    ).select(
        *DELIVERY_COLUMNS,
        "position",
        F.concat_ws("", text_after_remainder, "ending").alias("text"),
    )

    chunk_stats_df = aligned_df.select(
        *_CHUNK_KEY,
        F.size(csv_text.split_records(text)).alias("records"),
        csv_text.extract_first_record(text).alias("first"),
    )
    headers_and_offsets_df = chunk_stats_df.select(
        *_CHUNK_KEY,
        F.first(F.when(F.col("records") > 0, F.col("first")), True)
        .over(preceding)
        .alias("header"),
        F.greatest(F.sum("records").over(preceding) - 1, F.lit(0)).alias(
            "records_before"
        ),
    )
    return attach(
        aligned_df, store_with_size(headers_and_offsets_df), _CHUNK_KEY
    ).select(
        *DELIVERY_COLUMNS,
        "records_before",
        F.concat_ws("\n", "header", "text").alias("csv_text"),
    )


def _preceding_chunks_window():
    file_window = Window.partitionBy(FILE_ID).orderBy("position")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def _group_lines_into_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch["split"].to_numpy()
            is_chunk_start = (splits != np.roll(splits, 1)) | (
                np.arange(len(batch)) % lines_per_chunk == 0
            )
            chunks = pa.ListArray.from_arrays(
                [*np.flatnonzero(is_chunk_start), len(batch)], batch["text"]
            )
            yield batch.filter(is_chunk_start).set_column(
                0, "text", pc.binary_join(chunks, "\n")
            )

    numbered_df = lines_df.selectExpr(
        "value AS text",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line_no) AS position",
        "struct(_metadata.file_path, _metadata.file_modification_time) AS file",
    )
    chunks_df = numbered_df.mapInArrow(
        build_chunks, numbered_df.schema
    ).withColumnRenamed("file", "_metadata")
    text = F.concat("text", F.lit("\n")).alias("text")
    return chunks_df.select(*_file_metadata_columns(), "position", text)


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Find whether each chunk starts `in_quotes` and the last prior chunk where a record `began`.

    A chunk either preserves or toggles its initial quote state, or resets it to a fixed value. The
    current state is therefore the state after the last reset, with every later toggle applied.
    """
    text = F.col("text")
    preceding = _preceding_chunks_window()
    transitions_df = chunks_df.select(
        *_CHUNK_KEY,
        csv_text.ends_in_quotes(text, False).alias("opens"),
        csv_text.ends_in_quotes(text, True).alias("stays_open"),
        csv_text.extract_record_remainder(text).isNotNull().alias("closes"),
        F.when(text.contains('"'), F.col("position")).alias("quoted_at"),
    )
    # An unclosed quote is treated as literal text, so no field is open after a file's last quote.
    has_later_quote = F.col("position") < F.max("quoted_at").over(
        Window.partitionBy(FILE_ID)
    )
    transitions_df = transitions_df.withColumns(
        {
            name: F.col(name) & F.coalesce(has_later_quote, F.lit(False))
            for name in ("opens", "stays_open")
        }
    )
    toggle_count = F.coalesce(
        F.sum(F.col("opens").cast("int")).over(preceding), F.lit(0)
    )
    toggles_before_reset = F.max(
        F.when(F.col("opens") == F.col("stays_open"), F.col("flips"))
    ).over(preceding)
    record_start_position = F.when(
        ~F.col("in_quotes") | F.col("closes"), F.col("position")
    )
    return (
        transitions_df.withColumn("flips", toggle_count)
        .withColumn(
            "in_quotes",
            (F.col("flips") - F.coalesce(toggles_before_reset, F.lit(0))) % 2 == 1,
        )
        .select(
            *_CHUNK_KEY,
            "in_quotes",
            F.max(record_start_position).over(preceding).alias("began"),
        )
    )
