"""Streaming file sources and micro-batch sizing."""

import math
import re
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rooftally.schema import DELIVERIES, ColumnTypes, to_ddl
from rooftally.session import compute_task_count
from rooftally.sources.deliveries import from_packed, read_export_files
from rooftally.sources.scratch import create_scratch_folder
from rooftally.sources.tables import contains_parquet, summarize_files

_MIN_ROWS_PER_TASK = 15_000
_BACKFILL_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads from a landing directory.

    With a trigger `interval` such as "1 minute", the query runs indefinitely. Without one, it
    processes the available files and stops, and the next run resumes from that point. If set,
    `bytes_per_batch` limits the micro-batch size instead of `files_per_batch`.
    """

    location: str
    files_per_batch: int = 1000
    interval: str | None = None
    bytes_per_batch: int | None = None

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.bytes_per_batch:
            return reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def rows(self, spark: SparkSession, schema: ColumnTypes) -> DataFrame:
        """Stream rows from incoming Parquet files."""
        return (
            self._reader(spark)
            .schema(to_ddl(schema))
            .parquet(self.location)
            .select(*schema)
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream incoming CSV paths, or packed exports if the directory already has Parquet."""
        if contains_parquet(spark, self.location):
            return self.rows(spark, DELIVERIES)
        reader = (
            self._reader(spark).format("binaryFile").option("recursiveFileLookup", True)
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        return reader.schema(schema).load(self.location).select("path")


def read_batch_deliveries(batch_df: DataFrame) -> DataFrame:
    """Read the exports in a `Feed.arrivals` micro-batch, using the same reader as batch jobs."""
    if "path" not in batch_df.columns:
        return from_packed(batch_df)
    spark = batch_df.sparkSession
    # Escape paths because readers treat them as globs. The feed's batch limit bounds the collect.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch_df.collect()
    ]
    if not paths:
        return from_packed(spark.createDataFrame([], to_ddl(DELIVERIES)))
    return read_export_files(spark, paths)


def create_backfill_feed(
    spark: SparkSession,
    location: str,
    batches: int = 2,
    batch_bytes: int = _BACKFILL_BATCH_BYTES,
) -> Feed:
    """Create a feed that replays a Parquet table in about `batches` micro-batches.

    Larger tables use more batches, of `batch_bytes` each. A table with enough files is streamed in
    place. Otherwise it is first copied, in order and unchanged, into files small enough for each
    batch to keep the cluster busy.
    """
    df = spark.read.parquet(location)
    if len(df.inputFiles()) < max(batches, 2):
        location = join(create_scratch_folder(spark), "feed")
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_file = math.ceil(
            rows_per_batch
            / compute_task_count(spark, rows_per_batch, _MIN_ROWS_PER_TASK)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        df = spark.read.schema(df.schema).parquet(location)
    if summarize_files(spark, location).size > batches * batch_bytes:
        return Feed(location, bytes_per_batch=batch_bytes)
    return Feed(location, math.ceil(len(df.inputFiles()) / batches))
