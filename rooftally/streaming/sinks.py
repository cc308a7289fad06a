"""Exactly-once streaming sinks.

Each query stores its checkpoint inside its output location, so the two are always moved, restored
or deleted together.
"""

from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rooftally.sources.scratch import scratch_scope
from rooftally.sources.versions import VersionedTable
from rooftally.streaming.feeds import Feed
from rooftally.streaming.state import state_on_disk


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, feed: Feed, output: str
) -> StreamingQuery:
    checkpoint_dir = join(output, "_checkpoint")
    with state_on_disk(stream_df.sparkSession):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**feed.trigger)
            .start()
        )


def append_to_table(stream_df: DataFrame, feed: Feed, output: str) -> StreamingQuery:
    """Append to Parquet using Spark's file sink, whose metadata log hides uncommitted batches."""
    writer = stream_df.writeStream.format("parquet").option("path", output)
    return _start_query(stream_df, writer, feed, output)


def for_each_batch(
    stream_df: DataFrame,
    feed: Feed,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, dict], None],
) -> StreamingQuery:
    """Call `write_batch(batch_df, notes)` once per micro-batch.

    The callback must commit `notes` to the table so that replayed batches can be detected.
    """

    @scratch_scope()
    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch", -1):
            write_batch(batch_df, {"batch": batch_id})
        else:
            # A replayed batch must still be evaluated to rebuild the streaming state.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        stream_df,
        stream_df.writeStream.foreachBatch(write_if_uncommitted),
        feed,
        table.location,
    )
