"""Test that each stream matches its reference SQL after restarts between and within batches."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rooftally.operators.scoring import BundleError
from rooftally.queries import inputs, streams_sql
from rooftally.schema import ROW_ID
from rooftally.sources.tables import read_table
from rooftally.streaming import listings, requests
from rooftally.streaming.feeds import Feed, create_backfill_feed
from tests import samples
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
    stop_before_commit,
)


@dataclass(frozen=True)
class StreamCase:
    table: str
    start: Callable
    read: Callable
    sql: str

    def land(self, data_dir: str, landing: Path, half: int) -> None:
        """Write half of the input table to the landing directory, using CSV files for exports."""
        rows = pq.read_table(f"{data_dir}/{self.table}")
        rows = rows.take(list(range(half, len(rows), 2)))
        if self.table != inputs.EXPORTS_FILE:
            samples.write_tables(landing, {f"half-{half}": rows})
            return
        for row in rows.to_pylist():
            samples.land_export(landing, row["file_id"], row["csv_text"])

    def run(self, spark, data_dir: str, landing: Path, output: Path) -> None:
        model_paths = {
            "bundle": data_dir,
            "listings": f"{data_dir}/{inputs.ARCHIVE_FILE}",
        }
        paths = {
            "output": str(output),
            **(model_paths if self.table == inputs.REQUESTS_FILE else {}),
        }
        self.start(spark, Feed(str(landing)), **paths).awaitTermination()

    def check(self, spark, data_dir: str, output: Path) -> None:
        expected = run_duckdb_query(self.sql, data_dir)
        assert_same_rows(
            self.read(spark, str(output)).select(*expected.column_names), expected
        )


STREAM_CASES = {
    "exports": StreamCase(
        inputs.EXPORTS_FILE,
        listings.start_export_ingest,
        listings.read_ingested,
        streams_sql.STREAM_EXPORT_FILES,
    ),
    "distinct": StreamCase(
        inputs.RAW_FILE,
        listings.start_distinct_listings,
        listings.read_distinct_listings,
        streams_sql.STREAM_DISTINCT_LISTINGS,
    ),
    "encodings": StreamCase(
        inputs.ARCHIVE_FILE,
        listings.start_target_encoding,
        read_table,
        streams_sql.STREAM_TARGET_ENCODING,
    ),
    "quotes": StreamCase(
        inputs.REQUESTS_FILE,
        requests.start_quotes,
        requests.read_quotes,
        streams_sql.STREAM_QUOTES,
    ),
    "sessions": StreamCase(
        inputs.REQUESTS_FILE,
        requests.start_session_quotes,
        read_table,
        streams_sql.STREAM_SESSION_QUOTES,
    ),
    "counts": StreamCase(
        inputs.REQUESTS_FILE,
        requests.start_request_counts,
        read_table,
        streams_sql.STREAM_REQUEST_COUNTS,
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_replaying_uncommitted_batch_is_idempotent(spark, odd_dir, tmp_path, name):
    stream = STREAM_CASES[name]
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    stream.land(odd_dir, landing, 0)
    stream.run(spark, odd_dir, landing, output)
    # Delete the commit log entry to simulate a crash just after the batch was written.
    for entry in ("0", ".0.crc"):
        (output / "_checkpoint" / "commits" / entry).unlink()
    stream.land(odd_dir, landing, 1)
    stream.run(spark, odd_dir, landing, output)
    stream.check(spark, odd_dir, output)


@pytest.mark.parametrize("name", ["encodings", "counts"])
def test_restart_recovers_batch_interrupted_during_write(
    spark, odd_dir, tmp_path, name
):
    stream = STREAM_CASES[name]
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    stream.land(odd_dir, landing, 1)
    with stop_before_commit("output"), pytest.raises(StreamingQueryException):
        stream.run(spark, odd_dir, landing, output)
    stream.land(odd_dir, landing, 0)
    stream.run(spark, odd_dir, landing, output)
    stream.check(spark, odd_dir, output)


def test_running_stream_ingests_late_files_and_quarantines_rows_with_extra_fields(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()
    text = (
        samples.make_export_csv([samples.advert(), samples.advert(num_floors="40")])
        + "2"
        + "," * 11
    )
    query = listings.start_export_ingest(
        spark, Feed(str(landing), interval="0.2 seconds"), output
    )
    try:
        for file_id, weeks_old in ((1, 0), (2, 5)):
            upload = samples.land_export(tmp_path / "upload", file_id, text)
            os.utime(upload, (0, time.time() - weeks_old * 7 * 86_400))
            upload.parent.rename(landing / upload.parent.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        listings.read_ingested(spark, output), "file_id", ROW_ID
    ) == [(1, 0), (2, 0)]
    quarantined = listings.read_ingest_quarantine(spark, output)
    assert collect_sorted_rows(quarantined, "file_id", ROW_ID) == [(1, 2), (2, 2)]


def test_large_export_with_special_chars_in_name_streams_in_splits(
    spark, cluster_sized, tmp_path
):
    addresses = [f"{i}\nlines" for i in range(40)]
    text = samples.make_export_csv(
        [samples.advert(address=address) for address in addresses]
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "may [1+2] 100%20.csv").write_bytes(text.encode())
    query = listings.start_export_ingest(
        spark, Feed(f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    query.awaitTermination()
    ingested = listings.read_ingested(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(ingested, ROW_ID, "address") == list(
        enumerate(addresses)
    )


def test_stream_fails_to_start_without_bundle(spark, tmp_path):
    with pytest.raises(BundleError):
        requests.start_quotes(
            spark, Feed(str(tmp_path)), f"{tmp_path}/bundle", f"{tmp_path}/out"
        )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    feed = create_backfill_feed(spark, f"{odd_dir}/{inputs.RAW_FILE}", batches=3)
    query = listings.start_distinct_listings(spark, feed, str(tmp_path))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        200,
        200,
        200,
    ]
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backfill_streams_multi_file_table_in_place(spark, tmp_path):
    spark.range(0, 50, 1, 5).write.parquet(str(tmp_path / "table"))
    feed = create_backfill_feed(spark, str(tmp_path / "table"), batches=2)
    assert feed == Feed(str(tmp_path / "table"), files_per_batch=3)
    assert (
        create_backfill_feed(spark, feed.location, batch_bytes=600).bytes_per_batch
        == 600
    )
