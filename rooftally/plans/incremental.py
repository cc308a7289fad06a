"""Versioned tables that are updated incrementally as new deliveries arrive."""

import logging
from datetime import datetime
from posixpath import join
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import records
from rooftally.operators.changes import (
    CHANGE_KINDS,
    UNCHANGED,
    diff_states,
    apply_changes,
)
from rooftally.operators.dedup import dedup_listings
from rooftally.operators.lookup import SizedTable, attach, store_with_size
from rooftally.plans.cleaning import remove_outliers_and_impute, get_valid_postings
from rooftally.schema import CLEANED_LISTINGS, FILE_ID, RECORD_IDS
from rooftally.settings import CleaningRules
from rooftally.sources.deliveries import (
    DELIVERY_COLUMNS,
    arrived_before,
    read_deliveries,
)
from rooftally.sources.scratch import scratch_scope, materialize
from rooftally.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Compact the records table once it has more than this many parts.
MAX_PARTS = 16


class CurrentExports:
    """Raw records from the latest delivery of each file name.

    A merge parses and writes only deliveries that are new or supersede a stored one. Their records
    are appended first and become visible once the atomically replaced ledger references their
    `load_id`. Records from superseded deliveries or interrupted merges stay hidden until compaction
    removes them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._records = VersionedTable(spark, join(location, "records"))
        self._ledger = VersionedTable(spark, join(location, "ledger"))

    @scratch_scope()
    def merge(self, deliveries: DataFrame) -> int:
        """Upsert deliveries by file name and return the number applied.

        The merge is idempotent and handles out-of-order deliveries.
        """
        load_id = uuid4().hex
        candidates_df = deliveries.select(
            *DELIVERY_COLUMNS, F.lit(load_id).alias("load_id")
        )
        ledger_exists = self._ledger.latest() is not None
        if ledger_exists:
            candidates_df = candidates_df.unionByName(self._ledger.read())
        is_new = F.col("load_id") == load_id
        # Break ties in favour of the stored entry, so replaying a delivery is a no-op.
        latest_entry = F.max(
            F.struct("arrived_at", FILE_ID, (~is_new).alias("is_stored"), "load_id")
        )
        latest_df = candidates_df.groupBy("file_name").agg(latest_entry.alias("newest"))
        ledger = store_with_size(
            latest_df.select("file_name", "newest.*").drop("is_stored")
        )
        new_entries_df = ledger.frame.filter(is_new).select(FILE_ID, "load_id")
        new_count = new_entries_df.count()
        if ledger_exists and new_count == 0:
            return 0

        new_deliveries_df = attach(
            deliveries, ledger.covering(new_entries_df), [FILE_ID]
        ).filter(is_new)
        self._records.append(
            records.parse_exports(new_deliveries_df).withColumn(
                "load_id", F.lit(load_id)
            )
        )
        self._ledger.replace(ledger.frame, {"rows": ledger.rows, "size": ledger.size})
        if len(self._records.current().parts) > MAX_PARTS:
            self._records.replace(self._current())
        return new_count

    def _current(self) -> DataFrame:
        metadata = self._ledger.notes()
        entries_df = self._ledger.read().select(
            FILE_ID, "load_id", F.lit(True).alias("is_current")
        )
        ledger = SizedTable(entries_df, metadata["rows"], metadata["size"])
        flagged_df = attach(self._records.read(), ledger, [FILE_ID, "load_id"])
        return flagged_df.filter("is_current").drop("is_current")

    def read(self) -> DataFrame:
        """Return the successfully parsed records from the current deliveries."""
        return records.accepted_records(self._current(), "file_name")

    def read_quarantine(self) -> DataFrame:
        """Return the malformed records from the current deliveries."""
        return records.rejected_records(self._current())


class CleanedTable:
    """Cleaned listings from all exports ingested so far.

    New exports shift outlier fences and medians, so existing records must be re-evaluated. A staging
    table holds them after type conversion but before outlier removal, which avoids reparsing their
    deliveries. A ledger has one row per ingested delivery and one per malformed record.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: CleaningRules = CleaningRules()
    ):
        self._listings = VersionedTable(spark, location)
        self._adverts = VersionedTable(spark, join(location, "adverts"))
        self._ledger = VersionedTable(spark, join(location, "ledger"))
        self._rules = rules

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Ingest new deliveries and return every row with its `change_kind`.

        If no row changes, the stored table is left untouched.
        """
        self._take_in(deliveries)
        cleaned_df = remove_outliers_and_impute(
            self._adverts.read(), self._rules, RECORD_IDS
        )
        if self._listings.latest() is None:
            self._listings.replace(cleaned_df)
            return diff_states(cleaned_df.limit(0), self._listings.read(), RECORD_IDS)

        change_counts = Observation()
        count_exprs = (
            F.count_if(F.col("change_kind") == kind).alias(kind)
            for kind in CHANGE_KINDS
        )
        changes_df = materialize(
            diff_states(self._listings.read(), cleaned_df, RECORD_IDS).observe(
                change_counts, *count_exprs
            )
        )
        log.info("Refreshing %s: %s", self._listings.location, change_counts.get)
        if change_counts.get[UNCHANGED] < sum(change_counts.get.values()):
            self._listings.replace(
                apply_changes(changes_df), {"report": change_counts.get}
            )
        return changes_df

    def read_quarantine(self) -> DataFrame:
        """Return the malformed records from all ingested deliveries."""
        return records.rejected_records(self._ledger.read())

    @scratch_scope()
    def _take_in(self, deliveries: DataFrame) -> None:
        metadata = {
            "ranges": {
                name: list(bounds) for name, bounds in self._rules.ranges.items()
            }
        }
        existing_df = self._adverts.read() if self._adverts.latest() else None
        if (
            existing_df is not None
            and self._adverts.notes()["ranges"] != metadata["ranges"]
        ):
            raise ValueError(f"{self._listings.location} was built with other ranges.")
        if self._ledger.latest():
            entries_df = self._ledger.read().filter(F.isnull("problem"))
            seen_files = store_with_size(
                entries_df.select(FILE_ID, F.lit(True).alias("is_seen"))
            )
            deliveries = attach(deliveries, seen_files, [FILE_ID]).filter(
                F.isnull("is_seen")
            )
            if deliveries.isEmpty():
                return
        columns = ["advert", *CLEANED_LISTINGS]
        parsed_df = materialize(records.parse_exports(deliveries))
        raw_df = records.accepted_records(parsed_df)
        postings_df = materialize(
            get_valid_postings(raw_df, self._rules).select(*RECORD_IDS, *columns)
        )
        if existing_df is not None:
            postings_df = postings_df.unionByName(existing_df)
        # If the job fails between these two writes, a retry re-ingests and deduplicates the records.
        self._adverts.replace(
            dedup_listings(postings_df, RECORD_IDS, columns).drop("copies"), metadata
        )
        ingested_files_df = deliveries.select(FILE_ID, "file_name").distinct()
        self._ledger.append(
            records.rejected_records(parsed_df).unionByName(ingested_files_df, True)
        )


def run_merge_exports(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Merge the deliveries at `source` into the raw table at `table` and return its contents."""
    current_exports = CurrentExports(spark, table)
    log.info(
        "%d deliveries are new", current_exports.merge(read_deliveries(spark, source))
    )
    return current_exports.read()


def run_refresh_cleaned(
    spark: SparkSession,
    source: str,
    table: str,
    before: datetime | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Refresh the cleaned table at `table` from the exports at `source`.

    Deliveries that arrived at or after `before` are left for a later refresh.
    """
    deliveries = read_deliveries(spark, source)
    if before is not None:
        deliveries = deliveries.filter(arrived_before(before))
    return CleanedTable(spark, table, rules).refresh(deliveries)
