"""Deduplication of reposted listings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.schema import ADVERT_COLUMNS, ROW_ID
from rooftally.session import ROWS_PER_TASK, size_limit

# Target partition size. A task holds the full text of each of its distinct rows in memory.
_PORTION_ROWS = 250_000
# Buckets are much smaller than a partition, so only heavy duplication pushes one past that target.
_BUCKETS_PER_PORTION = 64
# Above this partition count, a task buffers its entire input before writing shuffle output.
_UNBUFFERED_PARTITIONS = "spark.shuffle.sort.bypassMergeThreshold"


def dedup_listings(
    listings: DataFrame,
    ids: Sequence[str] = (ROW_ID,),
    columns: Sequence[str] = ADVERT_COLUMNS,
) -> DataFrame:
    """Deduplicate on `columns`, returning the lowest ID, those columns and a `copies` count.

    Nulls compare equal, and all other columns are dropped. This uses an aggregation rather than a
    window, so duplicates of a heavily reposted listing are combined before the shuffle.

    For large tables, map-side aggregation is limited to those hot keys, because it makes a task
    hold all the text it scans in memory. Hot keys are detected by counting rows per hash bucket.
    All other rows are shuffled unaggregated into partitions of bounded size. `listings` is scanned
    several times, so it should be materialized.
    """
    row_count = listings.count()
    max_task_rows = size_limit(listings.sparkSession, ROWS_PER_TASK)
    if row_count <= max_task_rows:
        return _firsts(listings, ids, columns)
    target_rows = min(_PORTION_ROWS, max_task_rows)
    bypass_threshold = int(
        listings.sparkSession.conf.get(_UNBUFFERED_PARTITIONS, "200")
    )
    # Grow partitions to the row limit first, since that uses less memory than buffering a scan.
    num_partitions = max(
        min(math.ceil(row_count / target_rows), bypass_threshold),
        math.ceil(row_count / max_task_rows),
    )
    bucket = F.pmod(F.xxhash64(*columns), F.lit(num_partitions * _BUCKETS_PER_PORTION))
    bucket_counts = listings.groupBy(bucket.alias("bucket")).count()
    hot_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("count") > target_rows).collect()
    ]
    if not hot_buckets:
        return _firsts(listings.repartition(num_partitions, *columns), ids, columns)
    deduped_hot_df = _firsts(listings.filter(bucket.isin(hot_buckets)), ids, columns)
    remaining_df = listings.filter(~bucket.isin(hot_buckets)).repartition(
        num_partitions, *columns
    )
    return _firsts(remaining_df, ids, columns).unionByName(deduped_hot_df)


def _firsts(
    listings: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    copy_count = F.count("*").alias("copies")
    if len(ids) == 1:
        deduped_df = listings.groupBy(*columns).agg(
            F.min(ids[0]).alias(ids[0]), copy_count
        )
        return deduped_df.select(*ids, *columns, "copies")
    deduped_df = listings.groupBy(*columns).agg(
        _min_pair(*ids).alias("first"), copy_count
    )
    return deduped_df.select("first.*", *columns, "copies")


def _min_pair(major: str, minor: str) -> Column:
    """Build an aggregate for the minimum pair of longs, avoiding the sort `min(struct)` needs.

    The pair is packed into a decimal that fits all but one bit, so even and odd values of `minor`
    are aggregated separately.
    """
    radix = f"{2**63}BD"
    packed_key = f"CAST(`{major}` AS decimal(19)) * {radix} + (shiftright(`{minor}`, 1) + {2**62})"

    def min_for_parity(parity: int) -> Column:
        min_key = f"min(IF(`{minor}` & 1 = {parity}, {packed_key}, NULL))"
        low_bits = f"pmod({min_key}, {radix})"
        pair = (
            f"({min_key} - {low_bits}) DIV {radix} AS `{major}`,"
            f" (bigint({low_bits}) - {2**62}) * 2 + {parity} AS `{minor}`"
        )
        return F.expr(f"IF({min_key} IS NULL, NULL, struct({pair}))")

    return F.least(min_for_parity(0), min_for_parity(1))


def total_copies() -> Column:
    """Build an aggregate that recovers the input row count from the `dedup_listings` output."""
    return F.coalesce(F.sum("copies"), F.lit(0))
