"""Tests for cleaning datasets that exceed the per-task row limit. All listings are synthetic."""

import pytest
from pyspark.sql import functions as F

from rooftally.operators import dedup
from rooftally.plans import cleaning, rejects
from rooftally.queries import cleaning_sql, inputs
from rooftally.queries.catalog import QUERIES
from rooftally.schema import PRICE, RAW_LISTINGS, ROW_ID
from rooftally.session import ROWS_PER_TASK
from tests.samples import advert
from tests.support import (
    assert_same_rows,
    df_from_dicts,
    collect_sorted_rows,
    run_duckdb_query,
)


def make_listings_at_addresses(spark, address_numbers: list[int], **overrides: str):
    """Build a raw DataFrame with one listing per address number. Repeats create duplicates."""
    rows = [
        {ROW_ID: i, **advert(address=str(n), **overrides)}
        for i, n in enumerate(address_numbers)
    ]
    return df_from_dicts(spark, rows, RAW_LISTINGS)


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def portion_counts(spark, monkeypatch):
    """Record each dedup input's partition count, targeting 2 rows per partition (at most 4)."""
    counts, original_firsts = [], dedup._firsts

    def firsts_spy(listings, ids, columns):
        counts.append(listings.rdd.getNumPartitions())
        return original_firsts(listings, ids, columns)

    monkeypatch.setattr(dedup, "_PORTION_ROWS", 2)
    monkeypatch.setattr(dedup, "_firsts", firsts_spy)
    monkeypatch.setattr(dedup, "size_limit", lambda _, name: {ROWS_PER_TASK: 4}[name])
    return counts


@pytest.fixture(scope="module")
def many_adverts(spark, tmp_path_factory) -> str:
    """Create a data directory with 500 distinct listings, a fifth with a null floor count."""
    data_dir = tmp_path_factory.mktemp("adverts")
    floors = F.expr("IF(row_id % 5 > 0, string(row_id % 5), NULL)")
    raw_df = make_listings_at_addresses(spark, list(range(500))).withColumn(
        "num_floors", floors
    )
    raw_df.write.parquet(str(data_dir / inputs.RAW_FILE))
    return str(data_dir)


@pytest.mark.parametrize("copies", [2, 300])
def test_removes_duplicates_with_bounded_partition_size(spark, cluster_sized, copies):
    raw_df = make_listings_at_addresses(spark, [*range(500), *[7] * (copies - 1)])
    valid_df = cleaning.get_valid_listings(raw_df)
    expected = [(i, copies if i == 7 else 1) for i in range(500)]
    assert collect_sorted_rows(valid_df, ROW_ID, "copies") == expected
    assert max_partition_size(valid_df) <= 50


def test_rejected_listings_joins_only_duplicate_candidates(
    spark, either_size, monkeypatch
):
    join_sizes, original_attach = [], rejects.attach

    def attach_spy(rows, table, keys):
        join_sizes.append((rows.count(), table.rows))
        return original_attach(rows, table, keys)

    monkeypatch.setattr(rejects, "attach", attach_spy)
    raw_df = make_listings_at_addresses(
        spark, [*range(300), *range(20)], num_floors="16"
    )
    assert collect_sorted_rows(
        rejects.rejected_listings(raw_df), ROW_ID, "reason", "first_row_id"
    ) == [
        *((i, "floors_range", None) for i in range(300)),
        *((300 + i, "repeat", i) for i in range(20)),
    ]
    [(row_count, lookup_count)] = join_sizes
    assert lookup_count == 20 and 40 <= row_count < 70


@pytest.mark.parametrize(("rows", "portions"), [(300, 150), (600, 200), (1000, 250)])
def test_partitions_grow_to_row_limit_before_scans_buffer(
    spark, portion_counts, rows, portions
):
    cleaning.distinct_listings(make_listings_at_addresses(spark, list(range(rows))))
    assert portion_counts == [portions]


def test_nulls_are_imputed_without_buffering_scans(spark, many_adverts, portion_counts):
    imputed_df = QUERIES["impute_median_cascade"](spark, many_adverts)
    assert_same_rows(
        imputed_df, run_duckdb_query(cleaning_sql.IMPUTE_MEDIAN_CASCADE, many_adverts)
    )
    assert portion_counts == [200]


def test_quartiles_are_estimated_without_buffering_scans(
    spark, many_adverts, portion_counts
):
    estimates = QUERIES["approx_group_quartiles"](spark, many_adverts)
    [price] = (
        run_duckdb_query(cleaning_sql.FILTER_VALID_RANGES, many_adverts)[PRICE]
        .unique()
        .to_pylist()
    )
    assert collect_sorted_rows(estimates, "listing_count", "q1", "q3") == [
        (400, price, price)
    ]
    assert portion_counts == [200]
