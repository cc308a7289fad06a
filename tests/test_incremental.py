"""Tests for incremental tables under replayed, late-arriving and interrupted updates."""

import random
from datetime import datetime

import pytest

from rooftally.operators.encoding import fit_target_encoding
from rooftally.operators.split import derive_label
from rooftally.plans import incremental
from rooftally.plans.encodings import run_refresh_encodings
from rooftally.plans.incremental import (
    CleanedTable,
    CurrentExports,
    run_refresh_cleaned,
)
from rooftally.schema import ADDRESS, ARCHIVE_LISTINGS, BEDROOMS, DELIVERIES, PRICE
from rooftally.settings import CleaningRules
from rooftally.sources.deliveries import from_packed
from rooftally.sources.tables import read_table, write_table
from rooftally.sources.versions import VersionedTable
from tests import samples
from tests.samples import advert, make_delivery, make_export_csv
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    df_from_dicts,
    collect_sorted_rows,
    stop_before_commit,
)


def batch(spark, *deliveries: tuple[int, str, int, list[str]]):
    rows = [
        make_delivery(
            file_id,
            name,
            day,
            make_export_csv([advert(address=text) for text in addresses]),
        )
        for file_id, name, day, addresses in deliveries
    ]
    return from_packed(df_from_dicts(spark, rows, DELIVERIES))


def test_merge_keeps_latest_delivery_per_file_name(spark, tmp_path):
    table = CurrentExports(spark, str(tmp_path))
    first = batch(
        spark, (1, "a", 5, ["a1", "a2"]), (2, "b", 5, ["b1"]), (3, "c", 5, ["c1"])
    )
    second = batch(
        spark, (4, "a", 5, ["resent"]), (5, "b", 4, ["late"]), (0, "c", 6, [])
    )
    assert list(map(table.merge, (first, second, second, first))) == [3, 2, 0, 0]
    assert collect_sorted_rows(table.read(), "file_name", ADDRESS) == [
        ("a", "resent"),
        ("b", "b1"),
    ]


def test_retrying_interrupted_merge_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    table = CurrentExports(spark, str(tmp_path))
    table.merge(batch(spark, (1, "a", 1, ["old"])))
    newer_batch = batch(spark, (2, "a", 2, ["new"]))
    with stop_before_commit("ledger"), pytest.raises(SimulatedCrash):
        table.merge(newer_batch)
    assert collect_sorted_rows(table.read(), ADDRESS) == [("old",)]
    table.merge(newer_batch)
    assert collect_sorted_rows(table.read(), ADDRESS) == [("new",)]

    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    table.merge(batch(spark, (3, "b", 2, ["other"])))
    compacted = VersionedTable(spark, str(tmp_path / "records"))
    assert len(compacted.current().parts) == 1
    for df in (compacted.read(), table.read()):
        assert collect_sorted_rows(df, ADDRESS) == [("new",), ("other",)]


def test_refresh_reevaluates_existing_records(spark, tmp_path):
    def make_listing(address: str, price: int, bedrooms: str | None) -> dict:
        return advert(address=address, num_bed_rooms=bedrooms, **{PRICE: str(price)})

    old_rows = [
        make_listing("stays", 50, "2"),
        make_listing("refilled", 51, None),
        make_listing("outlier", 900, "2"),
    ]
    new_rows = [make_listing(f"new {i}", 50 + i, "6") for i in range(3)]
    files = [
        make_delivery(1, "a", 0, make_export_csv(old_rows)),
        make_delivery(2, "b", 3, make_export_csv(new_rows)),
    ]
    samples.write_tables(tmp_path, {"files": samples.table(files, DELIVERIES)})
    source_path = str(tmp_path / "files.parquet")
    table_path = str(tmp_path / "cleaned")

    initial_changes = run_refresh_cleaned(
        spark, source_path, table_path, before=datetime(2024, 10, 1)
    )
    assert collect_sorted_rows(initial_changes, "change_kind") == [("inserted",)] * 3
    with stop_before_commit("cleaned"), pytest.raises(SimulatedCrash):
        run_refresh_cleaned(spark, source_path, table_path)
    assert_same_rows(read_table(spark, table_path), initial_changes.drop("change_kind"))

    changes = run_refresh_cleaned(spark, source_path, table_path)
    assert collect_sorted_rows(changes, ADDRESS, "change_kind", BEDROOMS) == [
        *((f"new {i}", "inserted", 6) for i in range(3)),
        ("outlier", "deleted", 2),
        ("refilled", "updated", 6),
        ("stays", "unchanged", 2),
    ]
    version = VersionedTable(spark, table_path).latest()
    assert (
        collect_sorted_rows(
            run_refresh_cleaned(spark, source_path, table_path), "change_kind"
        )
        == [("unchanged",)] * 5
    )
    assert VersionedTable(spark, table_path).latest() == version


def test_refresh_deduplicates_without_reparsing_old_deliveries(spark, tmp_path):
    table = CleanedTable(spark, str(tmp_path))
    table.refresh(batch(spark, (5, "a", 1, ["reposted", "kept"])))
    next_batch = batch(spark, (5, "a", 1, ["never parsed"]), (2, "b", 2, ["reposted"]))
    assert collect_sorted_rows(
        table.refresh(next_batch), "file_id", ADDRESS, "change_kind"
    ) == [
        (2, "reposted", "inserted"),
        (5, "kept", "unchanged"),
        (5, "reposted", "deleted"),
    ]
    with pytest.raises(ValueError, match="other ranges"):
        CleanedTable(spark, str(tmp_path), CleaningRules(area=(1, 9))).refresh(
            next_batch
        )


def test_incremental_encoding_matches_full_fit(spark, tmp_path):
    rows = samples.listings(90, random.Random(4))
    batches = {"old": rows[:60], "new": rows[60:]}
    for name, batch_rows in batches.items():
        samples.write_tables(
            tmp_path, {name: samples.table(batch_rows, ARCHIVE_LISTINGS)}
        )
    for name in ("old", "new", "new", "old"):
        encodings = run_refresh_encodings(
            spark, f"{tmp_path}/{name}.parquet", f"{tmp_path}/store"
        )
    full_fit = fit_target_encoding(
        derive_label(df_from_dicts(spark, rows, ARCHIVE_LISTINGS))
    )
    assert_same_rows(
        encodings.select("cat_col", "category", "encoded"), full_fit.mappings
    )
    housing_types = encodings.filter("cat_col = 'type_of_housing'")
    assert collect_sorted_rows(
        housing_types.groupBy().sum("listing_count", "added_count")
    ) == [(90, 30)]


def test_encoding_refresh_skips_unchanged_source_and_replaces_stats_on_change(
    spark, tmp_path
):
    rows = samples.listings(80, random.Random(5))
    source_path = f"{tmp_path}/cleaned"
    table = VersionedTable(spark, f"{tmp_path}/store")
    for source_rows, expected_version in (
        (rows[:40], 1),
        (rows[39::-1], 1),
        (rows, 2),
        (rows[70:], 3),
    ):
        listings = write_table(
            df_from_dicts(spark, source_rows, ARCHIVE_LISTINGS).coalesce(1), source_path
        )
        run_refresh_encodings(spark, source_path, table.location)
        stored = read_table(spark, table.location).select(
            "cat_col", "category", "encoded"
        )
        assert_same_rows(stored, fit_target_encoding(derive_label(listings)).mappings)
        assert table.newest() == expected_version


def test_deliveries_with_no_retained_records_are_ingested_once(spark, tmp_path):
    texts = [
        make_export_csv([advert()]),
        make_export_csv([]),
        make_export_csv([]) + "0" + "," * 11,
    ]
    files = [make_delivery(file_id, "a", 0, text) for file_id, text in enumerate(texts)]
    deliveries = from_packed(df_from_dicts(spark, files, DELIVERIES))
    table = CleanedTable(spark, str(tmp_path))
    table.refresh(deliveries)
    written_paths = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(table.refresh(deliveries), "change_kind") == [
        ("unchanged",)
    ]
    assert set(tmp_path.rglob("*")) == written_paths
    assert collect_sorted_rows(table.read_quarantine(), "file_id", "problem") == [
        (2, "too_many_fields")
    ]
