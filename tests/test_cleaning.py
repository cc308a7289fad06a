"""Tests for the cleaning rules, using hand-computed cases, and for the cleaning job outputs."""

import logging
import random

import numpy as np
import pytest

from rooftally.operators import outliers
from rooftally.operators.dedup import dedup_listings
from rooftally.operators.impute import impute_median_cascade
from rooftally.plans import cleaning
from rooftally.plans.rejects import run_quarantine_rejects
from rooftally.schema import (
    ADDRESS,
    AREA,
    BEDROOMS,
    DISTRICT,
    FLOORS,
    LEGAL_PAPER,
    LENGTH,
    PRICE,
    RAW_LISTINGS,
    ROW_ID,
    STREET,
    WARD,
)
from rooftally.settings import CleaningRules, GroupFence
from rooftally.sources.cleaned import read_clean_csv
from rooftally.sources.tables import read_table
from tests import samples
from tests.samples import advert
from tests.support import df_from_dicts, collect_sorted_rows, df_from_tuples


def make_raw_listings(spark, adverts: list[dict]):
    return df_from_dicts(
        spark, [{ROW_ID: i, **row} for i, row in enumerate(adverts)], RAW_LISTINGS
    )


def grouped(spark, groups: dict[str | None, list[float]]):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return df_from_tuples(spark, rows, "key string, x double")


def test_deduplicates_on_raw_text_ignoring_length_and_width(spark):
    adverts = [
        advert(),
        advert(**{LENGTH: "9 m"}),
        advert(num_floors="4 tầng"),
        advert(legal_paper="N/A"),
        advert(legal_paper=None),
        {},
        {},
    ]
    distinct_df = cleaning.distinct_listings(make_raw_listings(spark, adverts))
    assert collect_sorted_rows(distinct_df, ROW_ID, "copies") == [
        (0, 2),
        (2, 1),
        (3, 2),
        (5, 2),
    ]


def test_dedup_keeps_lowest_composite_id(spark):
    duplicates = [(2, 0, "a"), (1, 9, "a"), (1, 7, "a")]
    df = df_from_tuples(spark, duplicates, "file int, row int, text string")
    assert collect_sorted_rows(dedup_listings(df, ["file", "row"], ["text"])) == [
        (1, 7, "a", 3)
    ]


def test_range_filter_is_inclusive_and_drops_nulls(spark):
    valid_rows = [(10, 5, 15), (1000, 1000, -3)]
    invalid_rows = [
        (9.9, 50, 3),
        (50, 1000.1, 3),
        (50, 50, 16),
        (50, 50, None),
        (None, 50, 3),
    ]
    df = df_from_tuples(
        spark,
        valid_rows + invalid_rows,
        f"{AREA} double, {PRICE} double, {FLOORS} double",
    )
    assert (
        collect_sorted_rows(outliers.filter_valid_ranges(df, CleaningRules().ranges))
        == valid_rows
    )


def test_group_iqr_filter_is_inclusive_and_drops_null_keys(spark):
    inliers = [10, 11, 12, 13]
    groups = {
        "on": [*inliers, 19],
        "near": [*inliers, 19 + 5e-10],
        "": [*inliers, 19.001],
        None: [1],
    }
    filtered_df = outliers.filter_group_iqr(grouped(spark, groups), ["key"], "x")
    assert collect_sorted_rows(filtered_df.groupBy("key").count()) == [
        ("", 4),
        ("near", 5),
        ("on", 5),
    ]


def test_group_iqr_filter_skips_groups_under_five_rows(spark):
    df = grouped(spark, {"few": [10, 11, 12, 900]})
    assert (
        outliers.filter_group_iqr(
            df, ["key"], "x", GroupFence(iqr_multiple=1.5)
        ).count()
        == 4
    )


@pytest.mark.parametrize(("largest", "kept"), [(28, 20), (29, 19)])
def test_table_fence_uses_discrete_quantiles(spark, largest, kept):
    df = grouped(spark, {"all": [*range(1, 20), largest]})
    assert collect_sorted_rows(outliers.table_fences(df, ["x"])) == [
        ("x", 20, 1, 19, -8, 28)
    ]
    assert outliers.filter_quantile_fence(df, ["x"]).count() == kept


def trim_by_brute_force(values: list[float]) -> dict[float, int | None]:
    removal_iterations = dict.fromkeys(values)
    remaining = np.array(values)
    iteration = 0
    while len(remaining) >= 5:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        is_outlier = (remaining < q1 - 3 * (q3 - q1) - 1e-9) | (
            remaining > q3 + 3 * (q3 - q1) + 1e-9
        )
        if not is_outlier.any():
            break
        iteration += 1
        removal_iterations |= dict.fromkeys(remaining[is_outlier], iteration)
        remaining = remaining[~is_outlier]
    return removal_iterations


def test_iterative_trimming_matches_brute_force(spark, either_size):
    rng = random.Random(5)
    groups = {
        "layered": [10.0, 10.5, 11.0, 11.5, 12.0, 40.0, 400.0, 4_000.0],
        "shrinking": [1.0, 1.0, 1.0, 2.0, 900.0],
        "both tails": [rng.gauss(0, 1) / rng.gauss(0, 1) for _ in range(60)],
        "calm": [1.0, 2.0, 3.0, 4.0, 5.0],
    }
    expected = [
        (key, value, trim_by_brute_force(values)[value])
        for key, values in sorted(groups.items())
        for value in sorted(values)
    ]
    assert max(iteration or 0 for _, _, iteration in expected) >= 3
    assert (
        collect_sorted_rows(
            outliers.trim_until_stable(grouped(spark, groups), ["key"], "x")
        )
        == expected
    )


SEGMENT_SCHEMA = "district string, type_of_housing string, rooms double"


def test_median_cascade_includes_previously_imputed_values(spark, either_size):
    observed_rows = [("A", "X", 2), ("A", "Y", 6), ("A", "Y", 6)]
    null_rows = [("A", "X", None), ("A", "X", None), ("A", "Z", None), ("B", "X", None)]
    imputed_df = impute_median_cascade(
        df_from_tuples(spark, observed_rows + null_rows, SEGMENT_SCHEMA), ["rooms"]
    )
    assert collect_sorted_rows(imputed_df.filter("rooms_source != 'given'")) == [
        ("A", "X", 2, "group"),
        ("A", "X", 2, "group"),
        ("A", "Z", 2, "district"),
        ("B", "X", 2, "table"),
    ]


def test_all_null_column_is_not_imputed(spark):
    imputed_df = impute_median_cascade(
        df_from_tuples(spark, [("A", "X", None)], SEGMENT_SCHEMA), ["rooms"]
    )
    assert collect_sorted_rows(imputed_df) == [("A", "X", None, None)]


def test_cleaning_imputes_rounds_and_nulls_empty_strings(spark, caplog):
    adverts = [
        advert(num_bed_rooms="2 phòng", num_floors="3,5"),
        advert(num_bed_rooms="3 phòng"),
        advert(num_bed_rooms="3 phòng"),
        advert(num_bed_rooms="ba", legal_paper="NA", ward="Phường", address=", B"),
        advert(num_bed_rooms="9 phòng", num_floors=None),
        advert(district="Quận", address=None, num_bed_rooms="7"),
    ]
    with caplog.at_level(logging.INFO, "rooftally"):
        cleaned = cleaning.clean_listings(make_raw_listings(spark, adverts))
    assert cleaned.report == {"raw_rows": 6, "distinct_rows": 5}
    assert "6 rows before dropping repeats, 5 after" in caplog.text
    columns = (ROW_ID, DISTRICT, WARD, STREET, LEGAL_PAPER, FLOORS, BEDROOMS)
    assert collect_sorted_rows(cleaned.listings, *columns) == [
        (0, "A", "X", "Phố A", "Sổ đỏ", 4, 2),
        (1, "A", "X", "Phố A", "Sổ đỏ", 4, 3),
        (3, "A", None, None, "Chưa rõ", 4, 2),
        (5, None, "X", "nan", "Sổ đỏ", 4, 7),
    ]


def test_rejects_are_quarantined_with_raw_text_and_first_reason(spark, tmp_path):
    valid_adverts = [advert(address=str(i)) for i in range(5)]
    rejects = {
        "area_missing": advert(squared_meter_area="N/A", num_floors="99"),
        "repeat": advert(squared_meter_area="nan", num_floors="99"),
        "area_range": advert(squared_meter_area="9", **{PRICE: None}),
        "price_missing": advert(**{PRICE: "3 tỷ"}),
        "price_range": advert(**{PRICE: "3 tỷ/m²"}),
        "floors_missing": advert(num_floors=None, district=None),
        "floors_range": advert(num_floors="16"),
        "no_group": advert(type_of_housing=None),
        "outlier": advert(**{PRICE: "81"}),
    }
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "rejects")
    make_raw_listings(spark, [*valid_adverts, *rejects.values()]).write.parquet(raw_dir)
    run_quarantine_rejects(spark, raw_dir, output_dir)
    assert collect_sorted_rows(
        read_table(spark, output_dir), ROW_ID, "reason", "first_row_id", AREA
    ) == [
        (row_id, reason, 5 if reason == "repeat" else None, row[AREA])
        for row_id, (reason, row) in enumerate(rejects.items(), start=5)
    ]


def test_clean_exports_end_to_end(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    samples.land_export(
        landing_dir,
        2,
        samples.make_export_csv([advert(), advert(address="two\nlines")]),
    )
    samples.land_export(
        landing_dir, 1, samples.make_export_csv([advert()]) + "1" + "," * 11
    )
    cleaned = cleaning.run_clean_exports(spark, str(landing_dir), str(output_dir))

    assert collect_sorted_rows(cleaned.listings, "file_id", ROW_ID) == [(1, 0), (2, 1)]
    output_df = read_clean_csv(spark, str(output_dir / "cleaned"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        cleaned.listings.drop("file_id", ROW_ID)
    )
    assert collect_sorted_rows(
        read_table(spark, str(output_dir / "quarantine")), "file_id", ROW_ID
    ) == [(1, 1)]
    report = cleaned.report
    assert (report["raw_rows"], report["distinct_rows"], report["cleaned_rows"]) == (
        3,
        2,
        2,
    )
    assert {row["column_name"]: row["non_null_rows"] for row in report["columns"]}[
        ADDRESS
    ] == 2
    assert {row["column_name"]: row["mean_value"] for row in report["statistics"]}[
        PRICE
    ] == 80
