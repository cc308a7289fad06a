"""Tests for reports and request streams on small inputs with hand-computed expected results."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pytest

from rooftally import schema
from rooftally.operators.encoding import encoding_coverage
from rooftally.operators.form import category_domains
from rooftally.operators.scoring import top_underpriced
from rooftally.queries import accuracy, cleaning, inputs, quotes
from rooftally.schema import AREA, BEDROOMS, FLOORS, PRICE
from rooftally.sources.tables import read_table
from rooftally.streaming import requests
from rooftally.streaming.feeds import Feed
from tests import samples
from tests.samples import advert
from tests.support import collect_sorted_rows, df_from_tuples

# All raw listings, archive listings and requests in this module are synthetic.
RAW_ROWS = [
    *(advert(address=str(i), **{PRICE: f"{80 + i} triệu/m²"}) for i in range(4)),
    advert(address="0", length_meter="9 m"),
    advert(**{PRICE: "86.5 triệu/m²"}),
    advert(district="N/A"),
    advert(**{AREA: "1.200 m²"}),
    advert(**{FLOORS: "3-4", BEDROOMS: "3PN", AREA: "12.5 m²"}),
    advert(**{FLOORS: "3-4", BEDROOMS: "NaN", PRICE: "75.000.000 đ/m²"}),
]
# District, ward, housing type, legal status, street, bedrooms, area and price.
LISTINGS = [
    ("B", "Y", "house", "deed", "Main", 3, 10.0, 50.0),
    ("B", "X", "house", "deed", None, 3, 10.0, 25.0),
    ("B", None, "flat", "none", None, 3, 10.0, 100.0),
    ("A", None, "flat", "deed", "Main", 3, 10.0, 80.0),
    (None, "X", "flat", "Deed", None, 3, 10.0, 40.0),
]


def bundle_tables() -> dict[str, pa.Table]:
    """Build bundle tables in which both models predict 1000 on Main street and 500 elsewhere."""
    base_tables = samples.make_bundle_tables(random.Random(0))
    split_node = {
        "feature_index": 2,
        "threshold": 8.5,
        "left_child": 1,
        "right_child": 2,
    }
    nodes = [split_node, *({"leaf_value": math.log1p(price)} for price in (500, 1000))]
    trees = [
        {"tree_id": i, "model_name": name, "tree_weight": 1.0, "nodes": nodes}
        for i, name in enumerate(("rf", "gbt"))
    ]
    categories = {"street": "Main", "type_of_housing": "house", "legal_paper": "deed"}
    mappings = {
        "cat_col": list(categories),
        "category": list(categories.values()),
        "encoded": [9.0] * 3,
    }
    return base_tables | {
        "bundle_mappings": pa.table(mappings),
        "bundle_trees": pa.Table.from_pylist(trees, base_tables["bundle_trees"].schema),
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    columns = (
        "district",
        "ward",
        "type_of_housing",
        "legal_paper",
        "street",
        BEDROOMS,
        AREA,
        PRICE,
    )
    archive_rows = [
        {"listing_id": i, FLOORS: 3, **dict(zip(columns, row))}
        for i, row in enumerate(LISTINGS)
    ]
    raw_rows = [{"row_id": i, **row} for i, row in enumerate(RAW_ROWS)]
    tables = {
        "raw_listings": samples.table(raw_rows, schema.RAW_LISTINGS),
        "archive_listings": samples.table(archive_rows, schema.ARCHIVE_LISTINGS),
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("by_hand"), tables | bundle_tables()
    )


def about(rows: list[tuple]) -> list:
    return list(map(pytest.approx, rows))


def test_stage_counts(spark, folder):
    assert collect_sorted_rows(cleaning.stage_counts(spark, folder)) == [
        (1, "raw", 10, 0, 13),
        (2, "distinct", 9, 1, 10),
        (3, "in_range", 6, 3, 11),
        (4, "grouped", 5, 1, 11),
        (5, "cleaned", 4, 1, 11),
    ]


def test_unparsed_values_exclude_null_markers(spark, folder):
    assert collect_sorted_rows(cleaning.unparsed_values(spark, folder)) == [
        (BEDROOMS, "3PN", 1, 8),
        (FLOORS, "3-4", 2, 8),
    ]


def test_audit_reports_misparsed_dot_separators(spark, folder):
    assert collect_sorted_rows(cleaning.misread_dot_audit(spark, folder)) == [
        (5, PRICE, "86.5 triệu/m²", 865, 86.5, True),
        (7, AREA, "1.200 m²", 1.2, 1200, False),
    ]


def test_district_ward_map_keeps_a_district_without_wards(spark, folder):
    expected = [("A", None, 1, None), ("B", "X", 2, 1), ("B", "Y", 2, 2)]
    assert collect_sorted_rows(quotes.district_ward_map(spark, folder)) == expected


def test_category_domains_sort_by_code_point(spark, folder):
    assert collect_sorted_rows(category_domains(inputs.archive(spark, folder))) == [
        ("legal_paper", "Deed", 1),
        ("legal_paper", "deed", 2),
        ("legal_paper", "none", 3),
        ("type_of_housing", "flat", 1),
        ("type_of_housing", "house", 2),
    ]


def test_encoding_coverage_distinguishes_null_from_unseen(spark):
    rows = [("train", ward) for ward in ("X", "X", "Y", None)]
    rows += [("test", ward) for ward in ("X", "Z", "Z", None, "Y")]
    coverage = encoding_coverage(
        df_from_tuples(spark, rows, "split_name string, ward string"), ["ward"]
    )
    assert collect_sorted_rows(coverage) == [("ward", 2, 1, 5, 1, 2, 60)]


def test_errors_by_segment(spark, folder):
    errors = accuracy.errors_by_segment(spark, folder)
    columns = (
        "district",
        "type_of_housing",
        "listing_count",
        "mean_price",
        "mae",
        "mape",
    )
    assert collect_sorted_rows(errors, *columns) == about(
        [
            (None, "flat", 1, 400, 100, 25),
            ("A", "flat", 1, 800, 200, 25),
            ("B", "flat", 1, 1000, 500, 50),
            ("B", "house", 2, 375, 375, 100),
        ]
    )


def test_form_defaults_error(spark, folder):
    expected = [("flat", 3, 100 / 3, 37.5, 500 / 3), ("house", 2, 100, 50, 250)]
    assert collect_sorted_rows(accuracy.form_defaults_error(spark, folder)) == about(
        expected
    )


def test_top_underpriced_breaks_ties_by_id_and_excludes_null_districts(spark):
    rows = [
        (4, "B", 250, 500),
        (3, "B", 500, 1000),
        (2, "B", 900, 1000),
        (1, "B", 500, 500),
    ]
    rows += [(5, "A", 800, 1000), (6, None, 1, 500), (7, "A", 600, 500)]
    schema_ddl = "listing_id long, district string, total_price int, pred_real int"
    scored_df = df_from_tuples(spark, rows, schema_ddl)
    top_df = top_underpriced(
        scored_df.selectExpr("*", "total_price / pred_real AS price_ratio"), 2
    )
    expected = [("A", 1, 5), ("B", 1, 3), ("B", 2, 4)]
    assert collect_sorted_rows(top_df, "district", "rank_no", "listing_id") == expected


def collect_batch_snapshots(
    spark, data_dir: str, tmp_path, start_stream
) -> list[list[tuple]]:
    """Return the sink's rows after each of two batches. Batch 2 has a retry, late rows and a tie."""
    day1_ts = datetime(2025, 1, 1, 23, 59)
    day2_ts = datetime(2025, 1, 2)
    valid_fields = {
        "district": "B",
        "ward": "X",
        "type_of_housing": "house",
        "legal_paper": "deed",
    }
    batches = [
        [
            (5, 1, day2_ts, {"street": "Main"}),
            (6, 2, day1_ts, {}),
            (7, None, day1_ts, {"district": ""}),
        ],
        [
            (5, 1, day2_ts, {"street": "Main"}),
            (8, 1, day1_ts, {}),
            (9, 1, None, {}),
            (10, 2, day1_ts, {AREA: 9.0, "legal_paper": "none"}),
        ],
    ]
    snapshots = []
    for batch_id, batch in enumerate(batches):
        rows = [
            dict(zip(schema.QUOTE_REQUESTS, metadata)) | valid_fields | overrides
            for *metadata, overrides in batch
        ]
        samples.write_tables(
            tmp_path / "in", {batch_id: samples.table(rows, schema.QUOTE_REQUESTS)}
        )
        feed = Feed(f"{tmp_path}/in")
        archive_path = f"{data_dir}/{inputs.ARCHIVE_FILE}"
        start_stream(
            spark, feed, data_dir, f"{tmp_path}/out", archive_path
        ).awaitTermination()
        snapshots.append(
            collect_sorted_rows(
                read_table(spark, f"{tmp_path}/out").drop("requested_at")
            )
        )
    return snapshots


def test_stream_keeps_latest_quote_per_session(spark, folder, tmp_path):
    assert collect_batch_snapshots(
        spark, folder, tmp_path, requests.start_session_quotes
    ) == [
        about([(1, 1, 5, True, 1000), (2, 1, 6, True, 500)]),
        about([(1, 3, 5, True, 1000), (2, 2, 10, False, 500)]),
    ]


def test_late_requests_are_counted_by_event_date(spark, folder, tmp_path):
    assert collect_batch_snapshots(
        spark, folder, tmp_path, requests.start_request_counts
    )[1] == [
        (None, "B", 1, 1, 0, 0, 0, 0),
        (date(2025, 1, 1), None, 1, 0, 1, 0, 0, 0),
        (date(2025, 1, 1), "B", 3, 2, 0, 0, 1, 1),
        (date(2025, 1, 2), "B", 1, 1, 0, 0, 0, 0),
    ]
