"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from rooftally.operators.dedup import dedup_listings
from rooftally.queries.catalog import QUERIES
from rooftally.schema import RECORD_IDS
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_dir))


def parse_operators(plan_text: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_conversion_prunes_columns_and_stays_in_jvm(plan):
    plan_text = plan("normalize_unit_price")
    assert (
        "ReadSchema: struct<row_id:bigint,price_in_million_per_square_meter:string>"
        in plan_text
    )
    assert set(parse_operators(plan_text)) == {"Scan", "ColumnarToRow", "Project"}


def test_dedup_aggregates_before_single_shuffle_and_numbers_are_parsed_once(plan):
    plan_text = plan("filter_valid_ranges")
    operators = [
        name
        for name in parse_operators(plan_text)
        if name in ("HashAggregate", "Exchange", "Sort")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert plan_text.count("regexp_extract(") == 4


def test_records_and_fields_are_split_once(plan):
    # One call each to extract header fields, records and record fields.
    assert plan("audit_export_files").count("regexp_extract_all(") == 3


def test_export_parsing_does_not_shuffle(plan):
    assert "Exchange" not in parse_operators(plan("quarantined_records"))


def test_dedup_across_exports_does_not_sort(spark, small_dir):
    records = QUERIES["read_raw_csv"](spark, small_dir)
    operators = parse_operators(get_physical_plan(dedup_listings(records, RECORD_IDS)))
    assert operators.count("HashAggregate") == 2 and "Sort" not in operators


def test_cleaned_exports_are_computed_once(plan):
    assert set(parse_operators(plan("clean_export_files"))) == {"Scan", "ColumnarToRow"}


@pytest.mark.parametrize("name", ["form_defaults_error", "ward_price_grid"])
def test_default_street_avoids_nested_loop_join(plan, name):
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(
        parse_operators(plan(name))
    )


def test_quantile_filter_is_pushed_down_to_scan(plan):
    plan_text = plan("filter_quantile_fence")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(squared_meter_area", plan_text)
    assert "Exchange" not in parse_operators(plan_text)


def test_scoring_does_not_shuffle(plan):
    operators = parse_operators(plan("predict_listings"))
    assert "Exchange" not in operators
    assert operators.count("ArrowEvalPython") == 1


def test_top_n_limits_before_shuffle_and_scores_once(plan):
    operators = parse_operators(plan("top_underpriced_listings"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("ArrowEvalPython") == 1


def test_preview_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in parse_operators(plan("preview_rows"))
