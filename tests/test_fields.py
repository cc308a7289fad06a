"""Tests for converting scraped field values. All inputs, valid and malformed, are synthetic."""

import sys

import pytest
from pyspark.sql import functions as F

from rooftally.functions.text import NULL_MARKERS, WHITE_SPACE, digest
from rooftally.operators import fields
from rooftally.schema import (
    ADDRESS,
    AREA,
    BEDROOMS,
    DISTRICT,
    FLOORS,
    PRICE,
    RAW_LISTINGS,
    ROW_ID,
    STREET,
    WARD,
)
from tests.samples import NFD_DISTRICT
from tests.support import df_from_dicts, collect_sorted_rows, df_from_tuples

CONVERSIONS = {
    PRICE: {
        "86,96 triệu/m²": 86.96,
        "1,2 tỷ/m²": 1200,
        "2,5 TỶ/M²": 2500,
        "75.000.000 đ/m²": 75,
        "1.250,5 triệu/m²": 1250.5,
        "86.5 triệu/m²": 865,
        "50\xa0triệu/m²\n": 50,
        "50": 50,
        "1E2": 100,
        "3 tỷ": None,
        "90d": None,
        "1e308 tỷ/m²": None,
        "Thỏa thuận": None,
        None: None,
    },
    AREA: {
        "46,5 m²": 46.5,
        "1.200 m²": 1.2,
        ".5": 0.5,
        "5.": 5,
        "-2e1 m²": -20,
        "1.234,5 m²": None,
        "46m²": None,
        "4 6": None,
        ".": None,
        "nan": None,
        "inf": None,
        "-1e999": None,
        "0x1p3": None,
        "1_0": None,
    },
    FLOORS: {
        "3 tầng": 3,
        "+3": 3,
        "\t2,5 tầng\N{IDEOGRAPHIC SPACE}": 2.5,
        "Nhiều hơn 10": 11,
        "Nhiều hơn 10 ": None,
        "nhiều hơn 10": None,
        "5f": None,
        "\N{FULLWIDTH DIGIT FOUR}": None,
    },
    BEDROOMS: {
        "2,5 phòng": 2.5,
        "nhiều hơn 10 phòng": 11,
        "Nhiều hơn 10 phòng": None,
        "4\xa0phòng": None,
    },
    DISTRICT: {
        "Quận\xa0Cầu Gỗ\t": "Cầu Gỗ",
        "Quận A Quận  B": "A   B",
        "Huyện Gò Cao": "Huyện Gò Cao",
        "quận A": "quận A",
        NFD_DISTRICT: NFD_DISTRICT,
        "Quận": "",
        None: None,
    },
    WARD: {"Phường Ao Sen": "Ao Sen", "Xã Y ": "Xã Y", None: None},
    STREET: {
        "Đường A, B": "Đường A",
        "12, Đường A": "12",
        " A ": "A",
        ", B": "",
        None: "nan",
    },
}


@pytest.mark.parametrize("column", CONVERSIONS)
def test_conversion(spark, column):
    source_column = ADDRESS if column == STREET else column
    texts = list(CONVERSIONS[column])
    rows = [{ROW_ID: i, source_column: text} for i, text in enumerate(texts)]
    raw_df = df_from_dicts(spark, rows, RAW_LISTINGS)
    converted = collect_sorted_rows(fields.convert_fields(raw_df), ROW_ID, column)
    assert {texts[i]: value for i, value in converted} == CONVERSIONS[column]


def test_only_exact_null_markers_become_null(spark):
    near_misses = [" ", "NA ", "NAN", "none", "N/A,NA", ",", "#N/A N"]
    df = df_from_tuples(
        spark, [(text,) for text in (*NULL_MARKERS, *near_misses)], "text string"
    )
    non_null_df = fields.null_missing_marks(df).dropna()
    assert [text for (text,) in collect_sorted_rows(non_null_df)] == sorted(near_misses)


def test_null_markers_do_not_parse_as_numbers(spark):
    rows = [dict.fromkeys(fields.NUMBER_COLUMNS, marker) for marker in NULL_MARKERS]
    converted = fields.convert_numbers(df_from_dicts(spark, rows, RAW_LISTINGS))
    assert converted.dropna(how="all").isEmpty()


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - separators


def test_counts_round_half_to_even_and_overflow_to_null(spark):
    expected = {
        -2.5: -2,
        0.5: 0,
        2.5: 2,
        2.6: 3,
        3.5: 4,
        2**31 - 0.6: 2**31 - 1,
        2**31 - 0.5: None,
    }
    counts = df_from_tuples(
        spark, [(value, value) for value in expected], "given double, count double"
    )
    assert dict(collect_sorted_rows(fields.round_counts(counts, ["count"]))) == expected


def test_digest_distinguishes_rows_with_identical_concatenation(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
    ]
    digests = df_from_tuples(spark, rows * 2, "x string, y string").select(
        F.hex(digest("x", "y"))
    )
    assert digests.distinct().count() == len(rows)
