"""Tests for writing and reading the cleaned listings CSV used as training input."""

import codecs
import csv
import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rooftally.schema import (
    ADDRESS,
    ARCHIVE_LISTINGS,
    AREA,
    CLEANED_LISTINGS,
    DATE,
    FLOORS,
    PRICE,
    STREET,
    WARD,
)
from rooftally.sources.cleaned import (
    read_clean_csv,
    read_cleaned_listings,
    write_clean_csv,
)
from rooftally.sources.tables import write_table
from tests.samples import EDGE_CASE_TEXTS
from tests.support import df_from_dicts, collect_sorted_rows

HEADER = ["date", *list(CLEANED_LISTINGS)[1:]]
RECORD = ["hôm qua", 'a "b", c', "A", "X", "Nhà", "Sổ đỏ", 3, 2, 46.5, 80.25, "nan"]
LISTING = dict(zip(CLEANED_LISTINGS, RECORD))


def write_csv_rows(path: Path, rows: list[list], line_end: str = "\n") -> str:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic text: every sequence of up to three characters that are significant in CSV parsing.
    alphabet = 'a", \\\n\r\t#\x00\N{BYTE ORDER MARK}'
    sequences = (
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=size)
    )
    rows = [
        {
            **LISTING,
            DATE: text,
            ADDRESS: text,
            STREET: text,
            FLOORS: i,
            PRICE: 1 / (i + 3),
        }
        for i, text in enumerate([*EDGE_CASE_TEXTS, *sequences])
    ]
    listings_df = df_from_dicts(spark, rows * 2, CLEANED_LISTINGS)
    write_clean_csv(listings_df, str(tmp_path))
    actual_rows = collect_sorted_rows(read_clean_csv(spark, str(tmp_path)))
    assert set(collect_sorted_rows(listings_df)) ^ set(actual_rows) == set()
    assert len(actual_rows) == 2 * len(rows)


def test_files_have_bom_header_and_doubled_quotes(spark, tmp_path):
    listings_df = df_from_dicts(
        spark, [{**LISTING, WARD: ""}, {**LISTING, WARD: None}], CLEANED_LISTINGS
    )
    files = list(Path(write_clean_csv(listings_df, str(tmp_path))).glob("*.csv"))
    line = 'hôm qua,"a ""b"", c",A,,Nhà,Sổ đỏ,3,2,46.5,80.25,nan'
    expected = codecs.BOM_UTF8 + f"{','.join(HEADER)}\n{line}\n".encode()
    assert [file.read_bytes() for file in files] == [expected] * 2
    assert collect_sorted_rows(read_clean_csv(spark, str(tmp_path)), WARD) == [
        (None,),
        (None,),
    ]


def test_rerun_replaces_previous_output(spark, tmp_path):
    for area in (20.0, 30.0):
        write_clean_csv(
            df_from_dicts(spark, [{**LISTING, AREA: area}], CLEANED_LISTINGS),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_clean_csv(spark, str(tmp_path)), AREA) == [(30.0,)]


@pytest.mark.parametrize("infer", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv(spark, tmp_path, infer, line_end):
    path = write_csv_rows(tmp_path / "cleaned.csv", [HEADER, RECORD], line_end)
    listings_df = read_clean_csv(spark, path, infer)
    assert dict(listings_df.dtypes) == CLEANED_LISTINGS
    assert collect_sorted_rows(listings_df) == [tuple(RECORD)]


def test_resolves_columns_by_name_and_rejects_inconsistent_headers(spark, tmp_path):
    write_csv_rows(
        tmp_path / "a.csv", [["note", *HEADER[::-1]], ["extra", *RECORD[::-1]]]
    )
    assert collect_sorted_rows(read_cleaned_listings(spark, str(tmp_path))) == [
        tuple(RECORD)
    ]
    write_csv_rows(tmp_path / "b.csv", [["note", *HEADER], ["extra", *RECORD]])
    with pytest.raises(Exception, match="header does not conform"):
        read_clean_csv(spark, str(tmp_path)).collect()


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_cleaned_listings(spark, str(tmp_path / "nowhere"))


def test_directory_without_committed_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_clean_csv(spark, str(tmp_path))
    (tmp_path / "v000001").mkdir()
    write_csv_rows(tmp_path / "v000001" / "half-written.csv", [HEADER, RECORD])
    with pytest.raises(FileNotFoundError):
        read_clean_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([HEADER[:-1], RECORD[:-1]], "UNRESOLVED_COLUMN"),
        ([HEADER, [*RECORD[:6], "many", *RECORD[7:]]], "MALFORMED"),
    ],
)
def test_missing_column_or_malformed_record_raises(spark, tmp_path, rows, complaint):
    with pytest.raises(Exception, match=complaint):
        read_clean_csv(spark, write_csv_rows(tmp_path / "cleaned.csv", rows)).collect()


def test_reads_cleaned_listings_from_csv_or_table(spark, tmp_path):
    listings_df = df_from_dicts(spark, [{**LISTING, "listing_id": 1}], ARCHIVE_LISTINGS)
    write_clean_csv(listings_df, str(tmp_path / "csv"))
    write_table(listings_df, str(tmp_path / "table"))
    assert collect_sorted_rows(read_cleaned_listings(spark, str(tmp_path / "csv"))) == [
        tuple(RECORD)
    ]
    assert collect_sorted_rows(
        read_cleaned_listings(spark, str(tmp_path / "table"))
    ) == [(1, *RECORD)]
