"""Tests for reading raw CSV exports against Python's csv module. Malformed data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from rooftally.functions.text import NULL_MARKERS
from rooftally.operators.dedup import dedup_listings
from rooftally.operators.records import (
    accepted_records,
    audit_exports,
    parse_exports,
    rejected_records,
)
from rooftally.plans.cleaning import run_clean_exports
from rooftally.schema import (
    ADDRESS,
    DATE,
    DELIVERIES,
    EXPORT_HEADERS,
    FILE_ID,
    RECORD_IDS,
    ROW_ID,
)
from rooftally.sources.deliveries import from_lines, from_packed, read_deliveries
from tests import samples
from tests.support import (
    df_from_dicts,
    get_physical_plan,
    collect_sorted_rows,
    df_from_tuples,
)

HEADER = "," + ",".join(EXPORT_HEADERS)


def parse_with_csv_module(texts: dict[int, str]) -> list[tuple]:
    rows = []
    for file_id, text in texts.items():
        lines = io.StringIO(text.lstrip("\N{BYTE ORDER MARK}"), newline="")
        header, *records = filter(None, csv.reader(lines))
        for record in records:
            if len(record) <= len(header):
                values = map(dict(zip(header, record)).get, EXPORT_HEADERS)
                normalized = (
                    None if value in NULL_MARKERS else value for value in values
                )
                rows.append((file_id, int(record[0]), *normalized))
    return sorted(rows)


def make_packed_deliveries(spark, texts: dict[int, str]):
    rows = [
        samples.make_delivery(file_id, "a.csv", 0, text)
        for file_id, text in texts.items()
    ]
    return from_packed(df_from_dicts(spark, rows, DELIVERIES))


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(3)
    return {
        file_id: samples.make_edge_case_export(file_id * 9, rng)
        for file_id in range(12)
    }


def test_parsing_packed_exports_matches_csv_module(spark, texts):
    parsed = parse_exports(make_packed_deliveries(spark, texts))
    assert collect_sorted_rows(accepted_records(parsed)) == parse_with_csv_module(texts)


def test_parsing_directory_matches_csv_module(spark, either_size, texts, tmp_path):
    for file_id, text in texts.items():
        samples.land_export(tmp_path, file_id, text)
    parsed = parse_exports(read_deliveries(spark, str(tmp_path)))
    assert collect_sorted_rows(accepted_records(parsed)) == parse_with_csv_module(texts)


@pytest.mark.parametrize("run_lines", [1, 3])
def test_partitioned_read_preserves_record_boundaries(spark, tmp_path, run_lines):
    addresses = [f'"{i}"' + "\r\n7,looks like a record" * (i % 9) for i in range(120)]
    text = samples.make_export_csv(
        [samples.advert(address=address) for address in addresses]
    )
    samples.land_export(tmp_path, 1, "\N{BYTE ORDER MARK}" + text)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    lines = session.read.text(str(tmp_path), lineSep="\n", recursiveFileLookup=True)
    assert lines.rdd.getNumPartitions() > 5

    chunks = from_lines(lines, run_lines)
    assert chunks.count() > 20
    assert collect_sorted_rows(
        accepted_records(parse_exports(chunks))
    ) == parse_with_csv_module({1: text})
    assert collect_sorted_rows(audit_exports(chunks), "record_count", "is_sound") == [
        (120, True)
    ]


def test_plain_and_compressed_files_keep_names_and_get_distinct_ids(spark, tmp_path):
    content = samples.make_export_csv([samples.advert()]).encode()
    (tmp_path / "may 1+2 100%.csv").write_bytes(content)
    (tmp_path / "june.csv.gz").write_bytes(gzip.compress(content))
    records = parse_exports(read_deliveries(spark, str(tmp_path))).collect()
    assert sorted(record.file_name for record in records) == [
        "june.csv.gz",
        "may 1+2 100%.csv",
    ]
    assert len({record.file_id for record in records}) == 2


def test_row_ids_follow_file_order_without_index_column(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(f"{HEADER[1:]}\nday,first\n\nday,second\n", encoding="utf-8")
    records = accepted_records(parse_exports(read_deliveries(spark, str(path))))
    assert collect_sorted_rows(records, ROW_ID, ADDRESS) == [
        (0, "first"),
        (1, "second"),
    ]


def test_malformed_records_are_quarantined_intact(spark):
    too_long = '1,"a\nb"' + ",x" * 10
    texts = {
        1: f"{HEADER}\n0,fine\n{too_long}\nseven,day\n \t\n",
        2: ",Ngày,Price\n0,day,5",
    }
    parsed = parse_exports(make_packed_deliveries(spark, texts))
    assert collect_sorted_rows(accepted_records(parsed), FILE_ID, ROW_ID) == [(1, 0)]
    assert collect_sorted_rows(
        rejected_records(parsed), FILE_ID, "problem", "record"
    ) == [
        (1, "too_many_fields", too_long),
        (1, "unreadable_index", "seven,day"),
        (2, "header_lacks_columns", "0,day,5"),
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark, either_size, tmp_path):
    expected = []
    for file_id, address in enumerate(["b, c", "b,\nc\n"]):
        valid_records = "".join(f'{i},day,"{address}"\n' for i in range(1, 12_000))
        samples.land_export(
            tmp_path, file_id, f'{HEADER}\n0,day,a 5" pipe\n{valid_records}'
        )
        expected += [(file_id, i, address if i else 'a 5" pipe') for i in range(12_000)]
    parsed = parse_exports(read_deliveries(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed, FILE_ID, ROW_ID, ADDRESS) == expected


@pytest.mark.parametrize("run_lines", [1, 4])
def test_chunked_and_whole_file_parsing_match_on_random_quoting(
    spark, tmp_path, run_lines
):
    rng, texts = random.Random(run_lines), {}
    for file_id in range(60):
        tokens = rng.choices(
            ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "a", " "], k=90
        )
        texts[file_id] = "\n" * (file_id % 3) + f"{HEADER[1:]}\n{''.join(tokens)}\na\nb"
        samples.land_export(tmp_path, file_id, texts[file_id])
    lines = spark.read.text(str(tmp_path), lineSep="\n", recursiveFileLookup=True)
    chunked_rows, whole_file_rows = (
        collect_sorted_rows(parse_exports(deliveries).drop("file_name", "arrived_at"))
        for deliveries in (
            from_lines(lines, run_lines),
            make_packed_deliveries(spark, texts),
        )
    )
    assert chunked_rows == whole_file_rows


def test_chunks_stay_small_and_are_not_shuffled(spark, tmp_path):
    records = "".join(f'{i},day,"two\nlines"\n' for i in range(2, 2000))
    samples.land_export(tmp_path, 1, f'{HEADER}\n0,a 5" pipe\n1,day\n{records}')
    samples.land_export(tmp_path, 2, f'{HEADER}\n0,"never closed\n' + "1,day\n" * 4000)
    chunks = from_lines(
        spark.read.text(str(tmp_path), lineSep="\n", recursiveFileLookup=True), 10
    )
    assert " Exchange" not in get_physical_plan(chunks)
    assert max(len(text) for (text,) in collect_sorted_rows(chunks, "csv_text")) < 300


def test_date_column_is_optional_and_unknown_columns_are_reported(
    spark, tmp_path, caplog
):
    headers = list(EXPORT_HEADERS)
    for file_id, columns in enumerate([[*headers[1:], "Hướng"], headers[:-1]]):
        text = samples.make_export_csv([samples.advert()], columns)
        samples.land_export(tmp_path / "in", file_id, text)
    cleaned = run_clean_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(cleaned.listings, FILE_ID, DATE) == [(0, None)]
    assert "left out: Hướng" in caplog.text
    audit = audit_exports(read_deliveries(spark, f"{tmp_path}/in"))
    assert collect_sorted_rows(
        audit, FILE_ID, "is_sound", "lacks_columns", "unknown_columns"
    ) == [
        (0, True, False, ["Hướng"]),
        (1, False, True, []),
    ]


def test_dedup_keeps_lowest_id_pair_across_int64_range(spark):
    rng = random.Random(8)
    ids = [-(2**63), 1 - 2**63, -2, -1, 0, 1, 2, 2**63 - 2, 2**63 - 1]
    rows = [(*rng.choices(ids, k=2), i // 3) for i in range(900)]
    records = df_from_tuples(spark, rows, "file_id long, row_id long, advert int")
    deduplicated = dedup_listings(records, RECORD_IDS, ["advert"]).drop("copies")
    assert collect_sorted_rows(deduplicated) == sorted(
        min(rows[i : i + 3]) for i in range(0, 900, 3)
    )


def test_million_character_field_is_not_truncated(spark):
    address = 'x"",\n' * 200_000
    text = samples.make_export_csv([samples.advert(address=address)])
    parsed = parse_exports(make_packed_deliveries(spark, {1: text}))
    assert collect_sorted_rows(parsed, ADDRESS) == [(address,)]


def test_audit_counts_trailing_empty_field_and_lists_header_only_files(spark):
    full_record = "0" + "," * 10
    texts = {
        1: HEADER,
        2: f"{HEADER}\r\n{full_record}\r\n\r\n",
        3: f"{HEADER}\n{full_record},\n1,a\n2\n{full_record}",
    }
    audit = audit_exports(make_packed_deliveries(spark, texts))
    assert collect_sorted_rows(
        audit.drop("file_name", "lacks_columns", "unknown_columns")
    ) == [
        (1, 11, 0, 0, 0, False),
        (2, 11, 1, 0, 0, True),
        (3, 11, 4, 2, 1, False),
    ]
