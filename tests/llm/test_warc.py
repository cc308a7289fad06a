"""Tests for lossless WARC round trips and compatibility with standard Zstandard readers."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from rooftally.llm.warc import ArchiveConfig, read_archives, read_pages, write_archives
from tests.llm.samples import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows, df_from_tuples

# These pages and URLs are synthetic test data.
HTML_TEMPLATE = (
    "<!DOCTYPE html><html><head><title>Page</title></head><body><p>{}</p></body></html>"
)
PAGES = [
    (
        i,
        f"https://example.org/{i}",
        HTML_TEMPLATE.format(generate_text(80, random.Random(i % 70))),
    )
    for i in range(80)
]
PAGES += [
    (100, None, None),
    (101, "https://example.org/empty", ""),
    (
        102,
        "https://example.org/trap",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é",
    ),
    (103, "https://example.org/long", generate_text(200_000, random.Random(1))),
    (None, "https://example.org/no-id", PAGES[20][2]),
    (None, "https://example.org/alone", "no id"),
    PAGES[30],
]


def pages(spark, rows=PAGES):
    df = df_from_tuples(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(df.coalesce(2))


@pytest.mark.parametrize("least", [0, 1])
def test_round_trip(spark, tmp_path, least):
    config = ArchiveConfig(min_revisit_bytes=least, archive_bytes=5000)
    write_archives(pages(spark), str(tmp_path / "out"), config)
    expected = Counter()
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        ids = [
            id_
            for id_, _, other in PAGES
            if (other or "") == (html or "") and id_ is not None
        ]
        is_revisit = len(payload) >= least and page_id != max(ids, default=None)
        type_and_ref = ("revisit", max(ids)) if is_revisit else ("response", None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            url,
            *type_and_ref,
            len(payload),
            digest,
            None if is_revisit else payload,
        ] += 1
    records = read_archives(spark, str(tmp_path / "out")).collect()
    assert Counter(record[:7] for record in records) == expected
    assert len({record.archive for record in records}) > 2
    assert all(record.archive.endswith(".warc.zst") for record in records)
    restored = Counter(collect_sorted_rows(read_pages(spark, str(tmp_path / "out"))))
    assert restored == Counter(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_dictionary_is_first_frame_and_records_decompress_independently(
    spark, tmp_path
):
    write_archives(pages(spark, PAGES[:80]).coalesce(1), str(tmp_path / "out"))
    (content,) = (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst"))
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    offsets = collect_sorted_rows(read_archives(spark, str(tmp_path / "out")), "offset")
    records = [decompressor.decompress(content[offset:]) for (offset,) in offsets]
    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert decompressed == b"".join(records) and len(records) == 80
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    assert len(content) - dict_size < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )
    response_id = records[70].split(b"WARC-Record-ID: ")[1].split()[0]
    assert b"WARC-Refers-To: " + response_id in records[0]

    # Deliberately truncate the archive.
    (tmp_path / "cut").write_bytes(content[:-20])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_url_cannot_inject_headers(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "http://a/é\r\nPage-ID: 9", "x")]), str(tmp_path / "out")
    )
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(records_df, "page_id", "url") == [
        (1, "http://a/%C3%A9%0D%0APage-ID:%209")
    ]
