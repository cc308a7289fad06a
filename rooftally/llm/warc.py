"""Read and write web archives (WARC 1.1) with a shared Zstandard dictionary.

An archive starts with a skippable frame containing the dictionary. Each record is a separate
frame, which allows random access by offset. Archives are written with Spark's file writer, which
works on every file system and discards the output of failed tasks.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm.rows import join_lookup_table
from rooftally.operators.lookup import store_with_size
from rooftally.sources.files import Folder
from rooftally.sources.scratch import materialize

# A skippable frame is a magic number, a length and that many bytes. The format for
# Zstandard-compressed WARC files reserves one of the sixteen magic numbers for the dictionary.
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
# Spark's text writer appends a newline to each value; this header wraps it in a skippable frame.
_TRAILER = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_HEADER_END = b"\r\n\r\n"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary, archive string, offset long"
)
_SAMPLE_BYTES, _LEAST_SAMPLES = 16 << 10, 16
_BATCH_ROWS, _FEED_BYTES = 500, 4096


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing archives.

    Only payloads of at least `min_revisit_bytes` are deduplicated. The dictionary is trained on
    the first 16 KB of at most `sample_records` records. `date` is the records' capture time.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 32 << 20
    dictionary_bytes: int = 112 << 10
    sample_records: int = 2000
    level: int = 3
    date: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages: DataFrame, location: str, config: ArchiveConfig | None = None
) -> None:
    """Write one record per (page_id, url, html) row to a new directory of `.warc.zst` files.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the rest become revisit records. Rows that tie for that id are all responses, and null ids sort
    first. Null html is written as an empty payload. Invalid URL characters are percent-encoded.
    """
    config = config or ArchiveConfig()
    records = _plan_records(pages, config.min_revisit_bytes)
    dictionary = _train_dictionary(records, pages.count(), config)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _build_archives(batches, dictionary, config):
            yield pa.record_batch({"archive": [archive]})

    archives = records.mapInArrow(compress, "archive binary").selectExpr(
        "string(archive)"
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        location, compression="none", lineSep="\n"
    )
    # Spark's writer sets the file extension, so rename afterwards. Files are complete either way.
    folder = Folder(pages.sparkSession, location)
    for name in folder.names("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.zst")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each revisit with the id and URL of the response record it refers to."""
    df = pages.selectExpr(
        "CAST(page_id AS long) AS page_id",
        "CAST(url AS string) AS url",
        "CAST(coalesce(CAST(html AS string), '') AS binary) AS payload",
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    responses = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("pages")
        )
        .where("pages > 1")
        .selectExpr("digest", "last.page_id AS response_id", "last.url AS response_url")
    )
    return join_lookup_table(df, store_with_size(responses), "digest").selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(response_id, page_id) AS response_id",
        "response_url",
    )


def _train_dictionary(
    records: DataFrame, n_records: int, config: ArchiveConfig
) -> bytes:
    sample_modulus = max(1, n_records // config.sample_records)
    sampled_rows = (
        records.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(sample_modulus)) == 0)
        .withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
        .take(config.sample_records)
    )
    samples = sorted(
        _serialize_record(config.date, **row.asDict()) for row in sampled_rows
    )
    # Dictionary training fails with too few samples, so pad small inputs with empty records.
    padding_ids = range(len(samples), _LEAST_SAMPLES)
    samples += (
        _serialize_record(config.date, page_id, None, b"", None, None)
        for page_id in padding_ids
    )
    dictionary = zstandard.train_dictionary(
        config.dictionary_bytes,
        samples,
        k=1024,
        d=8,
        split_point=1.0,
        level=config.level,
    )
    return dictionary.as_bytes()


def _build_archives(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, config: ArchiveConfig
) -> Iterator[bytes]:
    compressor = zstandard.ZstdCompressor(
        config.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )
    frames = bytearray()
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            for row in batch.slice(start, _BATCH_ROWS).to_pylist():
                frames += compressor.compress(_serialize_record(config.date, **row))
                if len(frames) >= config.archive_bytes:
                    yield b"".join((dictionary_frame, frames, _TRAILER))
                    frames.clear()
    if frames:
        yield b"".join((dictionary_frame, frames, _TRAILER))


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(
    date: datetime,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    response_url: str | None,
) -> bytes:
    digest = _compute_payload_digest(payload)
    timestamp = f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_uri(page_url: str | None) -> str:
        return _NO_URL if page_url is None else quote(page_url, _URL_CHARACTERS)

    def make_record_id(record_page_id: int | None, page_url: str | None) -> str:
        name = f"{encode_uri(page_url)} {record_page_id} {digest} {timestamp}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": timestamp,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if response_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(response_id, response_url),
            "WARC-Refers-To-Target-URI": encode_uri(response_url),
            "WARC-Refers-To-Date": timestamp,
            "Refers-To-Page-ID": response_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _HEADER_END


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _HEADER_END


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of archives into one row per response or revisit record.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest (base32 SHA-1),
    payload, archive and offset. A revisit has the size and digest of the full payload, but a null
    payload. Each file is read by a single task. Corrupt or truncated records and payload digest
    mismatches raise an error.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {**row, "archive": path.as_py(), "offset": offset}
            for batch in batches
            for path, content in zip(batch["path"], batch["content"])
            for offset, record in _iter_frames(memoryview(content.as_buffer()))
            if (row := _parse_record(record))
        )
        for row_batch in batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    files = spark.read.format("binaryFile").load(location)
    return files.select("path", "content").mapInArrow(parse, schema)


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read archived pages as (page_id, url, html), resolving revisits to their response's payload.

    Null html is read back as an empty string. `html` is null for a revisit whose response is not
    under `location`.
    """
    records = materialize(read_archives(spark, location))
    revisit_digests = (
        records.where("record_type = 'revisit'").select("payload_digest").distinct()
    )
    responses = records.where("record_type = 'response'")
    original_payloads = (
        join_lookup_table(
            responses, store_with_size(revisit_digests), "payload_digest", "left_semi"
        )
        .selectExpr("payload_digest", "payload AS original")
        .dropDuplicates(["original"])
    )
    return join_lookup_table(
        records, store_with_size(original_payloads), "payload_digest"
    ).selectExpr("page_id", "url", "string(coalesce(payload, original)) AS html")


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while (start := position) < len(archive):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, archive, start)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            position += struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + length
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(archive[position - length : position])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := archive[position : position + _FEED_BYTES]):
                raise ValueError(f"The archive ends inside the record at byte {start}.")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield start, b"".join(parts)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_END)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    fields, body = _split_header(record)
    record_type = fields["warc-type"]
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    declared_digest = fields.get("warc-payload-digest", "")
    digest = (
        _compute_payload_digest(payload)
        if record_type == "response"
        else declared_digest.removeprefix("sha1:")
    )
    if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
        raise ValueError(
            f"The payload of {fields['warc-record-id']} doesn't match its digest."
        )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    url = fields.get("warc-target-uri")
    return {
        "page_id": parse_int(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "record_type": record_type,
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "payload": payload if record_type == "response" else None,
    }
