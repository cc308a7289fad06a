"""Corpus-wide document frequencies for keys that far outnumber documents, such as shingles.

Distinct texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its
key counts and emits one row of packed arrays per bucket. Each bucket sums the counts and returns
only keys that occur in multiple texts. A key therefore costs about four bytes of shuffle, and even
a hot key is sent to its bucket once per block rather than once per document.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    is_run_start,
    offsets_to_segment_ids,
)
from rooftally.llm.rows import doc_id_sort_key, join_lookup_table, text_or_empty
from rooftally.operators.lookup import store_with_size
from rooftally.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64
# Deduplicate a text before the shuffle if its duplicates would exceed this fraction of a block.
_LARGE_TEXT_FRACTION = 1 / 16
_PACKED_COUNTS_SCHEMA = "bucket long, block long, keys binary, counts binary"

DocFrequencyLookup = Callable[[np.ndarray], np.ndarray]


def text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


class Blocks(NamedTuple):
    """Rows of (block, digest, first_id, last_id, text), and the number of blocks."""

    rows: DataFrame
    count: int


def partition_texts(docs: DataFrame, block_bytes: int) -> Blocks:
    """Hash-partition texts by digest into evenly sized blocks, co-locating identical texts."""
    rows = docs.select(
        text_digest().alias("digest"),
        doc_id_sort_key().alias("first_id"),
        doc_id_sort_key().alias("last_id"),
        text_or_empty().alias("text"),
    )
    row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    digest_counts = materialize(rows.groupBy("digest", row_bytes.alias("size")).count())
    num_blocks = math.ceil(
        (digest_counts.agg(F.sum("size")).first()[0] or 1) / block_bytes
    )
    duplicate_bytes = (F.col("count") - 1) * F.col("size")
    skewed_digests = store_with_size(
        digest_counts.where(
            duplicate_bytes > block_bytes * _LARGE_TEXT_FRACTION
        ).select("digest")
    )
    # Grouping by the join key would force all duplicates of a text into a single join task.
    deduped = (
        join_lookup_table(rows, skewed_digests, "digest", "left_semi")
        .groupBy("text")
        .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
        .withColumn("digest", text_digest())
    )
    rows = join_lookup_table(rows, skewed_digests, "digest", "left_anti").unionByName(
        deduped
    )
    return Blocks(
        rows.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks))),
        num_blocks,
    )


class Block(NamedTuple):
    """A block's distinct texts in deterministic order, each with its min and max document id."""

    number: int
    digests: pa.Array
    texts: pa.Array
    first_ids: np.ndarray
    last_ids: np.ndarray


def _read_block(rows: pa.Table) -> Block:
    distinct = (
        rows.append_column("row", pa.array(np.arange(len(rows))))
        .group_by("digest", use_threads=False)
        .aggregate([("row", "min"), ("first_id", "min"), ("last_id", "max")])
        .sort_by("digest")
    )
    return Block(
        rows["block"][0].as_py(),
        distinct["digest"].combine_chunks(),
        rows["text"].take(distinct["row_min"]).combine_chunks(),
        distinct["first_id_min"].to_numpy(),
        distinct["last_id_max"].to_numpy(),
    )


def pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return each destination and its columns packed as binary. Input must be grouped by destination."""
    starts = np.flatnonzero(is_run_start(destinations))
    offsets = np.append(starts, len(destinations))
    packed = {
        name: to_binary_array(values, offsets) for name, values in columns.items()
    }
    return destinations[starts].astype(np.int64), packed


def unpack_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into one flat array of `dtype`."""
    return flatten_to_bytes(column)[0].view(dtype)


def unpack_row_indices(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the source row index of each value from `unpack_values`."""
    return offsets_to_segment_ids(
        flatten_to_bytes(column)[1] // np.dtype(dtype).itemsize
    )


def _to_bucketed_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Prefix each hash's low 32 bits with its bucket id, so more buckets also give longer keys."""
    bucket_ids = (hashes >> 32) * np.uint64(buckets) >> 32
    return (bucket_ids << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _sum_bucket_counts(parcels: pa.Table) -> pa.Table:
    keys = unpack_values(parcels["keys"], np.uint32)
    codes = pd.factorize(keys)[0]
    totals = np.bincount(codes, unpack_values(parcels["counts"], np.uint32))[
        codes
    ].astype(np.int64)
    is_shared = totals > 1
    block_ids = parcels["block"].to_numpy()[
        unpack_row_indices(parcels["keys"], np.uint32)
    ]
    block_ids, packed = pack_by_destination(
        block_ids[is_shared], keys=keys[is_shared], counts=totals[is_shared]
    )
    bucket_ids = np.full(len(block_ids), parcels["bucket"][0].as_py())
    return pa.table({"bucket": bucket_ids, "block": block_ids, **packed})


def map_with_doc_frequencies(
    blocks: Blocks,
    hash_texts: Callable[[pa.Array], np.ndarray],
    process_block: Callable[[Block, DocFrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `process_block(block, lookup)` on each block with corpus-wide document frequencies.

    `hash_texts(texts)` returns each text's distinct 64-bit hashes. `lookup(hashes)` returns the
    number of distinct texts containing each hash. Hashes are truncated for the shuffle, so
    collisions inflate about one count in thousands. Counts are never underestimated, and a hash
    has the same count in every block.
    """
    buckets = blocks.count

    def compute_partial_counts(rows: pa.Table) -> pa.Table:
        block = _read_block(rows)
        keys, counts = np.unique(
            _to_bucketed_keys(hash_texts(block.texts), buckets), return_counts=True
        )
        bucket_ids, packed = pack_by_destination(
            keys >> 32, keys=keys.astype(np.uint32), counts=counts.astype(np.uint32)
        )
        return pa.table(
            {
                "bucket": bucket_ids,
                "block": np.full(len(bucket_ids), block.number),
                **packed,
            }
        )

    def process_with_frequencies(rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        bucket_ids = frequencies["bucket"].to_numpy()[
            unpack_row_indices(frequencies["keys"], np.uint32)
        ]
        shared_keys = pd.Index(
            bucket_ids << 32 | unpack_values(frequencies["keys"], np.uint32)
        )
        counts = np.append(unpack_values(frequencies["counts"], np.int64), 1)
        return process_block(
            _read_block(rows),
            lambda hashes: counts[
                shared_keys.get_indexer(_to_bucketed_keys(hashes, buckets))
            ],
        )

    by_block = blocks.rows.groupBy("block")
    frequencies = (
        by_block.applyInArrow(compute_partial_counts, _PACKED_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _PACKED_COUNTS_SCHEMA)
    )
    return by_block.cogroup(frequencies.groupBy("block")).applyInArrow(
        process_with_frequencies, schema
    )
