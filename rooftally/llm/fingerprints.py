"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 64-byte window of a text is assigned an entropy level, and levels are ranked by their rarity in
the corpus. A window is selected as a feature if it is the rarest in enough sliding neighborhoods.
Features are inserted into a chain of small Bloom filters, and chains are compared by bit overlap.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    flatten_to_bytes,
    hash_values,
    hash_windows,
    is_run_start,
    mix64,
    lengths_to_offsets,
    portions,
    sliding_min,
)
from rooftally.llm.rows import text_or_empty

WINDOW_BYTES = 64
ENTROPY_LEVELS = 1000
# A feature must be the rarest window in at least this many of the 64 neighborhoods containing it.
_MIN_POPULARITY_SCORE = 16
_FILTER_BITS = 2048
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
# Overlap only counts above the expected random overlap plus this many standard deviations.
_CHANCE_DEVIATIONS = 2
_FIXED_POINT_BITS = 16
_PORTION_BYTES, _COMPARED_ROWS = 1 << 16, 256


def compute_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by their window count across the corpus, with 0 as the rarest.

    Fingerprints are only comparable if built with the same ranks, so store the ranks with them.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in batches:
            for texts in portions(batch["text"], _PORTION_BYTES):
                counts += np.bincount(
                    compute_entropy_levels(*flatten_to_bytes(texts)),
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"level": np.arange(ENTROPY_LEVELS), "windows": counts[:-1]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_levels, "level long, windows long"
    )
    window_counts = np.zeros(ENTROPY_LEVELS, np.int64)
    for level, count in partial_counts.groupBy("level").sum("windows").collect():
        window_counts[level] = count
    return np.argsort(np.argsort(window_counts, kind="stable"))


def fingerprint(text: Column, rarity_ranks: np.ndarray) -> Column:
    """Return the text's base64-encoded Bloom filter chain, about 256 bytes per 8 KB of text.

    Identical texts have identical fingerprints. A text shorter than one window, including null or
    empty text, is hashed as a single feature and so only matches its exact duplicates.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return _compute_fingerprints(texts.fill_null(""), rarity_ranks)

    return fingerprint_udf(text.cast("string"))


def fingerprint_documents(
    docs: DataFrame, rarity_ranks: np.ndarray | None = None
) -> DataFrame:
    """Add a `fingerprint` column. Rarity ranks are computed from `docs` if not provided."""
    rarity_ranks = compute_rarity_ranks(docs) if rarity_ranks is None else rarity_ranks
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), rarity_ranks))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null."""

    @F.arrow_udf("double")
    def similarity_udf(
        left_fingerprints: pa.Array, right_fingerprints: pa.Array
    ) -> pa.Array:
        return _compute_similarities(left_fingerprints, right_fingerprints)

    return similarity_udf(left, right)


def compare_texts(
    text: Column, rarity_ranks: np.ndarray, /, **other_texts: Column
) -> Column:
    """Fingerprint `text` and compare it with each of `other_texts` in a single pass.

    Returns a struct with `fingerprint`, plus `<name>_fingerprint` and `near_<name>` for each other
    text. The values match those of `fingerprint` and `fingerprint_similarity`. A text repeated in
    nearby rows, as when comparing consecutive versions, is only fingerprinted once.
    """
    fields = {"fingerprint": "string"}
    fields |= {f"{name}_fingerprint": "string" for name in other_texts}
    fields |= {f"near_{name}": "double" for name in other_texts}

    def compare_chunk(columns: list[pa.Array]) -> pa.Array:
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        fingerprints = _compute_fingerprints(texts.dictionary, rarity_ranks)
        reference, *others = map(
            fingerprints.take, texts.indices.to_numpy().reshape(len(columns), -1)
        )
        similarities = [_compute_similarities(reference, other) for other in others]
        return pa.StructArray.from_arrays(
            [reference, *others, *similarities], list(fields)
        )

    @F.arrow_udf(
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    )
    def compare_udf(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), _COMPARED_ROWS)
        chunks = (
            [column.slice(start, _COMPARED_ROWS) for column in columns]
            for start in starts
        )
        return pa.concat_arrays(list(map(compare_chunk, chunks)))

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each field access.
    return compare_udf.asNondeterministic()(
        *(column.cast("string") for column in (text, *other_texts.values()))
    )


def _compute_fingerprints(texts: pa.Array, rarity_ranks: np.ndarray) -> pa.Array:
    chunks = portions(texts, _PORTION_BYTES)
    return pa.array(
        [
            chain
            for chunk in chunks
            for chain in _build_filter_chains(chunk, rarity_ranks)
        ],
        pa.string(),
    )


def _compute_similarities(
    left_fingerprints: pa.Array, right_fingerprints: pa.Array
) -> pa.Array:
    pairs = zip(left_fingerprints.to_pylist(), right_fingerprints.to_pylist())
    return pa.array(
        [_compute_overlap(a, b) if a and b else None for a, b in pairs], pa.float64()
    )


def compute_entropy_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy level of the window starting at each byte.

    Windows that extend past the end of their text get the sentinel value `ENTROPY_LEVELS`.

    Entropy is derived from the sum of c * log2(c) over the byte counts c. This rolling sum is
    updated from the bytes entering and leaving the window. It uses fixed-point integers, so a
    window's level doesn't depend on the preceding data.
    """
    padded = np.pad(data, (0, WINDOW_BYTES))
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match

    counts = np.arange(1, WINDOW_BYTES + 1)
    entropy_terms = counts * np.log2(counts)
    max_scaled_level = (ENTROPY_LEVELS - 1) << _FIXED_POINT_BITS
    increments = np.diff(
        np.rint(entropy_terms / entropy_terms[-1] * max_scaled_level), prepend=0
    ).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    levels = (
        max_scaled_level - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1]
    ) >> _FIXED_POINT_BITS
    for end in offsets[1:].tolist():
        levels[max(0, end - WINDOW_BYTES + 1) : end] = ENTROPY_LEVELS
    return levels


def _select_features(
    data: np.ndarray, offsets: np.ndarray, rarity_ranks: np.ndarray
) -> np.ndarray:
    """Return the start offsets of windows that are the rarest in enough neighborhoods.

    Ties are broken in favor of the leftmost window.
    """
    ranks = np.append(rarity_ranks, ENTROPY_LEVELS).take(
        compute_entropy_levels(data, offsets)
    )
    sentinel = ENTROPY_LEVELS << 32
    sort_keys = np.pad(
        ranks << 32 | np.arange(len(ranks)), WINDOW_BYTES, constant_values=sentinel
    )
    min_keys = sliding_min(sort_keys, WINDOW_BYTES)
    run_starts = np.flatnonzero(is_run_start(min_keys))
    selected_keys = min_keys[
        run_starts[np.diff(run_starts, append=len(min_keys)) >= _MIN_POPULARITY_SCORE]
    ]
    return selected_keys[selected_keys < sentinel] & 0xFFFFFFFF


def _build_filter_chains(texts: pa.Array, rarity_ranks: np.ndarray) -> Iterator[bytes]:
    data, offsets = flatten_to_bytes(texts)
    starts = _select_features(data, offsets, rarity_ranks)
    short_text_ids = np.flatnonzero(np.diff(offsets) < WINDOW_BYTES)
    text_ids = np.append(offsets.searchsorted(starts, "right") - 1, short_text_ids)
    hashes = mix64(hash_windows(data, WINDOW_BYTES, starts))
    hashes = np.append(hashes, hash_values(texts.take(short_text_ids)))

    # Deduplicate features within each text, keeping the first occurrence.
    first_idx = np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    first_idx = first_idx[np.lexsort((first_idx, text_ids[first_idx]))]
    text_ids = text_ids[first_idx]
    hashes = hashes[first_idx]
    feature_counts = np.bincount(text_ids, minlength=len(texts))
    chain_offsets = lengths_to_offsets(-(-feature_counts // _FEATURES_PER_FILTER))
    idx_in_text = (
        np.arange(len(text_ids)) - lengths_to_offsets(feature_counts)[text_ids]
    )
    filter_idx = chain_offsets[text_ids] + idx_in_text // _FEATURES_PER_FILTER

    filters = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, np.uint64(_FILTER_BITS))
        filters[filter_idx, bit_idx] = True
    packed = np.packbits(filters, axis=1)
    return (
        base64.b64encode(packed[start:end])
        for start, end in zip(chain_offsets, chain_offsets[1:])
    )


def _compute_overlap(chain_a: str, chain_b: str) -> float:
    """Return the fraction of set bits shared by two filter chains, corrected for random overlap."""
    filters_a, filters_b = (
        np.frombuffer(base64.b64decode(chain), np.uint64).reshape(
            -1, _FILTER_BITS // 64
        )
        for chain in (chain_a, chain_b)
    )
    bit_counts_a, bit_counts_b = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (filters_a, filters_b)
    )
    best_overlap_a = np.zeros(len(filters_a))
    best_overlap_b = np.zeros(len(filters_b))
    for i, (bloom_filter, bit_count) in enumerate(zip(filters_a, bit_counts_a)):
        overlap = np.bitwise_count(bloom_filter & filters_b).sum(axis=1)
        max_overlap = np.minimum(bit_count, bit_counts_b)
        expected = bit_count * bit_counts_b / _FILTER_BITS
        cutoff = np.minimum(
            expected + _CHANCE_DEVIATIONS * np.sqrt(expected), max_overlap - 1
        )
        adjusted_overlap = (
            np.maximum(overlap - cutoff, 0) / (max_overlap - cutoff) * max_overlap
        )
        best_overlap_a[i] = adjusted_overlap.max()
        np.maximum(best_overlap_b, adjusted_overlap, out=best_overlap_b)
    return (best_overlap_a.sum() + best_overlap_b.sum()) / (
        bit_counts_a.sum() + bit_counts_b.sum()
    )
